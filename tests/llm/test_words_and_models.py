"""Tokenising, language identification, the language model, toxicity and quality."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltline.llm import hidden_markov, ordinal_quality, rank_profiles, string_kernel
from voltline.llm.words import split_words, text_blocks

TEXT = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "123 !?"), (5, "wort " * 30_000), (6, "x" * 100_000), (6, "x" * 100_000), (None, "ein Wort")]


def test_words_match_python_split():
    rng = random.Random(1)
    texts = ["".join(rng.choice("aB é\t\n\x0b, 漢") for _ in range(rng.randint(0, 30))) for _ in range(300)] + [None, "Z" * 70_000]
    for limit in (1, 50, 1 << 20):
        found, hashes = [], {}
        for i, j, data, offsets in text_blocks(pa.array(texts), limit):
            words = split_words(data, offsets)
            every = words.texts(np.arange(len(words.starts)))
            found += [every[a:b] for a, b in zip(words.rows, words.rows[1:])]
            for w, h in zip(every, words.hashes().tolist()):
                assert hashes.setdefault(w, h) == h
        assert found == [(t or "").encode().lower().split() for t in texts]
        assert len(set(hashes.values())) == len(hashes)


def test_language_profiles(spark):
    rng = random.Random(2)
    words = {"aa": ["tion", "the", "ing", "and"], "bb": ["ung", "und", "keit", "der"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    profiles = rank_profiles.learn_profiles(spark.createDataFrame(rows + [(99, None, "aa"), (98, "the", None)], TEXT + ", lang string"))
    frame = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(100 + i, t) for i, (_, t) in enumerate(ODD)], TEXT)
    found = {r.doc_id: r for r in rank_profiles.identify(frame, profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[100 + i].lang_pred for i in range(4)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    assert rank_profiles.identify(frame, None).where("lang_pred = 'und'").count() == frame.count()
    assert rank_profiles.learn_profiles(spark.createDataFrame([], TEXT + ", lang string")) is None


def test_sequence_counts_do_not_depend_on_pieces(monkeypatch):
    data = np.frombuffer("The cat, thé 1at  sat".encode() * 5, dtype=np.uint8)
    whole = rank_profiles.sequences(data)
    monkeypatch.setattr(rank_profiles, "PIECE", 7)
    assert all((a == b).all() for a, b in zip(whole, rank_profiles.sequences(data)))


def forward(model, words):
    """The likelihood by the plain recursion, one word at a time."""
    a, log = model.start * model.emit[words[0]], 0.0
    for w in words[1:]:
        log += math.log(a.sum())
        a = a / a.sum() @ model.step * model.emit[w]
    return log + math.log(a.sum())


def test_likelihood_and_expected_counts():
    rng = np.random.default_rng(3)
    start, step, emit = rng.random(3), rng.random((3, 3)), rng.random((9, 3))
    model = hidden_markov.Model(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    rows, words = np.array([0, 1, 70, 300]), rng.integers(0, 9, 300)
    assert np.allclose(hidden_markov.log_likelihood(model, words, rows), [forward(model, words[a:b]) for a, b in zip(rows, rows[1:])])
    count, _, opening = hidden_markov.expected_counts(model, words, rows)
    assert np.allclose(count.sum(axis=1), np.bincount(words, minlength=9)) and np.isclose(opening.sum(), 3)


def test_language_model_scores(spark):
    rng = random.Random(4)
    kinds = (["red", "blue", "green"], ["one", "two", "three"])
    rows = [(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(12))) for i in range(200)] + [(1000, "Red unseen"), (1001, None), (1001, None)]
    found = hidden_markov.score_texts(spark.createDataFrame(rows, TEXT), F.col("doc_id") < 150).collect()
    counts = Counter(w for i, t in rows if i < 150 for w in [*t.split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows) and {r.train_tokens for r in found} == {total}
    by_id = {r.doc_id: r for r in found}
    assert (by_id[1000].n_tokens, by_id[1000].n_known, by_id[1001].n_tokens) == (3, 2, 1)
    for i, text in rows:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in [*(text or "").lower().split(), "\n"])
        assert by_id[i].base_score == pytest.approx(base)
    held = [by_id[i] for i in range(150, 200)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert hidden_markov.score_texts(spark.createDataFrame([], TEXT), F.lit(True)).count() == 0
    assert hidden_markov.score_texts(spark.createDataFrame(ODD, TEXT), F.lit(False)).where("n_known = 0").count() == len(ODD)


def test_rare_words_learn_their_states(spark):
    rng = random.Random(9)
    kinds = [[f"{a}{i}" for i in range(40)] for a in "xy"]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=15))) for i in range(200)]
    frame = spark.createDataFrame(rows, TEXT)
    small, large = ({r.doc_id: r.score for r in hidden_markov.score_texts(frame, F.col("doc_id") < 150, head_words=n).collect()} for n in (5, 1000))
    assert small == pytest.approx(large)


def labelled(n=240):
    """Made-up texts: every third holds one of two invented insults."""
    rng = random.Random(5)
    plain = ["".join(rng.choice("aeionrst") for _ in range(rng.randint(3, 9))) for _ in range(300)]
    return [(i, " ".join([*rng.choices(plain, k=25), *([rng.choice(["zwickbuff", "gloomph"])] if i % 3 == 0 else [])]), int(i % 3 == 0))
            for i in range(n)]


def test_toxicity_tolerates_inserted_characters(spark):
    rows = labelled()
    model = string_kernel.train([t for _, t, _ in rows], [y for _, _, y in rows])
    tests = [(1, "anore ZwickBuff riso"), (2, "anore zw*ick-bu.ff riso"), (3, "a g l o o m p h o"), (4, "anore riso tano"), *((i or 0, t) for i, t in ODD)]
    scores = [r.toxicity for r in string_kernel.score_toxicity(spark.createDataFrame(tests, TEXT), model).collect()]
    assert min(scores[:2]) >= 0.5 and max(scores[3:]) < 0.5
    assert string_kernel.joined_letters("so g l o o m p h o") == "so gloompho"


@pytest.mark.parametrize("gap", ["  ", "\t", "\n", ". ", " - ", "\u00a0"])
def test_toxicity_reads_letters_set_apart(spark, gap):
    rows = labelled()
    model = string_kernel.train([t for _, t, _ in rows], [y for _, _, y in rows])
    tests = [(1, f"anore {gap.join('gloomph')}{gap}riso"), (2, f"anore {gap.join('seriota')}{gap}riso")]
    found = {r.doc_id: r.toxicity for r in string_kernel.score_toxicity(spark.createDataFrame(tests, TEXT), model).collect()}
    assert found[1] >= 0.5 > found[2]


def test_word_kernel_matches_direct_sum():
    words = [b"tonic", b"t-onic", b"monitor", b"xy", b"an"]
    kernel = string_kernel.WordKernel([b"tonic", b"motion"])

    def parts(word):
        at = [k for k, c in enumerate(word) if chr(c).isalpha()]
        return [(bytes(word[x] for x in (at[i], at[j], at[k])), string_kernel.DECAY ** (at[k] - at[i] - 2))
                for i in range(len(at)) for k in range(i + 2, min(len(at), i + string_kernel.SPAN + 1)) for j in range(i + 1, k)]

    def direct(a, b):
        a, b = parts(a), parts(b)
        norm = math.sqrt(sum(w * w for _, w in a) * sum(w * w for _, w in b))
        return (sum(v * w for s, v in a for t, w in b if s == t) / norm) ** string_kernel.POWER if norm else 0.0

    assert np.allclose(kernel(words), [[direct(w, m) for m in kernel.landmarks] for w in words], atol=1e-5)


def test_toxicity_without_examples(spark):
    model = string_kernel.learn_toxicity(spark.createDataFrame([], TEXT + ", toxic int"))
    assert string_kernel.score_toxicity(spark.createDataFrame(ODD, TEXT), model).where("toxicity < 0.5").count() == len(ODD)


def test_quality_grades(spark):
    rng = random.Random(6)
    kinds = [["%%", "&&", "junk"], ["plain", "fair"], ["lucid", "fine"]]
    rows = [(i, " ".join(rng.choices(kinds[i % 3] + ["and", "of"], k=20)), i % 3) for i in range(300)]
    model = ordinal_quality.learn_grades(spark.createDataFrame(rows + [(999, "x", None)], TEXT + ", grade int"), 3)
    assert (np.diff(model.cuts) >= 0).all()
    found = ordinal_quality.grade_texts(spark.createDataFrame(rows, TEXT + ", grade int"), model, 1).collect()
    mean = [np.mean([r.expected_grade for r in found if r.grade == g]) for g in range(3)]
    assert mean[0] + 0.5 < mean[1] < mean[2] - 0.3
    assert np.mean([(r.tail_probability >= 0.5) == (r.grade >= 1) for r in found]) > 0.95
    odd = ordinal_quality.grade_texts(spark.createDataFrame(ODD, TEXT), model, 2).collect()
    assert len(odd) == len(ODD) and all(0 <= r.tail_probability <= 1 for r in odd)
