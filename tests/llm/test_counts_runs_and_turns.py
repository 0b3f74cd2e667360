"""Token counts at prefixes, periodic runs and conversation repair, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from voltline.llm import periodic_runs, prefix_tokens, turn_repair

TEXT = "doc_id long, text string"


@pytest.fixture(scope="module")
def codec():
    return prefix_tokens.PrefixCodec(prefix_tokens.read_vocabulary())


def library_count(codec, text):
    return len(codec.library.encode(text, add_special_tokens=False).ids)


def test_prefix_counts_equal_encoding_each_prefix(codec):
    rng = random.Random(3)
    pieces = ["a", "b", " ", "  ", "\n", "é", "é", "'s", "'", "1", "!", "漢", "İ", "Σ", "the", "'re", "😀", "ing", "\x1c", "͸", "'v"]
    for _ in range(600):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        composed, counts = codec.prefix_counts(text)
        assert counts.tolist() == [library_count(codec, composed[:i]) for i in range(len(composed) + 1)], text
        assert codec.measure(text)[0] == counts[-1]


def test_budget_cuts_and_special_strings(codec):
    rng = random.Random(4)
    pieces = ["one ", "two", "é", "!", "<|endoftext|>", "<|endof", " ", "'ll", "İ"]
    for _ in range(600):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        composed, counts = codec.prefix_counts(text)
        assert codec.measure(text)[0] == counts[-1] == library_count(codec, text)
        for budget in (0, 1, 4):
            fits = int(np.flatnonzero(counts <= budget)[-1])
            assert codec.measure(text, budget) == (counts[-1], None if counts[-1] <= budget else fits)
    assert codec.measure("a" * 50_000)[0] == library_count(codec, "a" * 50_000)


def test_token_counts_of_a_frame(spark, codec):
    rows = [(1, None), (2, ""), (3, "word " * 5), (3, "word " * 5), (None, " \n"), (5, "é")]
    frame = spark.createDataFrame([(*r, 7) for r in rows], TEXT + ", n_tokens int")
    found = prefix_tokens.count_tokens(frame, prefix_tokens.read_vocabulary(), budget=3).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 0, 0, None), (2, 0, 0, None), (3, 25, 5, 15), (3, 25, 5, 15), (None, 2, 0, None), (5, 2, 1, None)], key=str)
    assert prefix_tokens.count_tokens(frame.limit(0), prefix_tokens.read_vocabulary()).count() == 0


def runs_by_hand(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            if size >= max(6, 4 * q) and not any(words[i:i + size - r] == words[i + r:i + size] for r in range(1, q)):
                found.add((i, size, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_brute_force(spark):
    rng, rows = random.Random(1), []
    for i in range(1500):
        words = rng.choices("abcdé"[:rng.choice([1, 2, 3, 5])], k=rng.randint(0, 40))
        if words and rng.random() < 0.5:
            words += (words[-rng.randint(1, 7):] * 8)[:rng.randint(0, 40)] + rng.choices("ab", k=rng.randint(0, 4))
        rows.append((i, rng.choice(["", " ", "\n"]) + rng.choice([" ", "  ", "\t"]).join(words) + rng.choice(["", " "])))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "la " * 30_000), (5, rows[5][1]), (None, "A a " * 9)]
    found = periodic_runs.periodic_runs(spark.createDataFrame([(*r, 0) for r in rows], TEXT + ", runs int")).collect()
    expected = []
    for key, text in rows:
        words = (text or "").split()
        runs = [(0, len(words), 1)] if key == 2003 else runs_by_hand(words)
        dropped = {i for start, size, q in runs for i in range(start + q, start + size)}
        expected.append((key, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert sorted(((r[0], [tuple(x) for x in r[1]], r[2]) for r in found), key=str) == sorted(expected, key=str)


def test_run_digests_choose_the_most_repeated_run(spark):
    rows = [(1, "x y " * 4 + "z " * 6 + "end"), (2, "no runs"), (3, None), (4, "a " * 8 + "b " * 8)]
    found = periodic_runs.run_digests(periodic_runs.periodic_runs(spark.createDataFrame(rows, TEXT)))
    got = {r.doc_id: tuple(r)[1:6] for r in found.collect()}
    assert got == {1: (2, 8, 6, 1, 6000), 2: (0, None, None, None, None), 3: (0, None, None, None, None), 4: (2, 0, 8, 1, 8000)}
    assert not [r for r in found.collect() if r.runs_sha256 is None or r.collapsed_sha256 is None]


def cheapest_by_hand(turns):
    """Try every series of edits with up to two insertions at a place."""
    legal, best = re.compile(r"(s?(ua)+)?$"), (2 * len(turns), "~")

    def search(at, inserted, cost, edits, roles):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and legal.match(roles):
            best = min(best, (cost, edits))
        if inserted < 2:
            for role in "ua":
                search(at, inserted + 1, cost + 5, edits + "I", roles + role)
        if at < len(turns):
            initial, fault = turns[at]
            search(at + 1, 0, cost + 2, edits + "D", roles)
            for role in "" if fault == "void" else {initial, "u", "a"}:
                for edit, price in (("K", 0), ("R", 1)):
                    if edit == "K" and role == initial or edit == "R" and role in "ua":
                        search(at + 1, 0, cost + price + 5 * (fault == "cut"), edits + edit, roles + role)

    search(0, 0, 0, "", "")
    return best


def test_cheapest_edits_match_brute_force():
    rng = random.Random(2)
    for _ in range(500):
        turns = [(rng.choice("suaa "), rng.choice(["", "", "", "cut", "void"])) for _ in range(rng.randint(0, 5))]
        assert turn_repair.cheapest_edits(turns) == cheapest_by_hand(turns), turns


def test_conversation_reports(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 5, "user", "Same."), (2, 5, "user", "Same."), (2, 8, "assistant", "Fine "), (2, None, None, None),
            (3, 0, "assistant", "First."), (3, 1, "assistant", "Second."), (None, 0, "user", "Alone?")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, cost int")
    found = {r.conv_id: r for r in turn_repair.repair_conversations(frame).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 8, "DDDD"), 3: (0, 0, 0, 0, 1, 1, "RK"), None: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(m) for m in found[3].messages] == [("user", "First."), ("assistant", "Second.")] and found[2].messages == []
    asked = spark.createDataFrame([(1,), (1,), (3,), (9,)], "conv_id long")
    digests = {r.conv_id: tuple(r)[1:8] for r in turn_repair.repair_digests(turn_repair.repair_conversations(frame), asked).collect()}
    assert digests[9] == (0, 0, 0, 0, 0, 0, "") and digests[3][-1] == "RK" and len(digests) == 3
    assert turn_repair.repair_conversations(frame.limit(0)).count() == 0
