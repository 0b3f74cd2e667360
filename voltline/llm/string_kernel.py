"""Toxicity by a support vector machine on a subsequence string kernel.

Two words are alike when they share letters in the same order, gaps allowed: the
kernel sums over common subsequences of three letters, each weighted by a decay for
the span it takes in either word, and is normalised and raised to a power that
keeps only close relatives.  Characters that
are no letters only widen gaps, so ``i*d-i.o_t`` stays close to the plain word.
Landmark words give the Nyström approximation: a word is described by its kernel with
each landmark, and a linear support vector machine is trained on that description.

A sentence is as toxic as its most toxic word, and a document as its most toxic
sentence.  The score is between 0 and 1; null and empty texts get that of a text
without any letters.  Letters that stand alone, set apart by white space or signs
of any number, are read as one word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.llm.corpus import bounded_sample, fold
from voltline.llm.words import split_words, text_blocks
from voltline.session import read_table

DECAY = 0.8
POWER = 4
SPAN = 5
WINDOW = 24
LANDMARKS = 96
TRAINING_ROWS = 1_200
CACHE_WORDS = 100_000
#: Letters a-z are 1-26; the second bytes of accented letters share 27-31; others are gaps.
_CODE = np.zeros(256, dtype=np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[128:192] = 27 + np.arange(64) % 5
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W\d_][\W_]+){2,}[^\W\d_](?![^\W_])")
_SIGNS = re.compile(r"[\W_]+")


def _triples(n: int) -> list[tuple[int, int, int]]:
    """Positions of the subsequences of three letters in a word of n, spanning at most ``SPAN`` steps."""
    return [(i, j, k) for i in range(n) for k in range(i + 2, min(n, i + SPAN + 1)) for j in range(i + 1, k)]


def _letters(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of equally long letter strings: (word number, letter codes, positions).

    Longer words are cut into overlapping windows, so one word may come more than once.
    """
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    code = _CODE[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner, place, code = owner[code > 0], place[code > 0], code[code > 0]
    count = np.bincount(owner, minlength=len(words))
    start = np.cumsum(count) - count
    for n in np.unique(count[count >= 3]):
        which = np.flatnonzero(count == n)
        first, width = start[which], min(int(n), WINDOW)
        if n > WINDOW:
            steps = np.unique(np.r_[np.arange(0, n - WINDOW, WINDOW // 2), n - WINDOW])
            which, first = np.repeat(which, len(steps)), np.add.outer(first, steps).ravel()
        for a in range(0, len(which), 4096):
            at = first[a:a + 4096, None] + np.arange(width)
            yield which[a:a + 4096], code[at], place[at]


def _weighted(codes: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The subsequences of a group of words, one position triple at a time, with their weights."""
    for i, j, k in _triples(codes.shape[1]):
        yield ((codes[:, i] << 10) | (codes[:, j] << 5) | codes[:, k],
               (DECAY ** (places[:, k] - places[:, i] - 2)).astype(np.float32))


class WordKernel:
    """Kernel values between words and a fixed list of landmark words."""

    def __init__(self, landmarks: list[bytes]):
        self.landmarks = landmarks
        self.table = np.zeros((1 << 15, len(landmarks)), dtype=np.float32)
        for which, codes, places in _letters(landmarks):
            norm = np.sqrt(sum(w * w for _, w in _weighted(codes, places)))
            for c, w in _weighted(codes, places):
                np.add.at(self.table, (c, which), w / norm)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """One row per word; the best window counts for long words, and none below three letters."""
        out = np.zeros((len(words), len(self.landmarks)), dtype=np.float32)
        for which, codes, places in _letters(words):
            value = np.zeros((len(which), len(self.landmarks)), dtype=np.float32)
            square = np.zeros(len(which), dtype=np.float32)
            for c, w in _weighted(codes, places):
                value += self.table[c] * w[:, None]
                square += w * w
            np.maximum.at(out, which, (value / np.sqrt(square)[:, None]) ** POWER)
        return out


def _hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2, steps: int = 25) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; last entry is the bias."""
    x = np.c_[x, np.ones(len(x))]
    beta = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], ridge)
    keep[-1] = 1e-6
    for _ in range(steps):
        active = y * (x @ beta) < 1
        left = x[active] * weight[active, None]
        new = np.linalg.solve(left.T @ x[active] + np.diag(keep), left.T @ y[active])
        if np.allclose(new, beta, atol=1e-7):
            break
        beta = new
    return beta


class ToxicityModel:
    """Scores words, sentences and texts."""

    def __init__(self, kernel: WordKernel | None, beta: np.ndarray, threshold: float, slope: float = 6.0):
        self.kernel, self.beta, self.threshold, self.slope = kernel, beta, threshold, slope
        self.cache: dict[int, float] = {}

    def margins(self, words: list[bytes]) -> np.ndarray:
        if self.kernel is None:
            return np.full(len(words), self.beta[-1])
        return self.kernel(words) @ self.beta[:-1] + self.beta[-1]

    def scores(self, column: pa.Array) -> np.ndarray:
        """The score of each text: that of its most toxic word."""
        best = np.full(len(column), self.beta[-1])
        for i, j, data, offsets in text_blocks(column):
            words = split_words(data, offsets)
            if not len(words.starts):
                continue
            hashes = words.hashes()
            order = np.argsort(hashes)
            first = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
            distinct = hashes[order[first]]
            found = [self.cache.get(h) for h in distinct.tolist()]
            new = np.flatnonzero([f is None for f in found])
            if len(new):
                margins = self.margins(words.texts(order[first[new]])).tolist()
                if len(self.cache) > CACHE_WORDS:
                    self.cache.clear()
                self.cache.update(zip(distinct[new].tolist(), margins))
                for k, m in zip(new.tolist(), margins):
                    found[k] = m
            value = np.empty(len(hashes))
            value[order] = np.repeat(found, np.diff(np.r_[first, len(hashes)]))
            rows = np.flatnonzero(np.diff(words.rows))
            best[i + rows] = np.maximum(best[i + rows], np.maximum.reduceat(value, words.rows[rows]))
        return 1 / (1 + np.exp(-self.slope * np.clip(best - self.threshold, -5, 5)))


def joined_letters(text: str) -> str:
    """Close up letters that stand alone between white space or signs, as in ``f o  o`` and ``f. o. o.``"""

    def closed(m: re.Match) -> str:
        # Signs and wide blanks beside the letters must not tie them to the next word.
        before, after = text[max(m.start() - 1, 0):m.start()], text[m.end():m.end() + 1]
        blank = lambda c: "" if c in ("", *" \t\n\v\f\r") else " "
        return blank(before) + _SIGNS.sub("", m.group()) + blank(after)

    return _SPACED.sub(closed, text)


def train(texts: list[str | None], labels: list[int], landmarks: int = LANDMARKS, seed: int = 5) -> ToxicityModel:
    """Learn from labelled texts.

    The words that set toxic texts apart from clean ones are the toxic examples; the
    clean texts' words are the others, with those most like toxic words added in later
    rounds.  Without examples of both kinds every text gets a score below one half.
    """
    number: dict[bytes, int] = {}
    docs = [np.array([number.setdefault(w, len(number)) for w in {*joined_letters(t or "").encode().lower().split()}], dtype=np.int32)
            for t in texts]
    words, y = list(number), np.array(labels, dtype=int)
    count = lambda kind: np.bincount(np.concatenate([np.empty(0, np.int32), *(d for d, t in zip(docs, y) if t == kind)]), minlength=len(words))
    toxic, clean = count(1), count(0)
    n_toxic, n_clean = max(1, int(y.sum())), max(1, int((1 - y).sum()))
    # A word must be in so many toxic texts that chance would not have put any word there.
    least = max(3.0, (np.log(len(words) + 1) + 1) / np.log((n_toxic + n_clean) / n_toxic))
    telling = (toxic >= least) & (clean * n_toxic * 10 < toxic * n_clean)
    lift = np.log((toxic + 0.1) / n_toxic) - np.log((clean + 0.5) / n_clean)
    typical = sorted(np.flatnonzero(telling).tolist(), key=lambda w: (-lift[w] * np.sqrt(toxic[w]), words[w]))[:4000]
    others = sorted(np.flatnonzero((clean > 0) & ~telling).tolist(), key=lambda w: (-clean[w], words[w]))
    if not typical or not others:
        return ToxicityModel(None, np.array([-1.0]), 0.0)
    kernel = WordKernel([words[w] for w in typical[:landmarks * 3 // 4] + others[:landmarks // 4]])
    # Nyström description: kernel values times the inverse root of the landmarks' own kernel matrix.
    value, vector = np.linalg.eigh(kernel(kernel.landmarks).astype(float))
    root = vector * np.where(value > 1e-4, np.maximum(value, 1e-4) ** -0.5, 0) @ vector.T
    rng = np.random.default_rng(seed)
    sample = {*others[:2000], *(others[i] for i in rng.integers(0, len(others), 6000))}
    for _ in range(2):
        negative = sorted(sample)
        side = np.r_[np.ones(len(typical)), -np.ones(len(negative))]
        weight = np.r_[toxic[typical] * (len(negative) / toxic[typical].sum()), np.ones(len(negative))]
        beta = _hinge(kernel([words[w] for w in typical + negative]) @ root, side, weight)
        model = ToxicityModel(kernel, np.r_[root @ beta[:-1], beta[-1]], 0.0)
        margin = np.concatenate([model.margins(words[i:i + 20_000]) for i in range(0, len(words), 20_000)])
        sample.update(sorted(others, key=lambda w: -margin[w])[:1000])
    top = np.array([margin[d].max(initial=model.beta[-1]) for d in docs])
    # Of the cuts inside the margin, the one with the fewest errors; a clean text rejected counts twice.
    cuts = np.linspace(0, 0.95, 20)
    wrong = np.array([(y * (top < c)).sum() + 2 * ((1 - y) * (top >= c)).sum() for c in cuts])
    model.threshold = float(np.median(cuts[wrong == wrong.min()]))
    return model


def learn_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", rows: int = TRAINING_ROWS,
                   key: str = "doc_id") -> ToxicityModel:
    """Train on a bounded sample of labelled rows, up to ``rows`` toxic and twice as many clean
    ones; rows without a label are left out."""
    sample = bounded_sample(labelled.where(F.col(toxic) == 1), rows, key).unionByName(
        bounded_sample(labelled.where(F.col(toxic) == 0), 2 * rows, key))
    found = sorted(((r[0] or "", int(r[1])) for r in sample.select(text, toxic).collect()))
    return train([t for t, _ in found], [t for _, t in found])


def score_toxicity(frame: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, between 0 and 1."""
    at = frame.columns.index(text)
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            spaced = pc.match_substring_regex(column, r"(^|[^\pL\pN])\pL[^\pL\pN]+\pL[^\pL\pN]+\pL([^\pL\pN]|$)").fill_null(False)
            if spaced.true_count:
                column = pc.replace_with_mask(column, spaced, pa.array(
                    [joined_letters(t) for t in column.filter(spaced).to_pylist()], column.type))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(column))],
                                             [*batch.schema.names, "toxicity"])

    return frame.mapInArrow(run, T.StructType([*frame.schema.fields, T.StructField("toxicity", T.DoubleType())]))


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a toxicity label, one label per document; of conflicting ones the larger."""
    return documents.select("doc_id", "text").join(
        labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from the labelled ones outside fold 0 of five."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn_toxicity(labelled_texts(docs.where(fold(5) != 0), read_table(spark, root, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
