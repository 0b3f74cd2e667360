"""Text quality by ordinal cumulative-link regression on graded ratings.

One weight per hashed word feature gives a text a position on a line, and ordered
thresholds cut the line into grades: the chance of a grade above g is the logistic
function of position minus threshold g.  From it come the expected grade and the tail
probability of reaching the grade wanted, by which texts are selected.

Features are hashed words and neighbouring words, each as the share of the text that it
takes (square root), and a few numbers on its make-up: length, repeated words, and words
with characters that are neither letters nor digits.  A null text is an empty one; it
gets the score of a text without words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.llm.corpus import bounded_sample, fold
from voltline.llm.words import mix, split_words, text_blocks
from voltline.session import read_table

BUCKETS = 1 << 17
TRAINING_ROWS = 8_000
MAKE_UP = 4
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[[*range(48, 58), *range(97, 123), *range(128, 256), 44, 46]] = True


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with their features: first row, end row, row of each feature, feature and value."""
    for i, j, data, offsets in text_blocks(column):
        words = split_words(data, offsets)
        one, n = words.hashes(), np.diff(words.rows)
        row = np.repeat(np.arange(j - i), n)
        near = row[1:] == row[:-1]
        two = mix(one[:-1] * np.uint64(3) + one[1:], 5)[near]
        key = np.r_[row, row[1:][near]] * BUCKETS + (np.r_[one, two] % np.uint64(BUCKETS)).astype(np.int64)
        key.sort()
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
        count, key = np.diff(np.r_[first, len(key)]), key[first]
        size = np.maximum(n, 1)
        odd = np.r_[0, np.cumsum(~_PLAIN[words.data])]
        strange = np.bincount(row, odd[words.ends] > odd[words.starts], minlength=j - i)
        distinct = np.bincount(key // BUCKETS, minlength=j - i)
        letters = np.bincount(row, words.ends - words.starts, minlength=j - i)
        extra = np.c_[np.log1p(n) / 5, distinct / (2 * size), strange / size, letters / size / 10]
        yield (i, j, np.r_[key // BUCKETS, np.repeat(np.arange(j - i), MAKE_UP)],
               np.r_[key % BUCKETS, np.tile(BUCKETS + np.arange(MAKE_UP), j - i)],
               np.r_[np.sqrt(count / (2 * size[key // BUCKETS])), extra.ravel()])


class GradeModel:
    """Shared weights and ordered thresholds, fitted by AdaGrad in small batches."""

    def __init__(self, column: pa.Array, grades: np.ndarray, levels: int, passes: int = 12, rate: float = 0.1, seed: int = 2):
        self.weights = np.zeros(BUCKETS + MAKE_UP)
        # Thresholds start where the grades' shares put them.
        above = np.array([(grades > g).mean() if len(grades) else 0.5 for g in range(levels - 1)])
        above = np.clip(above, 0.01, 0.99)
        self.cuts = np.maximum.accumulate(np.log((1 - above) / above))
        if not len(grades):
            return
        # All texts' features lie in two flat arrays of four bytes an entry, sorted run by run.
        sizes, parts, values = [], [], []
        for i, j, row, feature, value in features(column):
            order = np.argsort(row, kind="stable")
            sizes.append(np.bincount(row, minlength=j - i))
            parts.append(feature[order].astype(np.int32))
            values.append(value[order].astype(np.float32))
        bounds = np.r_[0, np.cumsum(np.concatenate(sizes))]
        feature = np.concatenate(parts)
        del parts
        value = np.concatenate(values)
        del values
        seen, seen_cuts, rng = np.full(len(self.weights), 1e-6), np.full(levels - 1, 1e-6), np.random.default_rng(seed)
        for _ in range(passes):
            for batch in np.array_split(rng.permutation(len(grades)), -(-len(grades) // 32)):
                at = np.concatenate([np.arange(bounds[b], bounds[b + 1]) for b in batch])
                local = np.repeat(np.arange(len(batch)), bounds[batch + 1] - bounds[batch])
                place = np.bincount(local, self.weights[feature[at]] * value[at], len(batch))
                gap = (grades[batch, None] > np.arange(levels - 1)) - self._above(place)
                pull = np.bincount(feature[at], gap.sum(axis=1)[local] * value[at], len(self.weights)) / len(batch)
                used = pull != 0
                seen[used] += pull[used] ** 2
                self.weights[used] += rate * pull[used] / np.sqrt(seen[used])
                pull = -gap.mean(axis=0)
                seen_cuts += pull ** 2
                self.cuts = np.maximum.accumulate(self.cuts + rate * pull / np.sqrt(seen_cuts))

    def _above(self, place: np.ndarray) -> np.ndarray:
        """Chance of a grade above 0, 1, ... for each position."""
        return 1 / (1 + np.exp(-np.clip(place[:, None] - self.cuts, -30, 30)))

    def chances(self, column: pa.Array) -> np.ndarray:
        """Per text, the chance of a grade above 0, 1, ..."""
        place = np.zeros(len(column))
        for i, j, row, feature, value in features(column):
            place[i:j] = np.bincount(row, self.weights[feature] * value, j - i)
        return self._above(place)


def learn_grades(rated: DataFrame, levels: int, text: str = "text", grade: str = "grade", key: str = "doc_id",
                 rows: int = TRAINING_ROWS) -> GradeModel:
    """Fit grades 0 to ``levels`` - 1 on a bounded sample; rows without a grade are left out."""
    sample = bounded_sample(rated.where(F.col(grade).isNotNull()), rows, key).select(text, grade).collect()
    sample = sorted((r[0] or "", int(r[1])) for r in sample)
    return GradeModel(pa.array([t for t, _ in sample], pa.string()), np.array([g for _, g in sample], dtype=int), levels)


def grade_texts(frame: DataFrame, model: GradeModel, wanted: int, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the chance of grade ``wanted`` or better."""
    at = frame.columns.index(text)
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = shared.value.chances(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, wanted - 1])],
                                             [*batch.schema.names, "expected_grade", "tail_probability"])

    return frame.mapInArrow(run, T.StructType([*frame.schema.fields, T.StructField("expected_grade", T.DoubleType()),
                                               T.StructField("tail_probability", T.DoubleType())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document, learning from the rated ones outside fold 2 of five.

    Grades: 0 for poor text, 1 for good but toxic text, 2 for good clean text.  A document is
    selected when grade 1 or better is likelier than not.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ratings = read_table(spark, root, "labels").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2).alias("grade"))
    ratings = ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    model = learn_grades(docs.where(fold(5) != 2).join(ratings, "doc_id"), 3)
    return grade_texts(docs, model, 1).select("doc_id", (fold(5) == 2).alias("held_out"), "expected_grade", "tail_probability",
                                              (F.col("tail_probability") >= 0.5).alias("selected"))
