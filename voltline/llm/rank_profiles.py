"""Language identification by rank-order profiles of character sequences.

A profile lists a language's most frequent sequences of one to three bytes in
order of frequency.  A document gets the same kind of list, and each language the
sum of how far the document's entries are out of place in its profile; the
smallest sum wins.  Only lower-cased letters count; everything else is a gap
between words, and a sequence never has a gap in its middle.

Texts that are null or hold no letter are ``und`` with score 0, and so is every
text when no labelled text is given.  Equal sums go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from voltline.llm.corpus import fold
from voltline.llm.words import LOWER, text_blocks
from voltline.session import read_table

PROFILE_LENGTH = 400
PIECE = 1 << 20
GAP = 32
_LETTER = LOWER.copy()
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = GAP


def _tally(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with their counts or summed weights."""
    if weights is None:
        values = np.sort(values)
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
        return values[first], np.diff(np.r_[first, len(values)])
    order = np.argsort(values, kind="stable")
    values, weights = values[order], weights[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    return values[first], np.add.reduceat(weights, first) if len(first) else weights


def sequences(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of one to three letters in a text's bytes, and how often each occurs."""
    found = []
    for i in range(0, len(data), PIECE):
        x = _LETTER[data[max(0, i - 2):i + PIECE]].astype(np.uint32)
        new = min(i, 2)
        pairs = (x[:-1] << np.uint32(8)) | x[1:]
        triples = (pairs[:-1] << np.uint32(8)) | x[2:]
        triples = triples[x[1:-1] != GAP]
        pairs = pairs[max(0, new - 1):]
        single = x[new:]
        found.append(_tally(np.concatenate([single[single != GAP], pairs[pairs != 0x2020], triples])))
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    return _tally(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))


def ranked(values: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent values, most frequent first, ties to the smaller value."""
    key = (counts.astype(np.int64) << 24) | (0xFFFFFF - values.astype(np.int64))
    if len(key) > length:
        key = np.partition(key, len(key) - length)[len(key) - length:]
    return 0xFFFFFF - (np.sort(key)[::-1] & 0xFFFFFF)


class Profiles:
    """Ranks of all languages' sequences, held as one table."""

    def __init__(self, lists: dict[str, list[int]], length: int = PROFILE_LENGTH):
        self.length = length
        self.names = sorted(lists)
        self.known = np.array(sorted({v for x in lists.values() for v in x}), dtype=np.int64)
        self.ranks = np.full((len(self.known) + 1, len(self.names)), -1, dtype=np.int64)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.known, lists[name]), k] = np.arange(len(lists[name]))

    def distances(self, entries: np.ndarray) -> np.ndarray:
        """Per language, how far the entries are out of place; absent ones count the full length."""
        at = np.searchsorted(self.known, entries)
        absent = self.known[np.minimum(at, len(self.known) - 1)] != entries
        rank = self.ranks[np.where(absent, len(self.known), at)]
        off = np.where(rank < 0, self.length, np.abs(rank - np.arange(len(entries))[:, None]))
        return off.sum(axis=0)


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   length: int = PROFILE_LENGTH) -> Profiles | None:
    """Build one profile per language; rows without a language are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for i, j, data, offsets in text_blocks(batch.column(0)):
                for name in set(langs[i:j]):
                    rows = [k for k in range(i, j) if langs[k] == name]
                    values, counts = sequences(np.concatenate(
                        [np.r_[data[offsets[k - i]:offsets[k - i + 1]], np.uint8(GAP)] for k in rows]))
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(values), pa.string()),
                                                      "value": pa.array(values, pa.int64()),
                                                      "n": pa.array(counts, pa.int64())})

    counts = labelled.where(F.col(lang).isNotNull()).select(text, lang).mapInArrow(
        count, "lang string, value long, n long").groupBy("lang", "value").agg(F.sum("n").alias("n"))
    order = W.partitionBy("lang").orderBy(F.desc("n"), "value")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    lists: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: r["rank"]):
        lists.setdefault(row["lang"], []).append(row["value"])
    return Profiles(lists, length) if lists else None


def identify(frame: DataFrame, profiles: Profiles | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's lead over the runner-up (0 to 1; 1 if it is alone)."""
    if profiles is None:
        return frame.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    at = frame.columns.index(text)
    shared = frame.sparkSession.sparkContext.broadcast(profiles)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for i, j, data, offsets in text_blocks(batch.column(at)):
                for k in range(j - i):
                    entries = ranked(*sequences(data[offsets[k]:offsets[k + 1]]), model.length)
                    if not len(entries):
                        names.append("und")
                        scores.append(0.0)
                        continue
                    off = model.distances(entries)
                    best = int(off.argmin())
                    names.append(model.names[best])
                    rest = np.delete(off, best).astype(float).min(initial=np.inf)
                    scores.append(1.0 - off[best] / rest if rest else 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    ddl = frame.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    judged = frame.mapInArrow(judge, ddl)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return judged.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"),
                               "score": F.when(letters, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from all documents of two of three folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), learn_profiles(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
