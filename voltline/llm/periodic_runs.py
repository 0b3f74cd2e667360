"""Stretches of text that repeat with a period: looping phrases, tables of filler, stuck generators.

A dictionary of basic factors names every stretch of 1, 2, 4 ... words of a text, equal stretches
alike, each length from two names of the half.  A stretch at least as long as a run's period next
occurs in that run exactly one period on.  So wherever the same distance to the next occurrence
goes on word by word, at most one stretch length long, these places are one run and show its full extent.  Each
period belongs to one stretch length, so no run is found twice.  Stretches that occur once in a
text are left out of all longer ones, which keeps ordinary prose cheap.

Words are maximal runs of characters other than the six ASCII white-space characters, compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.llm.words import SPACE, text_blocks

#: A run holds at least this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of each text."""
    inside = np.r_[False, ~SPACE[data], False]
    # A text begins a new word even where the one before it ends without white space.
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | np.isin(np.arange(len(data)), offsets)))
    ends = np.r_[starts[1:], len(data)]
    gaps = np.flatnonzero(~inside[1:])
    ends = np.minimum(ends, gaps[np.searchsorted(gaps, starts)])
    return starts, ends, np.searchsorted(starts, offsets)


def exact_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, the same for equal words only."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    letters = data[~SPACE[data]]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, equal ones in their old order, and whether each equals the next in that order."""
    order = np.argsort(keys, kind="stable")
    return order, np.r_[keys[order][1:] == keys[order][:-1], np.zeros(min(1, len(keys)), bool)]


def find_runs(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs among numbered words; text i has words texts[i]:texts[i+1]."""
    text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    longest = int(np.diff(texts).max(initial=0))
    keys, places, width = text * (int(names.max(initial=0)) + 1) + names, np.arange(len(names)), 1
    found = []
    while len(places) and width < 2 * max(1, longest // LEAST_PERIODS):
        order, same = grouped(keys)
        ahead = np.zeros(len(places), dtype=np.int64)
        ahead[order[:-1]] = np.where(same[:-1], places[order[1:]] - places[order[:-1]], 0)
        near = np.flatnonzero((ahead > width // 2) & (ahead <= width))
        start, period = places[near], ahead[near]
        first = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(period) != 0)][:len(near)])
        last = np.r_[first[1:], len(near)][:len(first)] - 1
        length = start[last] + period[last] + width - start[first]
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period[first])
        found.append(np.stack([start[first], length, period[first]])[:, long])
        # Names for stretches of twice the width, from the places where both halves occur again.
        again = same | np.r_[False, same[:-1]]
        name = np.full(len(names) + width, -1)
        name[places[order]] = np.cumsum(~np.r_[False, same[:-1]])
        name[places[order[~again]]] = -1
        places = np.sort(places[order[again]])
        places = places[name[places + width] >= 0]
        places = places[text[places] == text[places + width]]
        keys = name[places] * (len(names) + 1) + name[places + width]
        width *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """The texts without dropped words, the others joined by one blank."""
    kept = np.flatnonzero(~dropped)
    rows = np.searchsorted(kept, texts)
    mark = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(mark, starts[kept], 1)
    np.add.at(mark, ends[kept], -1)
    mask, data = np.cumsum(mark[:-1]) > 0, data.copy()
    followed = np.ones(len(kept), dtype=bool)
    followed[rows[1:][np.diff(rows) > 0] - 1] = False
    blanks = ends[kept[followed]]
    data[blanks], mask[blanks] = 32, True
    sizes = np.r_[0, np.cumsum(ends[kept] - starts[kept] + followed)]
    return pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(sizes[rows]), pa.py_buffer(data[mask]))


def periodic_runs(frame: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find the periodic runs of a text column and collapse each to its first period.

    A run is a stretch of words with smallest period q that neither neighbour extends, of at least six
    words and four periods.  Returns key, ``runs`` (start word, length and period, in that order) and
    ``collapsed``, the text without the words that some run repeats.  Repeated rows are read one by one;
    a null or blank text has no runs and collapses to an empty one.  Other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_blocks(batch.column(1)):
                starts, ends, texts = word_bounds(data, offsets)
                start, length, period = find_runs(exact_names(data, starts, ends), texts)
                cover = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, start + length, -1)
                bounds = np.searchsorted(start, texts)
                own = start - np.repeat(texts[:-1], np.diff(bounds))
                runs = pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                     collapse(data, starts, ends, texts, np.cumsum(cover[:-1]) > 0).cast(pa.string())], [key, "runs", "collapsed"])

    return frame.select(key, text).mapInArrow(run, T.StructType([
        T.StructField(key, frame.schema[key].dataType), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]))


def run_digests(found: DataFrame) -> DataFrame:
    """Per text: number of runs, the one with most repetitions (ties: first, then shorter period), and
    digests of all runs and of the collapsed text."""
    more = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", F.aggregate("runs", F.lit(None).cast(RUN), more)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
