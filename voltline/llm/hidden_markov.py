"""A hidden Markov language model over words, trained by Baum-Welch and scored exactly.

Each latent state has its own word distribution, so the states come to stand for kinds
of text such as languages.  Tasks run the forward-backward recursion over their share of the
documents and emit expected counts per word and state, which Spark adds up.  Rounds of
training take ever larger shares of the documents, each with counts of its own, and the last two
read every training document.

Every training word has probabilities of its own in every state.  Those of the most frequent
``HEAD_WORDS`` words are sent to all tasks; the counts behind the others stay in a distributed
table and are joined to the documents that hold them, so the vocabulary has no bound.  Where
a word is kept does not change its probabilities.

Tokens are lower-cased words and one end token per text; null counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.corpus import Step, fold
from voltline.llm.words import mix, split_words, text_blocks
from voltline.session import read_table, saved

STATES = 6
HEAD_WORDS = 1 << 17
BLOCK_TOKENS = 150_000
SEGMENT = 64
#: Shares of the training documents that the rounds of training read.
ROUNDS = (1 / 32, 1 / 8, 1, 1)
PRIOR = 200.0
END = np.uint64(0x1D0C5E0F7E27)
_BITS = 20


class WordIndex:
    """Numbers the head words: position in the sorted list of their hashes, or the list's length."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.r_[hashes, np.uint64(2**64 - 1)]
        self.first = np.searchsorted(hashes, np.arange(1 << _BITS, dtype=np.uint64) << np.uint64(64 - _BITS))

    def __call__(self, words: np.ndarray) -> np.ndarray:
        at = self.first[words >> np.uint64(64 - _BITS)]
        open_ = np.flatnonzero(self.hashes[at] < words)
        while len(open_):
            at[open_] += 1
            open_ = open_[self.hashes[at[open_]] < words[open_]]
        return np.where(self.hashes[at] == words, at, len(self.hashes) - 1)


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each word by state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


@dataclass
class Emission:
    """What turns a word's counts into its probabilities by state: number of training tokens
    and of distinct words, and the expected tokens of each state so far."""

    total: int
    distinct: int
    tokens: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed frequencies, one unseen word included."""
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def __call__(self, words: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """One row per word, from its hash, its count and its expected counts by state."""
        base = self.base(counts)[:, None]
        if not self.tokens.any():
            # Before training the states differ by chance alone, fixed by the word's hash.
            chance = np.stack([mix(words, k + 1) for k in range(len(self.tokens))], axis=1) / 2.0**64
            return base * np.exp(1.7 * (chance - 0.5))
        half = 0.5 * self.tokens / self.total
        return (sums + half + PRIOR * base) / (self.tokens + (self.distinct + 1) * half + PRIOR)


def tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with their token hashes, an end token after each row, and row bounds."""
    for i, j, data, offsets in text_blocks(column):
        words = split_words(data, offsets)
        yield i, j, np.insert(words.hashes(), words.rows[1:], END), words.rows + np.arange(j - i + 1)


def segments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows into pieces of up to ``SEGMENT`` tokens, longest first: start, length, row."""
    size = np.diff(rows)
    pieces = -(-size // SEGMENT)
    row = np.repeat(np.arange(len(size)), pieces)
    offset = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
    length = np.minimum(SEGMENT, size[row] - offset)
    order = np.argsort(-length, kind="stable")
    return (rows[row] + offset)[order], length[order], row[order]


def expected_counts(model: Model, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all segments at once: expected counts of words by state, of
    steps between states, and of first states."""
    start, length, row = segments(rows)
    live = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    first = np.where((start == rows[row])[:, None], model.start, model.start @ np.linalg.matrix_power(model.step, 64))
    ahead, scale = [], []
    a = first * model.emit[words[start]]
    for t, n in enumerate(live):
        if t:
            a = (a[:n] @ model.step) * model.emit[words[start[:n] + t]]
        c = a.sum(axis=1, keepdims=True)
        a = a / c
        ahead.append(a)
        scale.append(c)
    count = np.zeros_like(model.emit)
    steps = np.zeros_like(model.step)
    back = np.ones_like(ahead[-1])
    ids, share = [], []
    for t in range(len(live) - 1, -1, -1):
        ids.append(words[start[:live[t]] + t])
        share.append(ahead[t] * back)
        if t:
            come = back * model.emit[ids[-1]] / scale[t]
            steps += ahead[t - 1][:live[t]].T @ come
            back = np.r_[come @ model.step.T, np.ones((live[t - 1] - live[t], len(steps)))]
    ids, share = np.concatenate(ids), np.concatenate(share)
    for k in range(share.shape[1]):
        count[:, k] = np.bincount(ids, share[:, k], len(count))
    opening = (ahead[0] * back)[start == rows[row]].sum(axis=0)
    return count, steps * model.step, opening


def log_likelihood(model: Model, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The natural log-likelihood of each row by the scaled forward recursion.

    Segments run side by side, each as the matrix that takes the state before it to the state
    after it; a row's matrices are then applied in order, so length costs no accuracy.
    """
    start, length, row = segments(rows)
    live = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    k = len(model.start)
    m = np.broadcast_to(np.eye(k), (len(start), k, k)).copy()
    log = np.zeros(len(start))
    for t, n in enumerate(live):
        m[:n] = (m[:n].reshape(-1, k) @ model.step).reshape(n, k, k) * model.emit[words[start[:n] + t]][:, None, :]
        if t % 8 == 7 or t == len(live) - 1 or live[t + 1] < n:
            c = m[:n].max(axis=(1, 2))
            m[:n] /= c[:, None, None]
            log[:n] += np.log(c)
    order = np.lexsort((start, row))
    place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    # The state before the first token is chosen so that the first step leads to ``start``.
    state = np.broadcast_to(model.start @ np.linalg.inv(model.step), (len(rows) - 1, k)).copy()
    out = np.zeros(len(rows) - 1)
    by_place = np.argsort(place, kind="stable")
    for part in np.split(by_place, np.flatnonzero(np.diff(place[by_place])) + 1):
        which = order[part]
        s = np.einsum("ij,ijk->ik", state[row[which]], m[which])
        c = s.sum(axis=1)
        state[row[which]] = s / c[:, None]
        out[row[which]] += np.log(c) + log[which]
    return out


def count_words(frame: DataFrame, text: str = "text") -> DataFrame:
    """How often each token occurs: ``word`` (its hash) and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.sort(np.concatenate([np.empty(0, np.uint64), *(h for _, _, h, _ in tokens(batch.column(0)))]))
            first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(every[first].view(np.int64)), pa.array(np.diff(np.r_[first, len(every)]), pa.int64())],
                                             ["word", "n"])

    return frame.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def head_of(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and counts of the most frequent words, sorted by hash, and the least count among
    them; ties at the limit stay out."""
    least, total = None, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(limit).toLocalIterator():
        total += row["words"]
        if total > limit:
            break
        least = row["n"]
    if least is None:
        return np.empty(0, np.uint64), np.empty(0), 2**62
    rows = counts.where(F.col("n") >= least).toPandas()
    hashes = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows["n"].to_numpy(float)[order], least


def number_words(frame: DataFrame, hashes: np.ndarray, text: str, key: str) -> DataFrame:
    """Texts as word numbers: ``row``, key, ``round`` and ``ids``.  Numbers from ``len(hashes)`` on
    point into ``rare``, the row's distinct words outside the head."""
    index = frame.sparkSession.sparkContext.broadcast(WordIndex(hashes))
    head = len(hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for i, j, words, rows in tokens(batch.column(2)):
                ids = index.value(words)
                rare = np.flatnonzero(ids == head)
                row = np.searchsorted(rows, rare, "right") - 1
                order = np.lexsort((words[rare], row))
                rare, row = rare[order], row[order]
                first = np.r_[True, (np.diff(row) != 0) | (words[rare][1:] != words[rare][:-1])][:len(rare)]
                bounds = np.r_[0, np.cumsum(np.bincount(row[first], minlength=j - i))]
                ids[rare] = head + np.cumsum(first) - 1 - bounds[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + j - i)), batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i),
                     pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32())),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words[rare[first]].view(np.int64)))],
                    ["row", key, "round", "ids", "rare"])
                number += j - i

    kind = frame.schema[key].dataType.simpleString()
    return frame.select(key, "round", text).mapInArrow(run, f"row long, `{key}` {kind}, round int, ids array<int>, rare array<long>")


def with_counts(numbered: DataFrame, table: DataFrame, names: list[str]) -> DataFrame:
    """Add ``found``: for each word of ``rare``, in order, its hash, count and expected counts by state."""
    found = numbered.select("row", F.posexplode("rare").alias("at", "word")).join(table, "word", "left").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("at", "word", *(F.coalesce(c, F.lit(0)).alias(c) for c in ["n", *names])))).alias("found"))
    return numbered.drop("rare").join(found, "row", "left")


def blocks(batch: pa.RecordBatch, head: int, names: list[str]) -> Iterator[tuple]:
    """Runs of rows of about ``BLOCK_TOKENS`` tokens: first row, end row, word numbers, row bounds,
    and hashes, counts and expected counts of the words from number ``head`` on."""
    ids, found = batch.column("ids"), batch.column("found")
    bounds = np.r_[0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]
    places = np.r_[0, np.cumsum(found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
    ids, found = ids.flatten().to_numpy(), found.flatten()
    column = {c: found.field(c).to_numpy(zero_copy_only=False) for c in ["word", "n", *names]}
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + BLOCK_TOKENS, "right")) - 1)
        rows = bounds[i:j + 1] - bounds[i]
        own = ids[bounds[i]:bounds[j]].astype(np.int64)
        own += np.where(own >= head, np.repeat(places[i:j] - places[i], np.diff(rows)), 0)
        part = slice(places[i], places[j])
        yield i, j, own, rows, column["word"][part].view(np.uint64), column["n"][part], np.stack([column[c][part] for c in names], axis=1)
        i = j


def train(numbered: DataFrame, table: DataFrame, hashes: np.ndarray, counts: np.ndarray, emission: Emission,
          names: list[str]) -> tuple[Model, DataFrame, Emission]:
    """Baum-Welch over the documents, a larger share of them each round.  Returns the model of the head
    words, the table of all others with their expected counts by state, and what turns those
    into probabilities."""
    spark = numbered.sparkSession
    states, head = len(names), len(hashes)
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.02 / states) + 0.98 * np.eye(states),
                  emission(hashes, counts, np.zeros((head, states))))
    untrained, step_before = table, None
    for number in range(len(ROUNDS) if emission.total else 0):
        shared = spark.sparkContext.broadcast((model, emission))
        count, steps, opening = np.zeros((head, states)), np.zeros((states, states)), np.zeros(states)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, emit = shared.value
            sums = None

            def record(rare: bool, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), rare)), pa.array(ids), pa.array(np.zeros(len(ids), np.int64)),
                                                   *(pa.array(c, pa.float32()) for c in values.T)], ["rare", "word", "n", *names])

            for batch in batches:
                for _, _, ids, rows, words, n, known in blocks(batch, head, names):
                    new = expected_counts(Model(own.start, own.step, np.r_[own.emit, emit(words, n, known)]), ids, rows)
                    yield record(True, words.view(np.int64), new[0][head:])
                    new = (new[0][:head], *new[1:])
                    sums = new if sums is None else tuple(a + b for a, b in zip(sums, new))
            if sums is not None:
                # Steps between states and first states go under negative numbers.
                values = np.r_[sums[0], sums[1], sums[2][None]]
                ids = np.r_[np.arange(head), -2 - np.arange(states), -1]
                used = values.sum(axis=1) > 0
                yield record(False, ids[used], values[used])

        new = with_counts(numbered.where(F.col("round") <= number), table, names).select("ids", "found").mapInArrow(
            run, "rare boolean, word long, n long, " + ", ".join(f"{c} float" for c in names))
        step = Step(untrained.select(F.lit(True).alias("rare"), "word", "n", *names).unionByName(new).groupBy("rare", "word").agg(
            F.sum("n").alias("n"), *(F.sum(c).cast("float").alias(c) for c in names)), "state-counts")
        if step_before is not None:
            step_before.remove()
        every, step_before = step.frame, step
        table = every.where("rare").drop("rare")
        sums = every.where("not rare").toPandas()
        ids, values = sums["word"].to_numpy(np.int64), sums[names].to_numpy(float)
        count[ids[ids >= 0]] += values[ids >= 0]
        steps[-2 - ids[ids < -1]] += values[ids < -1]
        opening += values[ids == -1].sum(axis=0)
        rare = np.array(table.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in names)).first(), dtype=float)
        emission = Emission(emission.total, emission.distinct, count.sum(axis=0) + rare)
        moves = steps + 0.5 + 5 * np.eye(states)
        model = Model((opening + 1) / (opening + 1).sum(), moves / moves.sum(axis=1, keepdims=True), emission(hashes, counts, count))
    return model, table, emission


def score_texts(frame: DataFrame, training: Column, text: str = "text", key: str = "doc_id", head_words: int = HEAD_WORDS) -> DataFrame:
    """Train on the rows where ``training`` holds and score all rows.

    Returns key, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (this model), both log10.
    Repeated rows are scored one by one.  Without training rows every token is unknown.
    ``head_words`` bounds what each task holds of the vocabulary, not what is learned.
    """
    spark = frame.sparkSession
    names = [f"s{k}" for k in range(STATES)]
    counts = saved(spark, count_words(frame.where(training), text), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    hashes, known, least = head_of(counts, head_words)
    # The first round in which a row is read for training; none for the others.
    part = F.coalesce(F.pmod(F.xxhash64(key, F.lit("round")), F.lit(1 << 20)) / (1 << 20), F.lit(0.0))
    turn = sum(((part >= share).cast("int") for share in ROUNDS[:-1]), F.lit(0))
    numbered = saved(spark, number_words(frame.withColumn("round", F.when(training, turn)), hashes, text, key), "numbered")
    model, table, emission = train(numbered, counts.where(F.col("n") < least).select("word", "n", *(F.lit(0.0).cast("float").alias(c) for c in names)),
                                   hashes, known, Emission(total, distinct, np.zeros(STATES)), names)
    shared = spark.sparkContext.broadcast((known, model, emission))
    head = len(hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own, emit = shared.value
        for batch in batches:
            for i, j, ids, rows, words, n, sums in blocks(batch, head, names):
                n_all = np.r_[known, n]
                full = Model(own.start, own.step, np.r_[own.emit, emit(words, n, sums)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.diff(rows), pa.int64()),
                     pa.array(np.add.reduceat((n_all > 0)[ids].astype(np.int64), rows[:-1])),
                     pa.array(np.full(j - i, emit.total), pa.int64()),
                     pa.array(np.add.reduceat(np.log10(emit.base(n_all))[ids], rows[:-1])),
                     pa.array(log_likelihood(full, ids, rows) / np.log(10))],
                    [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = frame.schema[key].dataType.simpleString()
    return with_counts(numbered, table, names).select(key, "ids", "found").mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of those outside fold 1 of five."""
    found = score_texts(read_table(spark, root, "documents").select("doc_id", "text"), fold(5) != 1)
    return found.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
