"""Finding credentials in text with fixed patterns and character Markov models.

Three patterns find assignments (``password=...``), access keys and long
hexadecimal strings.  Beside them, two character-level Markov models, one of random
strings and one of ordinary identifiers, judge every long unbroken run of key
characters: a run whose log-likelihood ratio per character is above a threshold
learned from the samples is a finding of kind ``random``.  Long runs in the sampled
texts may be keys themselves, so they carry no label: a first model, which has only seen
strings too short for a key, decides which of them are ordinary.

Spans count characters (code points), with an exclusive end.  A null text has none.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.llm.corpus import bounded_sample
from voltline.session import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
TRAINING_STRINGS = 40_000
TRAINING_DOCUMENTS = 5_000
RANDOM_STRINGS = 4_000
MIN_RUN = 16
_ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_ASSIGNED = re.compile(rb"[:=]\x20*[\"']?")
_RUN = re.compile(rb"[A-Za-z0-9+/_=-]{%d,}" % MIN_RUN)
_ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")

SPAN = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                 T.StructField("end", T.LongType())]))


class CharMarkov:
    """First-order transition log-probabilities over ASCII characters, add-half smoothed."""

    def __init__(self, samples: Iterable[bytes]):
        counts = np.full((128, 128), 0.5)
        for s in samples:
            x = np.frombuffer(b"\0" + s, dtype=np.uint8) & 127
            np.add.at(counts, (x[:-1], x[1:]), 1)
        self.log = np.log(counts / counts.sum(axis=1, keepdims=True))


class SecretModel:
    """Log-likelihood ratio of random strings against ordinary identifiers.

    The threshold lies midway between the highest scores of ordinary strings and the lowest
    of random ones, a few strays on either side left out.  Strings without a label that
    score below it count as ordinary in a second fit.
    """

    def __init__(self, random: list[bytes], ordinary: list[bytes], unlabelled: Iterable[bytes] = ()):
        self._fit(random, ordinary)
        more = [s for s in unlabelled if self.score(s) <= self.threshold]
        if more:
            self._fit(random, ordinary + more)

    def _fit(self, random: list[bytes], ordinary: list[bytes]) -> None:
        ordinary = ordinary + [s.upper() for s in ordinary]  # words in capitals are ordinary too
        self.ratio = CharMarkov(random).log - CharMarkov(ordinary).log
        usual = [self.score(s) for s in ordinary if len(s) >= MIN_RUN] or [self.score(s) for s in ordinary] or [0.0]
        secret = [self.score(s) for s in random if len(s) >= MIN_RUN] or usual
        self.threshold = float(np.quantile(usual, 0.99) + np.quantile(secret, 0.01)) / 2

    def score(self, run: bytes) -> float:
        """Mean log-likelihood ratio per character."""
        x = np.frombuffer(b"\0" + run, dtype=np.uint8) & 127
        return float(self.ratio[x[:-1], x[1:]].mean())


def pattern_spans(raw: bytes) -> list[tuple[int, int, int]]:
    """(start, kind number, end) in bytes of what the fixed patterns find."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(raw.lower()) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(raw) if m.end() - m.start() >= 16]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(raw)]


def random_strings(count: int = RANDOM_STRINGS, seed: int = 7) -> list[bytes]:
    """Random strings over the alphabets that keys are written in."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(_ALPHABETS[i % 3]), int(rng.integers(16, 64)))).encode()
            for i in range(count)]


def learn_secrets(samples: DataFrame) -> SecretModel:
    """Train on labelled samples: ``sample`` string, ``secret`` boolean.  Keep them few:
    they are gathered in one place.  Samples without a label may be of either kind."""
    rows = [((r["sample"] or "").encode("ascii", "ignore"), r["secret"]) for r in samples.collect()]
    kind = lambda label: [s for s, secret in rows if secret is label and s]
    return SecretModel(kind(True) or random_strings(), kind(False), kind(None))


def labelled_strings(documents: DataFrame, limit: int = TRAINING_STRINGS) -> DataFrame:
    """Samples from texts: values that the fixed patterns find are secrets; numbers and a share
    of the words too short for a key are not.  Other long words (``MIN_RUN`` characters or
    more) have no label."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secret, ordinary = [], set()
            for text in batch.column(0).to_pylist():
                raw = (text or "").encode()
                spans = pattern_spans(raw)
                secret += [_ASSIGNED.split(raw[a:b], maxsplit=1)[-1] for a, _, b in spans]
                for a, _, b in spans:
                    raw = raw[:a] + b" " * (b - a) + raw[b:]
                ordinary.update(w for w in re.findall(rb"[A-Za-z0-9+/_=-]{6,}", raw)
                                if len(w) >= MIN_RUN or zlib.crc32(w) % 8 == 0)
            rows = [(s, True) for s in secret] + [
                (s, None if len(s) >= MIN_RUN and not s.isdigit() else False) for s in sorted(ordinary)]
            yield pa.RecordBatch.from_pydict({
                "sample": pa.array([s.decode("ascii", "ignore") for s, _ in rows], pa.string()),
                "secret": pa.array([x for _, x in rows], pa.bool_())})

    return documents.select("text").mapInArrow(cut, "sample string, secret boolean").distinct().orderBy(
        F.xxhash64("sample")).limit(limit)


def find_secrets(frame: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """Add ``secret_spans``, in order of start, then kind.  Runs of key characters that a
    pattern has already found are not judged again."""
    at = frame.columns.index(text)
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def spans(value: str | None) -> list[dict]:
        raw = (value or "").encode()
        found = pattern_spans(raw)
        taken = list(found)
        for m in _RUN.finditer(raw):
            if not any(a < m.end() and m.start() < b for a, _, b in taken) \
                    and shared.value.score(m.group()) > shared.value.threshold:
                found.append((m.start(), 3, m.end()))
        if found and not raw.isascii():
            place = np.r_[0, np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)]
            found = [(int(place[a]), k, int(place[b])) for a, k, b in found]
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            out = pa.array([spans(v.as_py()) for v in batch.column(at)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [*batch.schema.names, "secret_spans"])

    return frame.mapInArrow(run, T.StructType([*frame.schema.fields, T.StructField("secret_spans", SPAN)]))


def redact(frame: DataFrame, text: str = "text", spans: str = "secret_spans", mark: str = "[secret]") -> DataFrame:
    """Replace every found span in a text column by a mark; overlapping spans become one."""
    rest = F.aggregate(
        F.col(spans), F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] < acc["at"], acc["done"]).otherwise(F.concat(
                acc["done"], F.substring(F.col(text), (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
                F.lit(mark))).alias("done"),
            F.greatest(acc["at"], s["end"]).alias("at")),
        lambda acc: F.concat(acc["done"], F.substring(F.col(text), (acc["at"] + 1).cast("int"), F.length(text))))
    return frame.withColumn(text, F.when(F.size(spans) > 0, rest).otherwise(F.col(text)))


def spell(spans: str, kinds: tuple[str, ...]) -> F.Column:
    """``kind:start:end`` of the spans of some kinds, joined by commas."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.concat_ws(",", F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_model(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS, strings: int = TRAINING_STRINGS) -> SecretModel:
    """Train on random strings and on labelled strings cut from documents.

    These are at most ``strings`` different ones from about ``training_documents`` documents, both chosen
    by a hash; they are gathered in one place.
    """
    samples = labelled_strings(bounded_sample(documents, training_documents), strings)
    made = documents.sparkSession.createDataFrame([(s.decode(), True) for s in random_strings()], samples.schema)
    return learn_secrets(samples.unionByName(made))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find the secrets of every document: counts by kind and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, secret_model(docs)).drop("text")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(spell("secret_spans", KINDS[:3]).cast("binary"), 256).alias("base_sha256"),
                        spell("secret_spans", KINDS).alias("spans"))
