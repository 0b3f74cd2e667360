"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short, the parts are encoded, and neighbours
are joined on the way up.  Cutting a text disturbs only tokens near the cut.  A
split match never continues past a letter or digit into the white space behind
it, so such a place is a boundary in every context: tokens before the last such
place left of the cut, and after the first one right of it, are final.  The
window between the two is encoded again; it grows until both are found, and at
worst covers both halves.  Decoding concatenates the bytes up the same tree.

Token ids are packed as little-endian unsigned 32-bit integers in one binary
value, which ``numpy.frombuffer(value, "<u4")`` reads.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.session import read_table

#: How a text is split before byte pairs are merged; no token spans two matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 16_384
FIRST_WINDOW = 64
_BOUNDARY = re.compile(r"(?<=[A-Za-z0-9])[ \n]")
#: White space too long for the split pattern, which would go back through it step by step.
_LONG_SPACE = regex.compile(r"\s{10000,}")


class TreeCodec:
    """Encodes and decodes single texts with the ranks of one vocabulary file."""

    def __init__(self, ranks: bytes, leaf: int = LEAF_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.leaf = max(2, leaf)
        self.flat = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                                      special_tokens={})
        self.sizes = np.zeros(max(merges.values()) + 1, dtype=np.int64)
        for token, rank in merges.items():
            self.sizes[rank] = len(token)

    def _encode_flat(self, text: str) -> np.ndarray:
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            # Before more text, a run of white space leaves its last character to what follows.
            end = run.end() - (run.end() < len(text))
            ids += self.flat.encode_ordinary(text[done:run.start()])
            ids += self.flat._encode_single_piece(text[run.start():end])
            done = end
        return np.array(ids + self.flat.encode_ordinary(text[done:]), dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return self._encode_flat(text)
        cut = len(text) // 2
        return self.join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of ``text`` from those of its two parts."""
        first, last, reach = None, None, FIRST_WINDOW
        while first is None or last is None:
            low, high = max(0, cut - reach), min(len(text), cut + reach)
            if first is None:
                found = [m.start() for m in _BOUNDARY.finditer(text, low, cut)]
                first = found[-1] if found else 0 if low == 0 else None
            if last is None:
                found = _BOUNDARY.search(text, cut + 1, high)
                last = found.start() if found else len(text) if high == len(text) else None
            reach *= 2
        before = np.searchsorted(np.cumsum(self.sizes[left]), len(text[:first].encode()), "right")
        after = np.searchsorted(np.cumsum(self.sizes[right]), len(text[cut:last].encode()), "right")
        return np.concatenate([left[:before], self._encode_flat(text[first:last]), right[after:]])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.flat.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> TreeCodec:
    return TreeCodec(ranks)


def _over_column(frame: DataFrame, source: str, target: str, ranks: bytes,
                 work: Callable[[TreeCodec, object], bytes]) -> DataFrame:
    """Add a binary column computed from one column, batch by batch."""
    at = frame.columns.index(source)
    shared = frame.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            values = pa.array([work(codec, v.as_py()) for v in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, target])

    return frame.mapInArrow(run, T.StructType([*frame.schema.fields, T.StructField(target, T.BinaryType())]))


def encode_texts(frame: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of a text column; a null text has no tokens."""
    return _over_column(frame, text, ids, ranks,
                        lambda codec, value: codec.encode(value or "").tobytes())


def decode_texts(frame: DataFrame, ranks: bytes, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""
    return _over_column(frame, ids, data, ranks,
                        lambda codec, value: codec.decode(np.frombuffer(value or b"", "<u4")))


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and return token counts and digests of both."""
    ranks = read_ranks()
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return decode_texts(encoded.drop("text"), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
