"""Exact token counts at every prefix of a text, for a byte-pair vocabulary with word ends.

In a byte-pair encoding the tokens of a prefix follow from those of a shorter one: its last
token is the one candidate that byte pairs would not merge differently with the token before
it.  Going through a word once, the last token and the number of tokens of every prefix are
stored.  The same word closed at any place is then one look at the stored values, which tells
where a text has to be cut to fit a budget without encoding anything again.

A text is split into special strings and words as the vocabulary file's own library does it:
canonical composition, lower case, contractions, runs of letters, single digits, runs of signs.
White space has no tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC, Lowercase

from voltline.session import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
TOKEN_LIMIT = 2048
#: Words whose prefixes a task remembers at a time; more only cost time.
REMEMBERED = 1_000_000
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordPrefixes:
    """The last token and the number of tokens of every unclosed prefix of one word."""

    def __init__(self, codec: PrefixCodec, letters: str):
        self.codec, self.letters = codec, letters
        self.last, self.count = [""], [0]

    def closed(self, end: int) -> int:
        """Tokens of the word cut after ``end`` letters."""
        while len(self.last) < end:
            last, count = self.ending(len(self.last), "")
            self.last.append(last)
            self.count.append(count)
        return self.ending(end, WORD_END)[1]

    def ending(self, end: int, close: str) -> tuple[str, int]:
        """The last token of the first ``end`` letters, closed or not, and their number of tokens."""
        letters, endings, starts = self.letters, self.codec.endings, []
        for start in range(end - 1, -1, -1):
            whole = endings.get(letters[start:end] + close)
            if whole:
                starts.append(start)
            elif whole is None:
                break
        # The longest candidate is most often the right one.
        for start in reversed(starts):
            token = letters[start:end] + close
            if self.codec.joins(self.last[start], token):
                return token, self.count[start] + 1
        raise ValueError(f"the vocabulary has no token for {letters[end - 1]!r}")


class WordCounts(dict):
    """Tokens of whole words; a new word is counted when it is first asked for."""

    def __init__(self, codec: PrefixCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = self.codec.letters_of(word)
        whole = letters + WORD_END
        one = self.codec.endings.get(whole) and self.codec.joins("", whole)
        found = self[word] = 1 if one else WordPrefixes(self.codec, letters).closed(len(letters))
        return found


class PrefixCodec:
    """Counts tokens of texts and of their prefixes for one vocabulary definition (JSON text)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        tokens = parts["model"]["vocab"]
        #: Every ending of a token, and whether it is a token itself.
        self.endings = {token[i:]: token[i:] in tokens for token in tokens for i in range(len(token.removesuffix(WORD_END)))}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(parts["model"]["merges"])}
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_str(definition)
        self.letters = byte_letters()
        self.joins = lru_cache(1 << 20)(self._joins)
        self.words = WordCounts(self)

    def _joins(self, left: str, right: str) -> bool:
        """Whether merging the letters of both gives exactly these two tokens."""
        closed = right.endswith(WORD_END)
        parts = [*left, *(right.removesuffix(WORD_END) if closed else right)]
        if closed:
            parts[-1] += WORD_END
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([left, right] if left else [right])

    def letters_of(self, word: str) -> str:
        """The letters that stand for a word's bytes."""
        return word if word.isascii() and word.isprintable() else "".join(self.letters[b] for b in word.encode())

    def pieces(self, text: str) -> Iterator[tuple[str, bool]]:
        """Special strings (True) and the texts between them (False)."""
        parts = self.split_special.split(text) if any(s in text for s in self.special) else [text]
        for i, part in enumerate(parts):
            if part:
                yield part, i % 2 == 1

    def normal(self, text: str) -> tuple[str, str, bool]:
        """The composed text, the same in lower case, and whether only the library knows all its letters."""
        if text.isascii():
            return text, text.lower(), False
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            composed = NFC().normalize_str(text)
            return composed, Lowercase().normalize_str(composed), True
        composed = unicodedata.normalize("NFC", text)
        # A capital sigma has one lower-case form here, wherever it stands.
        return composed, composed.replace("\u03a3", "\u03c3").lower(), False

    def spans(self, lower: str, unknown: bool) -> Iterator[tuple[int, int]]:
        """Where the words are, in order."""
        if unknown:
            return (place for _, place in self.library.pre_tokenizer.pre_tokenize_str(lower))
        return (m.span() for m in _WORD.finditer(lower))

    def measure(self, text: str, budget: int | None = None) -> tuple[int, int | None]:
        """Tokens of a text, and after how many characters of its composed form a budget ends (None if
        it suffices).  Special strings are not cut."""
        total, chars, cut = 0, 0, None
        for part, special in self.pieces(text):
            composed, lower, unknown = (part, part, False) if special else self.normal(part)
            words = [lower[a:b] for a, b in self.spans(lower, True)] if unknown else [] if special else _WORD.findall(lower)
            tokens = 1 if special else sum(map(self.words.__getitem__, words))
            if cut is None and budget is not None and total + tokens > budget:
                cut = chars + (0 if special else self.place(composed, lower, words, unknown, budget - total))
            total += tokens
            chars += len(composed)
        return total, cut

    def place(self, composed: str, lower: str, words: list[str], unknown: bool, budget: int) -> int:
        """After how many characters of a text without special strings a budget ends that is too small for it."""
        at, sums = next((i, n) for i, n in enumerate(accumulate(map(self.words.__getitem__, words))) if n > budget)
        left = budget - sums + self.words[words[at]]
        place, _ = next(islice(self.spans(lower, unknown), at, None))
        place += max((i for i, n in enumerate(self.word_prefixes(words[at]), 1) if n <= left), default=0)
        if len(lower) != len(composed):
            place = int(np.searchsorted(np.cumsum([len(c.lower()) for c in composed]), place, "right"))
        return place

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of a word cut after each of its characters, from the first on."""
        if word[0] == "'" and word[1:].isalpha():
            # A contraction cut short is an apostrophe and letters.
            return [self.words["'"] + (self.words[word[1:i]] if i > 1 else 0) for i in range(1, len(word))] + [self.words[word]]
        stored, ends = WordPrefixes(self, self.letters_of(word)), np.cumsum([len(c.encode()) for c in word])
        return [stored.closed(end) for end in ends.tolist()]

    def prefix_counts(self, text: str) -> tuple[str, np.ndarray]:
        """The text in composed form, and the tokens of each of its prefixes, from the empty one on.

        A special string is not cut: it counts whole from its first character on."""
        texts, counts, total = [], [np.zeros(1, np.int64)], 0
        for part, special in self.pieces(text):
            if special:
                total += 1
                texts.append(part)
                counts.append(np.full(len(part), total))
                continue
            composed, lower, unknown = self.normal(part)
            found, done = np.empty(len(lower), np.int64), 0
            for a, b in self.spans(lower, unknown):
                found[done:a] = total
                found[a:b] = np.array(self.word_prefixes(lower[a:b])) + total
                total, done = int(found[b - 1]), b
            found[done:] = total
            if len(lower) != len(composed):
                found = found[np.cumsum([len(c.lower()) for c in composed]) - 1]
            texts.append(composed)
            counts.append(found)
        return "".join(texts), np.concatenate(counts)


@lru_cache(maxsize=2)
def _codec(definition: str) -> PrefixCodec:
    return PrefixCodec(definition)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary definition in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def count_tokens(frame: DataFrame, definition: str, budget: int = TOKEN_LIMIT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Count the tokens of a text column and find where a token budget ends.

    Returns key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``cut_at``: how many characters of the
    composed text fit ``budget``, null where all do.  Repeated rows are counted one by one, a null text is an empty one, and
    other columns play no part.
    """
    shared = frame.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            tokens, cuts = zip(*(codec.measure(value.as_py() or "", budget) for value in batch.column(1)))
            size = pc.binary_length(batch.column(1)).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(tokens, pa.int64()), pa.array(cuts, pa.int64())],
                                             [key, "n_bytes", "n_tokens", "cut_at"])

    fields = [T.StructField(key, frame.schema[key].dataType), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_tokens", "cut_at"))]
    return frame.select(key, text).mapInArrow(run, T.StructType(fields))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, those over the usual context length marked."""
    found = count_tokens(read_table(spark, root, "documents"), read_vocabulary())
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "cut_at")
