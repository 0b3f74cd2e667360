"""Repair of conversations whose turns are missing, repeated, empty, cut short or wrongly attributed.

A repaired conversation is empty or consists of an optional system turn and then user and assistant in
turns.  Each turn is kept, given another role or deleted, and empty turns may be inserted.  The cheapest
such edits are a shortest path through a graph whose nodes are the place in the conversation, the role of
the last turn that stays, and the number of insertions so far.  A path's weight is one integer: its high
digits hold the cost; below them every edit has a digit of its own, at the place of that edit in the path,
and unused places at the end are zero.  So the smaller integer is the cheaper repair and, among equally
cheap ones, the one whose edits come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: Edits in alphabetic order: delete, insert, keep, relabel.  Their digits are 1 to 4.
EDITS = "DIKR"
#: Which turn may follow, by the initial of the last one that stays ("" at the start), and where a repair may end.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\v\f\r"
BITS = 3

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
MESSAGES = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))


def least(nodes: dict, key: tuple[str, int], weight: int) -> None:
    """Keep the smaller weight of a node."""
    if key not in nodes or weight < nodes[key]:
        nodes[key] = weight


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the best repair.  A turn is its role's initial and its fault: "" for none,
    "cut" for one cut short, "void" for one that has to go."""
    places = len(turns) + DELETE * len(turns) // INSERT + 4
    top = BITS * places

    def step(weight: int, place: int, edit: str, cost: int) -> int:
        return weight + (cost << top) + (EDITS.index(edit) + 1 << top - BITS * (place + 1))

    def with_insertions(nodes: dict, row: int) -> dict:
        """Add what insertions lead to; nodes that cost more than another with the same last role cannot win."""
        reached = nodes
        while reached:
            more = {}
            for (last, inserted), weight in reached.items():
                for role in FOLLOWS[last].replace("s", ""):
                    least(more, (role, inserted + 1), step(weight, row + inserted, "I", INSERT))
            floor = {}
            for (last, _), weight in [*nodes.items(), *more.items()]:
                floor[last] = min(floor.get(last, weight >> top), weight >> top)
            reached = {key: weight for key, weight in more.items() if weight >> top == floor[key[0]] and weight < nodes.get(key, weight + 1)}
            nodes = {key: weight for key, weight in (nodes | reached).items() if weight >> top == floor[key[0]]}
        return nodes

    nodes = with_insertions({("", 0): 0}, 0)
    for row, (initial, fault) in enumerate(turns):
        after = {}
        for (last, inserted), weight in nodes.items():
            place = row + inserted
            least(after, (last, inserted), step(weight, place, "D", DELETE))
            if fault == "void":
                continue
            extra = CUT_SHORT if fault == "cut" else 0
            for role in FOLLOWS[last]:
                if role == initial:
                    least(after, (role, inserted), step(weight, place, "K", extra))
                elif role in NAMES:
                    least(after, (role, inserted), step(weight, place, "R", RELABEL + extra))
        nodes = with_insertions(after, row + 1)
    best = min(weight for (last, _), weight in nodes.items() if last in ENDS)
    digits = f"{best & (1 << top) - 1:o}".rstrip("0")
    return best >> top, digits.translate(str.maketrans("1234", EDITS))


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns (role and text)."""
    left = len(edits) - edits.count("D")
    rows, out = iter(turns), []
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        # Roles alternate up to the last turn, which is the assistant's.
        out.append((role if edit == "K" else NAMES["a" if left % 2 else "u"], text))
        left -= 1
    return out


@dataclass
class Conversation:
    """The turns of one conversation, in order, and what is wrong with them."""

    numbers: list = field(default_factory=list)
    turns: list = field(default_factory=list)

    def report(self) -> dict:
        """Counts of faults, the cheapest repair and the repaired turns."""
        seen, faults = set(), []
        for role, text in self.turns:
            body = text.rstrip(BLANKS)
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
            seen.add((role, text))
        initials = [role[:1] or " " for role, _ in self.turns]
        kinds = {"blank": "void", "duplicate": "void", "truncated": "cut", "": ""}
        cost, audit = cheapest_edits([(i, kinds[f]) for i, f in zip(initials, faults)])
        numbers = {n for n in self.numbers if n is not None}
        return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": audit, "messages": [{"role": r, "text": t} for r, t in apply_edits(self.turns, audit)]}


def repair_conversations(frame: DataFrame, key: str = "conv_id") -> DataFrame:
    """Check and repair conversations given as one row per turn (key, ``turn``, ``role``, ``text``).

    Returns per conversation: key, the counts ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (neighbours whose roles cannot follow each other), the ``cost`` of the
    cheapest repair, its edits as letters (``audit``) and the repaired turns (``messages``).  Turns without
    a number come first; turns of one number are ordered by role and text.  A null role or text is read as
    one blank, and a role that is not system, user or assistant has to change.  Null keys form one
    conversation; an empty table gives no rows.  Other columns play no part.

    Rows are sorted by Spark and read as a stream, so a task holds one conversation at a time.
    """
    names = [*COUNTS, "audit", "messages"]
    schema = T.StructType([frame.schema[key], *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("audit", T.StringType()), T.StructField("messages", MESSAGES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_ = None, Conversation()
        for batch in batches:
            ids, done = batch.column(0).to_pylist(), []
            for conv, number, role, text in zip(ids, *(c.to_pylist() for c in batch.columns[1:])):
                if open_.turns and conv != current:
                    done.append((current, open_.report()))
                    open_ = Conversation()
                current = conv
                open_.numbers.append(number)
                open_.turns.append((role, text))
            if done:
                yield packed(done, batch.schema.field(0).type)
        if open_.turns:
            yield packed([(current, open_.report())], batch.schema.field(0).type)

    def packed(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        kinds = [*[pa.int64()] * len(COUNTS), pa.string(), message]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), *(pa.array([r[c] for _, r in done], t) for c, t in zip(names, kinds))],
                                          [key, *names])

    turns = frame.select(key, F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return turns.repartition(key).sortWithinPartitions(key, F.asc_nulls_first("turn"), "role", "text").mapInArrow(run, schema)


def repair_digests(found: DataFrame, conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each key of ``conversations``: counts, edits and a digest of the repaired turns; a
    conversation of which no turn is left has zeros and the digest of an empty text."""
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    digests = found.select(key, *COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    return conversations.select(key).distinct().join(digests, key, "left").select(
        key, *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
