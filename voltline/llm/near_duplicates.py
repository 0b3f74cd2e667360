"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct word shingles; one with fewer words than a
shingle has one element, its whole word sequence, and one without words an empty set
that is linked with nothing.  One permutation scrambles the elements, and a second one,
shifted circularly by one more step for each coordinate, gives all signature
coordinates.  Equal bands of coordinates propose pairs; a pair is linked when the exact
Jaccard similarity of the full sets reaches the threshold.

Large groups stay cheap.  Equal sets count as one.  In each bucket all members are first
compared with its smallest member only.  What stays apart is compared further, unless the
elements that no other open document shares already rule a link out, so no pair is
lost and groups are never expanded into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.words import mix, split_words, text_blocks
from voltline.operators.components import connected_components
from voltline.session import read_table, saved

BANDS, ROWS = 30, 5
PERCENT = 80
_STEP = 0x9E3779B1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, sorted, and the row bounds in them."""
    words = split_words(data, offsets)
    hashes, found = words.hashes(), []
    weight = [np.uint64(2 * k + 3) for k in range(size)]
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        n = max(1, b - a - size + 1) if b > a else 0
        one = np.zeros(n, dtype=np.uint64)
        for k in range(min(size, b - a)):
            one = mix(one + hashes[a + k:a + k + n] * weight[k])
        one.sort()
        found.append(one[np.r_[True, one[1:] != one[:-1]]] if n > 1 else one)
    return np.concatenate(found), np.cumsum([0, *map(len, found)])


def band_keys(elements: np.ndarray, rows: np.ndarray, bands: int, width: int) -> np.ndarray:
    """One key per band for each non-empty row."""
    start = rows[:-1][np.diff(rows) > 0]
    keys = np.zeros((len(start), bands), dtype=np.uint64)
    first = (mix(elements, 1) >> np.uint64(32)).astype(np.uint32)
    # Work through stretches of elements that fit the processor's cache.
    cut = 0
    while cut < len(start):
        end = max(cut + 1, int(np.searchsorted(start, start[cut] + 32_768)))
        stop = start[end] if end < len(start) else len(elements)
        x, at = first[start[cut]:stop], start[cut:end] - start[cut]
        y, z = np.empty_like(x), np.empty_like(x)
        for k in range(bands * width):
            np.add(x, np.uint32(k * _STEP % 2**32), out=y)
            np.multiply(y, np.uint32(0x85EBCA6B), out=y)
            np.right_shift(y, np.uint32(15), out=z)
            np.bitwise_xor(y, z, out=y)
            np.multiply(y, np.uint32(0xC2B2AE35), out=y)
            low = np.minimum.reduceat(y, at).astype(np.uint64)
            keys[cut:end, k // width] = mix(keys[cut:end, k // width] + low, k)
        cut = end
    return keys


def sketch(frame: DataFrame, size: int, key: str = "doc_id", text: str = "text",
           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row: key, ``n_shingles``, a 128-bit digest of the set (``set_a``, ``set_b``) and ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_blocks(batch.column(1)):
                elements, at = shingle_sets(data, offsets, size)
                full = np.diff(at) > 0
                digest = np.zeros((2, j - i), dtype=np.uint64)
                if full.any():
                    for k in range(2):
                        digest[k, full] = np.add.reduceat(mix(elements, 11 + k), at[:-1][full])
                keys = band_keys(elements, at, bands, rows)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(full * bands)], pa.int32()),
                                                 pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.diff(at), pa.int64()),
                     *(pa.array(d.view(np.int64)) for d in digest), lists],
                    [key, "n_shingles", "set_a", "set_b", "bands"])

    return frame.select(key, text).mapInArrow(
        run, f"{key} long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(frame: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id`` and its sorted ``elements``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_blocks(batch.column(1)):
                elements, at = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(elements.view(np.int64)))],
                    ["id", "elements"])

    return frame.select(key, text).mapInArrow(run, "id long, elements array<long>")


def similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether ``common`` shared elements are at least ``percent`` of the union."""
    return 100 * common >= percent * (size_a + size_b - common)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("elements").alias("x")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("elements").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(similar(common, F.size("x"), F.size("y"), percent)).select("a", "b")


def near_duplicates(frame: DataFrame, size: int = 5, percent: int = PERCENT, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per input row: key, ``n_shingles`` and ``component_id``, the smallest key that
    links of at least ``percent`` similarity lead to.  Repeated rows stay repeated; a row with
    a null key is linked with nothing and has a null component.  Keys are whole numbers.
    """
    spark = frame.sparkSession
    sketches = saved(spark, sketch(frame, size, key, text), "sketches")
    # One document stands for all with the same set.
    same = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where((F.col("n_shingles") > 0) & F.col(key).isNotNull()).groupBy(*same).agg(
        F.min(key).alias("first_id"))
    # Rows of the same key and set are repeats; several sets under one key are all kept.
    chosen = sketches.join(classes.select(F.col("first_id").alias(key), *same), [key, *same], "left_semi").dropDuplicates(
        [key, *same])
    member = chosen.select(F.col(key).alias("id"), F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "value")).select(
        "id", "n", F.xxhash64("band", "value").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    member = saved(spark, member.join(shared, "bucket"), "buckets")
    wanted = member.select(F.col("id").alias(key)).distinct()
    sets = saved(spark, full_sets(frame.join(wanted, key, "left_semi"), size, key, text), "sets")

    links = saved(spark, confirmed(member.where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(),
                                   sets, percent), "links")
    links = links.unionByName(saved(spark, _open_links(member, sets, links, percent), "links"))
    groups = connected_components(links).withColumnRenamed("id", "first_id")
    classes = classes.join(groups, "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("class_id"))
    found = sketches.drop("bands").join(classes, same, "left")
    return found.select(key, "n_shingles", F.when(F.col(key).isNotNull(), F.coalesce("class_id", key)).alias("component_id"))


def _open_links(member: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a bucket and are not connected yet.

    The full sets are compared inside the join, in the first bucket that a pair shares, so
    only links leave it, however large the bucket.
    """
    spark = member.sparkSession
    group = connected_components(links)
    labelled = member.join(group, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("one"), F.max("component").alias("two")).where("one < two")
    rest = saved(spark, labelled.join(mixed.select("bucket"), "bucket", "left_semi"), "open")
    # Elements held by one open document alone cannot be shared with a partner.
    elements = sets.join(rest.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).select(
        "id", F.explode("elements").alias("element"))
    lone = elements.groupBy("element").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(
        F.count("*").alias("lone"))
    rest = rest.join(lone, "id", "left").withColumn("core", F.col("n") - F.coalesce("lone", F.lit(0)))
    smallest = rest.groupBy("bucket").agg(F.min("n").alias("least"))
    hubs = rest.where("id = hub").select("bucket", F.col("component").alias("main"))
    live = rest.join(smallest, "bucket").join(hubs, "bucket").where(
        similar(F.col("core"), F.col("n"), F.greatest("least", "core"), percent))
    live = live.groupBy("id").agg(F.collect_set("bucket").alias("buckets"), F.first("component").alias("component"),
                                  F.first("n").alias("n"), F.first("core").alias("core"), F.collect_set(
                                      F.when(F.col("component") != F.col("main"), F.col("bucket"))).alias("apart"))
    live = saved(spark, live.join(sets.dropDuplicates(["id"]), "id"), "live")
    one = live.select(F.explode("apart").alias("bucket"), *(F.col(c).alias(f"{c}_a") for c in ("id", "n", "core", "component", "apart", "elements")))
    two = live.select(F.explode("buckets").alias("bucket"), "id", "n", "core", "component", "buckets", "elements")
    once = F.array_min(F.array_intersect("apart_a", "buckets")) == F.col("bucket")
    found = one.join(two, "bucket").where(
        (F.col("component") != F.col("component_a")) & similar(F.least("core", "core_a"), F.col("n"), F.col("n_a"), percent)
        & once & similar(F.size(F.array_intersect("elements", "elements_a")), F.col("n"), F.col("n_a"), percent))
    return found.select(F.least("id", "id_a").alias("a"), F.greatest("id", "id_a").alias("b")).distinct()


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles are at least 80% alike."""
    found = near_duplicates(read_table(spark, root, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
