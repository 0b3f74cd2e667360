"""Approximate nearest neighbours with a robust-pruned directed graph per shard.

Vectors are dealt into shards of a few thousand.  In each shard a greedy search from a
central vector proposes neighbours for every vector; pruning keeps the nearest one and drops
others that are clearly closer to a kept one than to the vector itself, relaxed by a
factor, so edges point in diverse directions.  A query walks each shard's graph with a beam.

Equal vectors are one node.  Vectors that are null, all zero, or hold a null or
non-finite component take no part; vectors are only compared with others as long.  Of several
vectors under one id the smallest counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from voltline.session import read_table, saved

SHARD = 4096
DEGREE = 24
BEAM = 64
EXPAND = 4
RELAX = 1.2
BATCH = 512


def _squares(x: np.ndarray, ids: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own list of vectors."""
    gap = x[ids] - q[:, None, :]
    return np.einsum("ijk,ijk->ij", gap, gap)


def _drop_repeats(ids: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Distances with every repeated id but one set to infinity."""
    order = np.argsort(ids, axis=1, kind="stable")
    sorted_ids = np.take_along_axis(ids, order, 1)
    again = np.c_[np.zeros(len(ids), bool), sorted_ids[:, 1:] == sorted_ids[:, :-1]]
    out = far.copy()
    np.put_along_axis(out, order, np.where(again, np.inf, np.take_along_axis(far, order, 1)), 1)
    return out


def beam_search(x: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The best nodes met on a greedy walk, nearest first, and their squared distances."""
    beam = min(beam, len(x))
    all_ids, all_far = [], []
    for a in range(0, len(queries), BATCH):
        q = queries[a:a + BATCH]
        ids = np.full((len(q), beam), entry)
        far = np.full((len(q), beam), np.inf, dtype=np.float32)
        far[:, 0] = _squares(x, ids[:, :1], q)[:, 0]
        done = np.zeros(ids.shape, dtype=bool)
        while True:
            waiting = np.where(done, np.inf, far)
            next_ = np.argsort(waiting, axis=1, kind="stable")[:, :EXPAND]
            fresh = np.isfinite(np.take_along_axis(waiting, next_, 1))
            if not fresh.any():
                break
            np.put_along_axis(done, next_, True, 1)
            new = np.where(fresh[:, :, None], graph[np.take_along_axis(ids, next_, 1)], entry).reshape(len(q), -1)
            ids, far = np.c_[ids, new], np.c_[far, _squares(x, new, q)]
            # Nodes already in the beam come first, so they keep their mark.
            far = _drop_repeats(ids, far)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            done = np.take_along_axis(np.c_[done, np.zeros(new.shape, bool)], best, 1)
            ids, far = np.take_along_axis(ids, best, 1), np.take_along_axis(far, best, 1)
        all_ids.append(ids)
        all_far.append(far)
    return np.concatenate(all_ids), np.concatenate(all_far)


def robust_prune(x: np.ndarray, nodes: np.ndarray, ids: np.ndarray, relax: float, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` diverse neighbours per node from its candidates; free places repeat the nearest."""
    out = np.empty((len(nodes), degree), dtype=np.int64)
    for a in range(0, len(nodes), BATCH):
        own, near = nodes[a:a + BATCH], ids[a:a + BATCH]
        far = _drop_repeats(near, _squares(x, near, x[own]))
        far[near == own[:, None]] = np.inf
        v = x[near]
        size = np.einsum("ijk,ijk->ij", v, v)
        between = size[:, :, None] + size[:, None, :] - 2 * v @ v.transpose(0, 2, 1)
        rows = np.arange(len(own))
        left = far.copy()
        for k in range(degree):
            pick = left.argmin(axis=1)
            some = np.isfinite(left[rows, pick])
            chosen = near[rows, pick]
            out[a:a + BATCH, k] = np.where(some, chosen, out[a:a + BATCH, 0] if k else own)
            left[relax * relax * between[rows, pick] <= far] = np.inf
            left[rows, pick] = np.inf
    return out


def build_graph(x: np.ndarray, seed: int = 1) -> tuple[np.ndarray, int]:
    """Neighbours of every vector and the node where searches start."""
    n = len(x)
    entry = int(((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.random.default_rng(seed).integers(0, n, (n, DEGREE))
    nodes = np.arange(n)
    for relax in (1.0, RELAX):
        met, _ = beam_search(x, graph, entry, x, BEAM // 2)
        graph = robust_prune(x, nodes, np.c_[met, graph], relax)
        # Edges back: every node also considers those that chose it, the nearest first.
        source, target = np.repeat(nodes, DEGREE), graph.ravel()
        far = ((x[source] - x[target]) ** 2).sum(axis=1)
        order = np.lexsort((far, target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.repeat(nodes[:, None], 2 * DEGREE, axis=1)
        few = place < 2 * DEGREE
        back[target[few], place[few]] = source[few]
        graph = robust_prune(x, nodes, np.c_[graph, back], relax)
    return graph, entry


def usable(vector: Column) -> Column:
    """Whether a vector can be compared."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(frame: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every query: ``query_id``, ``rank``, key and ``score``
    (Euclidean distance).  A query's own row is no candidate; ties go to the smaller key.
    """
    spark = frame.sparkSession
    rows = frame.where(usable(F.col(vector)) & F.col(key).isNotNull()).groupBy(key).agg(F.min(vector).alias("vector"))
    rows = saved(spark, rows, "vectors")
    # One node per distinct vector, with as many of its smallest ids as any answer can need.
    order = W.partitionBy("vector").orderBy(key)
    nodes = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list(key)).alias("members"))
    nodes = saved(spark, nodes.withColumn("node", F.col("members")[0]).withColumn("dims", F.size("vector")), "nodes")
    queries = rows.where(is_query).select(F.col(key).alias("query_id"), "vector", F.size("vector").alias("dims"))
    shards, blocks = -(-nodes.count() // SHARD) or 1, -(-queries.count() // SHARD) or 1

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        graph, entry = build_graph(np.stack(part["vector"]).astype(np.float32))
        return part.assign(at=np.arange(len(part)), edges=list(graph), entry=entry)

    cut = nodes.select("node", "vector", "dims", F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"))
    graphs = saved(spark, cut.groupBy("dims", "shard").applyInPandas(
        build, "node long, vector array<float>, dims int, shard long, at long, edges array<long>, entry long"), "graphs")

    def search(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(asked):
            return pd.DataFrame({"query_id": [], "node": [], "score": []})
        part = part.sort_values("at", ignore_index=True)
        x, q = np.stack(part["vector"]), np.stack(asked["vector"])
        ids, far = beam_search(x.astype(np.float32), np.stack(part["edges"]), int(part["entry"][0]), q.astype(np.float32))
        ids, far = ids[:, :2 * k], far[:, :2 * k]
        exact = np.sqrt(((x[ids].astype(float) - q[:, None, :].astype(float)) ** 2).sum(axis=2))
        found = pd.DataFrame({"query_id": np.repeat(asked["query_id"].to_numpy(), ids.shape[1]),
                              "node": part["node"].to_numpy()[ids.ravel()], "score": exact.ravel()})
        return found[np.isfinite(far.ravel())]

    each = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).select("*", each(shards, "shard"))
    found = graphs.select("*", each(blocks, "block")).groupBy("dims", "shard", "block").cogroup(
        asked.groupBy("dims", "shard", "block")).applyInPandas(search, "query_id long, node long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", key))
    return found.join(nodes.select("node", "members"), "node").select("query_id", F.explode("members").alias(key), "score").where(
        F.col("query_id") != F.col(key)).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def neighbours_of_samples(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every row whose id is divisible by 100."""
    return nearest(read_table(spark, root, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)
