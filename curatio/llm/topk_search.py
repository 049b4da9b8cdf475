"""Exact search for the vectors with the highest inner products, by KD-trees over shards.

Each shard is split at medians into boxes.  A query visits boxes in the order of the highest
score that they could hold, and stops when no box can beat its k-th hit.  Queries search
their own shard first and take the k-th score found there along to all others.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from curatio.workspace import materialize

SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
LEAF_ROWS = 128


def quantised(vector: Column) -> Column:
    """Each component x as floor(256 * x); null if one is null or not finite, or the vector is null."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


class KdTree:
    """Median splits of a shard, with the tight bounding box and least id of every node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.leaves, self.children, low, high, least = [], [], [], [], []
        waiting = [(np.lexsort((ids,)), None, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = len(low)
            part = vectors[rows]
            low.append(part.min(0))
            high.append(part.max(0))
            least.append(int(ids[rows].min()))
            self.children.append([0, 0])
            if parent is not None:
                self.children[parent][side] = node
            if len(rows) <= LEAF_ROWS:
                self.leaves.append((ids[rows], part))
                continue
            self.leaves.append(None)
            axis = int(np.argmax(high[-1] - low[-1])) if part.shape[1] else 0
            by_axis = rows[np.argsort(part[:, axis], kind="stable")] if part.shape[1] else rows
            waiting += [(by_axis[: len(rows) // 2], node, 0), (by_axis[len(rows) // 2:], node, 1)]
        self.low, self.high, self.least = np.array(low), np.array(high), least

    def search(self, own_id: int, query: np.ndarray, k: int, worst: tuple[int, int] | None) -> list[tuple[int, int]]:
        """Up to ``k`` best ``(-score, id)`` that beat ``worst``, the k-th hit known so far."""
        bounds = (self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)).tolist()
        best: list[tuple[int, int]] = []
        boxes = [(-bounds[0], self.least[0], 0)]
        while boxes:
            bound, least, node = heapq.heappop(boxes)
            if worst is not None and (bound, least) > worst:
                break  # no box left can hold a better hit
            if self.leaves[node] is None:
                for child in self.children[node]:
                    heapq.heappush(boxes, (-bounds[child], self.least[child], child))
                continue
            ids, vectors = self.leaves[node]
            scores = vectors @ query
            good = ids != own_id
            if worst is not None:
                good &= scores >= -worst[0]
            if good.any():
                hits = zip((-scores[good]).tolist(), ids[good].tolist())
                best = heapq.nsmallest(k, best + [h for h in hits if worst is None or h < worst])
                if len(best) == k:
                    worst = best[-1]
        return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _search(k: int):
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(queries) and len(shard):
            tree = KdTree(shard["vec_id"].to_numpy(), _matrix(shard["vector"]))
            known = zip(queries["score"].to_pylist(), queries["hit"].to_pylist())
            for query, vector, (score, hit) in zip(queries["vec_id"].to_pylist(), _matrix(queries["vector"]), known):
                worst = None if score is None else (-score, hit)
                found += [(query, i, -s) for s, i in tree.search(query, vector, k, worst)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                        names=["query_id", "vec_id", "score"])

    return search


def _candidates(rows: DataFrame, keys: list[str]) -> GroupedData:
    """``rows`` by ``keys``, with columns of its own, as Spark can't cogroup a frame with itself."""
    return rows.select(*(F.col(c).alias(c) for c in [*keys, "vec_id", "vector"])).groupBy(*keys)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest integer inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries, and every
    other row with a vector of the same length is a candidate.  Ties go to the smaller
    ``vec_id``.  Rows that are null, or hold a null or non-finite component, take no part;
    neither do rows without ``vec_id``.  A query with fewer than ``k`` candidates gets them
    all.  Rows that repeat a ``vec_id`` are never hits of each other.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("vector"), is_query.alias("is_query"))
    rows = materialize(rows.where("vector IS NOT NULL").withColumn("length", F.size("vector")), "vectors")
    sizes = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1))).first()
    shards, blocks = (max(1, math.ceil(n / most)) for n, most in zip(sizes, (shard_rows, query_rows)))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = rows.where("is_query").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int"))
    shape = "query_id long, vec_id long, score long"
    nothing = F.lit(None).cast("long")

    keys = ["shard", "length"]
    at_home = queries.select(*keys, "vec_id", "vector", nothing.alias("score"), nothing.alias("hit"))
    home = materialize(at_home.groupBy(*keys).cogroup(_candidates(rows, keys))
                       .applyInArrow(_search(k), shape), "home-hits")
    if shards > 1:
        worst = home.groupBy("query_id").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.struct((-F.col("score")).alias("score"), F.col("vec_id").alias("hit"))).alias("last")).where(
            F.col("n") >= k).select(F.col("query_id").alias("vec_id"), (-F.col("last.score")).alias("score"), "last.hit")
        keys = ["shard", "block", "length"]
        away = queries.join(worst, "vec_id", "left").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(
            "other != shard").select(F.col("other").alias("shard"), "block", "length", "vec_id", "vector", "score", "hit")
        dealt = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        home = home.unionAll(away.groupBy(*keys).cogroup(_candidates(dealt, keys)).applyInArrow(_search(k), shape))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return home.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
