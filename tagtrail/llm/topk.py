"""Exact top-k search by inner product, without random access to the sorted lists.

Candidates are dealt into shards. A shard keeps one list per vector component, sorted by value. For
a query each list is read from the end that adds most to the score, a stretch at a time and all
lists equally deep. What has been read of a candidate gives a lower and an upper bound of its score.
Reading stops when no candidate that was not seen yet can get in; the final scores of those that may
qualify are then resolved exactly in whole numbers, and the shards' best are merged. One shard is searched
first: its k-th score is the bar that candidates of all other shards have to reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.llm.tables import keep

SHARD_ROWS, BLOCK_QUERIES = 2048, 2048
#: The first stretch read of every list, as a part of its length; each next one is as long as all before.
FIRST_STRETCH = 1 / 4


class SortedLists:
    """The components of one shard's vectors as sorted lists, rising and falling."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.whole, self.ids = vectors[by_id], ids[by_id]
        self.vectors = self.whole.astype(np.float64)
        self.largest = np.abs(self.vectors).max(initial=0)
        order = np.argsort(self.vectors, axis=0, kind="stable")
        values = np.take_along_axis(self.vectors, order, axis=0)
        # list 2c rises and list 2c + 1 falls in component c; each is one stretch of memory
        self.order = np.stack([order.T, order[::-1].T], axis=1).reshape(-1, len(ids))
        self.values = np.stack([values.T, values[::-1].T], axis=1).reshape(-1, len(ids))

    def top(
        self, query: np.ndarray, own: int, k: int, least: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but those with the id ``own``.

        Vectors that score below ``least`` are left out.
        """
        other = self.ids != own
        used = np.flatnonzero(query)
        chosen = np.flatnonzero(other)
        # no sum of products is larger; floating point holds whole numbers below 2**53 exactly
        reach = self.largest * np.abs(query.astype(np.float64)).sum()
        if len(used) and len(chosen) > k:
            slack = 0.5 + reach * len(used) * 2.0**-50
            floor = -np.inf if least is None else least - slack
            chosen = self._qualified(query[used].astype(np.float64), used, other, k, floor, slack)
        vectors = self.vectors if reach < 2**53 else self.whole
        scores = (vectors[chosen] @ query).astype(np.int64)
        if least is not None:
            chosen, scores = chosen[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[chosen], -scores))[:k]
        return self.ids[chosen[best]], scores[best]

    def _qualified(
        self, query: np.ndarray, used: np.ndarray, other: np.ndarray, k: int, floor: float, slack: float
    ) -> np.ndarray:
        """Places of the vectors that may be among the ``k`` best and reach ``floor``.

        ``slack`` is more than the bounds can be off by rounding.
        """
        n = len(self.ids)
        lists, query = 2 * used + (query > 0), query[:, None]
        worst = self.values[lists, -1:] * query
        # what is known of a score, and for the rest the least that each list can still give
        lower = np.full(n, worst.sum())
        read, depth = 0, max(k, int(n * FIRST_STRETCH))
        while True:
            depth = min(depth, n)
            gains = self.values[lists, read:depth] * query
            frontier = gains[:, -1:]
            lower += np.bincount(self.order[lists, read:depth].ravel(), (gains - worst).ravel(), n)
            bar = max(floor, np.partition(np.where(other, lower, -np.inf), -k)[-k] - slack)
            # nothing unseen adds more than the frontier; while that reaches the bar, read on
            if depth == n or frontier.sum() < bar:
                break
            read, depth = depth, 2 * depth
        rest = np.broadcast_to(frontier - worst, (len(lists), depth)).ravel()
        upper = lower + (frontier - worst).sum() - np.bincount(
            self.order[lists, :depth].ravel(), rest, n
        )
        return np.flatnonzero(other & (upper >= bar))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def whole_vector(vector: Column, scale: int = 1024) -> Column:
    """The components as whole numbers, floor(scale * x); null if one is null or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(
        ~bad & (F.size(numbers) > 0),
        F.transform(numbers, lambda x: F.floor(x * scale).cast("long")),
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, smaller ids first in ties.

    Both tables have ``vec_id`` and ``vector`` (array of long; scores must stay below 2**63). Returns
    query_id, rank (from 1), vec_id and score. A query never finds its own id. Only vectors of the
    same length are compared; null vectors and ids take no part. Fewer than k candidates are all
    returned; empty tables give an empty result; queries with the same id are answered as one.
    """
    usable = "vec_id is not null and vector is not null"
    queries = queries.where(usable).select("vec_id", "vector").dropDuplicates(["vec_id"])
    queries = keep(queries, "query-vectors")
    candidates = candidates.where(usable).select("vec_id", "vector")
    shards = -(-candidates.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    width = F.size("vector").alias("width")

    def dealt(ids: Column, n: int) -> Column:
        return F.pmod(F.xxhash64(ids), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    right = candidates.select(
        "*", width, dealt(F.col("vec_id"), shards).alias("shard"), every(blocks).alias("block")
    )

    def search(key: tuple, asked: pa.Table, there: pa.Table) -> pa.Table:
        size = key[0].as_py()
        found: list[tuple] = []
        if asked.num_rows and there.num_rows:
            lists = SortedLists(_matrix(there["vector"], size), there["vec_id"].to_numpy())
            rows = zip(asked["vec_id"].to_numpy(), _matrix(asked["vector"], size), asked["least"].to_pylist())
            for own, query, least in rows:
                ids, scores = lists.top(query, own, k, least)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [
            np.concatenate(c) for c in zip(*found)
        ] if found else [np.array([], np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ("width", "shard", "block")

    def best_of(asked: DataFrame, there: DataFrame) -> DataFrame:
        return (
            asked.select("*", width, dealt(F.col("vec_id"), blocks).alias("block"))
            .groupBy(*keys)
            .cogroup(there.groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long")
        )

    no_bar = F.lit(None).cast("long").alias("least")
    best = best_of(queries.select("*", no_bar, F.lit(0).alias("shard")), right.where("shard = 0"))
    if shards > 1:
        best = keep(best, "first-shard")
        bars = best.groupBy("query_id").agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least")
        )
        others = F.explode(F.sequence(F.lit(1), F.lit(shards - 1))).alias("shard")
        barred = queries.join(bars, queries["vec_id"] == bars["query_id"], "left")
        best = best.unionByName(
            best_of(barred.select("vec_id", "vector", "least", others), right.where("shard > 0"))
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
