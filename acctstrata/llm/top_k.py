"""Exact top-k inner products by reading sorted lists, without random access.

Candidates are dealt into shards. A shard keeps one list for each vector component,
sorted by value. The lists are read side by side, for a block of queries at once, and
each query uses the end of a list that adds most to its score. What has been read gives
every candidate a lower bound, and the value each list has reached gives an upper bound.
Reading stops once few other candidates' upper bounds reach the k-th lower bound; the
final scores of those left are then resolved. The best of every shard meet in one short
list for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctstrata.llm.storage import materialize

SHARD_ROWS, QUERY_ROWS = 4096, 512
#: Reading also stops once only one row in so many can still qualify; these are resolved.
RESOLVED = 4


def finite_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows whose vector holds finite components only."""
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & (F.size(v) > 0)
    return rows.select(F.col(vec_id).alias("vec_id"), v.alias("vector")).where(F.col("vec_id").isNotNull() & sound)


class SortedLists:
    """The sorted component lists of one shard, each readable from either end."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(vectors.T, self.rows, 1).astype(np.float32)
        self.largest = np.abs(self.values[:, [0, -1]]).max(axis=1)

    def _read(self, depth: int, from_top: bool) -> tuple[np.ndarray, np.ndarray]:
        """Two bounds of every row's components after reading ``depth`` entries of each list.

        An unread component lies between the last value read and the list's other end; for
        one that has been read, both bounds are its value.
        """
        part = slice(-depth, None) if from_top else slice(0, depth)
        last, end = (-depth, 0) if from_top else (depth - 1, -1)
        bounds = []
        for unread in (self.values[:, last], self.values[:, end]):
            bound = np.repeat(unread[:, None], len(self.ids), axis=1)
            np.put_along_axis(bound, self.rows[:, part], self.values[:, part], 1)
            bounds.append(bound)
        return bounds[0], bounds[1]

    def candidates(self, queries: np.ndarray, own: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
        """For each query, a mask of the rows that can be among its ``k`` best.

        A query's own id cannot. Neither can rows below ``known``, the k-th score that
        other shards have reached.
        """
        count, components = self.vectors.shape
        weights = queries.astype(np.float32)
        upward, downward = np.maximum(weights, 0), np.minimum(weights, 0)
        # More than single precision can lose in a sum of so many products.
        slack = 1 + components * 2.0**-22 * (np.abs(weights) @ self.largest)
        alive = self.ids != own[:, None]
        others, reading = alive.copy(), np.arange(len(queries))
        depth = count // (2 if np.isfinite(known).any() else 4)
        while k < count and 0 < depth < count and len(reading):
            (low, high), (top, bottom) = self._read(depth, False), self._read(depth, True)
            lower = upward[reading] @ bottom + downward[reading] @ high
            upper = upward[reading] @ top + downward[reading] @ low
            lower[~others[reading]] = -np.inf
            floor = np.maximum(known[reading], np.partition(lower, -k, axis=1)[:, -k])
            alive[reading] = others[reading] & (upper >= (floor - 2 * slack[reading])[:, None])
            reading = reading[alive[reading].sum(axis=1) > max(8 * k, count // RESOLVED)]
            depth += max(1, count // 8)
        return alive

    def best(self, queries: np.ndarray, own: np.ndarray, k: int, known: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each query, ids and exact scores of its ``k`` best candidates, ties to smaller ids."""
        highest = float(np.abs(queries.astype(float)).max(initial=0)) * float(self.largest.sum(dtype=float))
        # Whole numbers are exact as doubles up to 2^53 and as long integers up to 2^63; Python's own have no end.
        exact = self.vectors.astype(float if highest < 2**53 else np.int64 if highest < 2**62 else object)
        ids, scores = [], []
        for query, alive in zip(queries.astype(exact.dtype), self.candidates(queries, own, k, known)):
            left = np.flatnonzero(alive)
            found = exact[left] @ query
            if exact.dtype == object:
                if max(map(abs, found), default=0) >= 2**63:
                    raise OverflowError("a score does not fit a 64-bit integer")
                found = found.astype(np.int64)
            if len(left) > k:
                near = found >= np.partition(found, -k)[-k]
                left, found = left[near], found[near]
            top = np.lexsort((self.ids[left], -found))[:k]
            ids.append(self.ids[left][top])
            scores.append(found[top].astype(np.int64))
        return ids, scores


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int, scale: int = 256,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for every query.

    The score is the inner product of components floored after multiplying by
    ``scale``. Ties go to the smaller id; a query does not match its own id, and one
    whose row is repeated is answered once. Scores are exact; one that does not fit a
    64-bit integer is an error. Vectors that are null, empty, or hold null or non-finite components take no part, nor do
    vectors whose length differs from most. An empty table gives no row.
    """
    def scaled(df: DataFrame) -> DataFrame:
        whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
        return finite_vectors(df, vec_id, vector).select("vec_id", whole.alias("vector"))

    everything, asked = materialize(scaled(rows)), materialize(scaled(queries))
    length = everything.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return everything.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    everything, asked = (d.where(F.size("vector") == length["n"]) for d in (everything, asked))
    asked = asked.dropDuplicates(["vec_id"])
    shards, blocks = (max(1, math.ceil(d.count() / n)) for d, n in ((everything, SHARD_ROWS), (asked, QUERY_ROWS)))

    def packed(df: DataFrame, parts: int, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)
        members = F.collect_list(F.struct("vec_id", "vector"))
        return df.groupBy(part).agg(members["vec_id"].alias(f"{name}_ids"), F.flatten(members["vector"]).alias(f"{name}_vectors"))

    spread = packed(everything, shards, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = spread.join(packed(asked, blocks, "block"), "block")
    pairs = pairs.repartitionByRange(max(1, shards * blocks // 4), "block", "shard").sortWithinPartitions("block")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, reached = None, None
        for pair in (p for batch in batches for p in batch.itertuples()):
            lists = SortedLists(np.asarray(pair.shard_ids), np.asarray(pair.shard_vectors, np.int64).reshape(-1, length["n"]))
            wanted = np.asarray(pair.block_vectors, np.int64).reshape(-1, length["n"])
            if block != pair.block:
                block, reached = pair.block, np.full((len(wanted), k), -np.inf)
            own = np.asarray(pair.block_ids)
            ids, scores = lists.best(wanted, own, k, reached[:, 0])
            for at, found in enumerate(scores):
                reached[at] = np.sort(np.concatenate((reached[at], found)))[-k:]
            yield pd.DataFrame({"query_id": own.repeat([len(x) for x in ids]), "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    found = pairs.mapInPandas(run, "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
