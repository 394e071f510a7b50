"""Approximate nearest neighbours over a graph built by NN-descent.

The graph starts from blocks of vectors that lie near the same reference vectors. Each
round then joins every node with its neighbours and the nodes that name it as one, and
compares these with each other: neighbours of a common node are likely neighbours too.
Queries walk the graph greedily: the nearest nodes found so far are expanded until all
of them have been. Vectors travel as one byte for each component; the final ranking
uses the original ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctstrata.llm.batches import whole_groups
from acctstrata.llm.storage import materialize
from acctstrata.llm.top_k import finite_vectors

EDGE = "src long, dst long, dist float"
#: Reference vectors of one starting table, and rows compared with each other in a block of it.
PIVOTS, BLOCK = 256, 2048


def _pack(vectors: np.ndarray) -> list[bytes]:
    """A scale and one signed byte for each component."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return [s.tobytes() + v.tobytes() for s, v in zip(scale, small)]


def _unpack(codes) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    scale = np.ascontiguousarray(raw[:, :8]).view(np.float64)
    return (raw[:, 8:].view(np.int8) * scale).astype(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None]
    return np.maximum(squares - 2 * (a @ b.T), 0)


def _nearest(edges: DataFrame, key: str, other: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy("dist", other))
    return edges.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _starting_edges(codes: DataFrame, k: int, tables: int, seed: int) -> DataFrame:
    """Near neighbours among vectors that share their nearest reference vector."""
    chosen = codes.orderBy(F.xxhash64("node", F.lit(seed))).limit(PIVOTS * tables).collect()
    pivots = [_unpack([r["code"] for r in chosen[t::tables]]) for t in range(tables) if chosen[t::tables]]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _unpack(batch.code) if len(batch) else None
            for number, references in enumerate(pivots if len(batch) else []):
                away = _distances(vectors, references)
                cell = away.argmin(axis=1)
                yield batch.assign(cell=number * PIVOTS + cell, away=away.min(axis=1))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in np.array_split(np.arange(len(batch)), math.ceil(len(batch) / BLOCK)):
                nodes, vectors = batch.node.to_numpy()[block], _unpack(batch.code.iloc[block])
                away = _distances(vectors, vectors)
                np.fill_diagonal(away, np.inf)
                near = min(k, len(block) - 1)
                if near > 0:
                    best = np.argpartition(away, near - 1, axis=1)[:, :near]
                    yield pd.DataFrame({"src": nodes.repeat(near), "dst": nodes[best].ravel(),
                                        "dist": np.take_along_axis(away, best, 1).ravel()})

    dealt = codes.mapInPandas(deal, "node long, code binary, cell int, away float")
    parts = max(1, codes.count() * tables // (4 * BLOCK))
    laid = dealt.repartitionByRange(parts, "cell", "away", "node").sortWithinPartitions("cell", "away", "node")
    return laid.mapInPandas(compare, EDGE)


def _members(edges: DataFrame, k: int) -> DataFrame:
    """For every node, its neighbours and the nearest ``k`` nodes that name it as theirs."""
    back = _nearest(edges, "dst", "src", k).select(F.col("dst").alias("node"), F.col("src").alias("member"))
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("member")).unionByName(back).distinct()


def _local_join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the members of each node; keep pairs closer than a member's farthest neighbour."""
    for rows in whole_groups(batches, "node"):
        members, worst, vectors = rows.member.to_numpy(), rows.worst.to_numpy(), _unpack(rows.code)
        cuts = np.flatnonzero(np.diff(rows.node.to_numpy())) + 1
        found = []
        for low, high in zip([0, *cuts], [*cuts, len(rows)]):
            away = _distances(vectors[low:high], vectors[low:high])
            np.fill_diagonal(away, np.inf)
            a, b = np.nonzero(away < worst[low:high, None])
            found.append((members[low + a], members[low + b], away[a, b]))
        src, dst, dist = (np.concatenate(x) for x in zip(*found))
        yield pd.DataFrame({"src": src, "dst": dst, "dist": dist}).drop_duplicates(["src", "dst"])


def neighbour_graph(codes: DataFrame, k: int = 30, tables: int = 4, rounds: int = 4, seed: int = 42) -> DataFrame:
    """``src``, ``dst`` and squared distance of about the ``k`` nearest nodes of every node.

    A node that very many others name as a neighbour is compared with its nearest ones
    only; the others still reach it over their own edges.
    """
    start = _starting_edges(codes, k, tables, seed).groupBy("src", "dst").agg(F.min("dist").alias("dist"))
    edges = materialize(_nearest(start, "src", "dst", k))
    for _ in range(rounds):
        worst = edges.groupBy("src").agg(F.max("dist").alias("worst")).withColumnRenamed("src", "member")
        rows = _members(edges, k).join(codes.withColumnRenamed("node", "member"), "member").join(worst, "member")
        found = rows.repartition("node").sortWithinPartitions("node").mapInPandas(_local_join, EDGE)
        merged = edges.unionByName(found).groupBy("src", "dst").agg(F.min("dist").alias("dist"))
        edges = materialize(_nearest(merged, "src", "dst", k))
    return edges


def _walk(edges: DataFrame, codes: DataFrame, queries: DataFrame, beam: int, k: int) -> DataFrame:
    """``query`` and ``node``: the ``beam`` nearest nodes that a greedy walk finds from each query's start."""
    links = _members(edges, k).join(codes.withColumnRenamed("node", "member"), "member")
    graph = materialize(links.groupBy("node").agg(F.collect_list(F.struct("member", "code")).alias("near")))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                asked, away = _unpack(batch.asked), []
                for own, near in zip(asked, batch.codes):
                    away.append(_distances(own[None], _unpack(near))[0])
                yield pd.DataFrame({"query": batch["query"].to_numpy().repeat([len(x) for x in away]),
                                    "node": np.concatenate(list(batch.members)), "dist": np.concatenate(away)})

    seen = queries.select("query", F.col("start").alias("node"), F.lit(0.0).cast("float").alias("dist"), F.lit(False).alias("done"))
    while True:
        fresh = seen.where("not done").join(queries.select("query", F.col("code").alias("asked")), "query")
        steps = fresh.join(graph, "node").select(
            "query", "asked", F.col("near.member").alias("members"), F.col("near.code").alias("codes"))
        found = steps.mapInPandas(visit, "query long, node long, dist float").withColumn("done", F.lit(False))
        merged = seen.withColumn("done", F.lit(True)).unionByName(found).groupBy("query", "node").agg(
            F.min("dist").alias("dist"), F.max("done").alias("done"))
        seen = materialize(_nearest(merged, "query", "node", beam))
        if seen.where("not done").isEmpty():
            return seen.select("query", "node", "dist")


def nearest_neighbours(rows: DataFrame, is_query: str, k: int = 10, degree: int = 30, beam: int = 200,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of about the ``k`` nearest rows of each query.

    Queries are the rows that fulfil the SQL condition ``is_query`` on ``vec_id``; each
    starts its walk at its own node. The score is the Euclidean distance of the
    original vectors; ties go to the smaller id, and a query does not match itself.
    Equal vectors share a node, whose smallest ids answer for it. Null, zero and
    non-finite vectors take no part, nor do those whose length differs from most.
    """
    sound = finite_vectors(rows, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
    sound = sound.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    length = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    digest = F.concat_ws(":", F.xxhash64("vector"), F.xxhash64(F.reverse("vector")))
    sound = materialize(sound.where(F.size("vector") == length["n"]).withColumn("digest", digest))
    order = Window.partitionBy("digest").orderBy("vec_id")
    copies = sound.select("digest", "vec_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    nodes = materialize(copies.groupBy("digest").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_set("vec_id")).alias("ids")))
    firsts = sound.join(nodes.select(F.col("node").alias("vec_id")), "vec_id").dropDuplicates(["vec_id"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"node": batch.vec_id, "code": _pack(np.stack(batch.vector))})

    codes = materialize(firsts.select("vec_id", "vector").mapInPandas(encode, "node long, code binary"))
    edges = neighbour_graph(codes, degree)
    asked = sound.where(is_query).dropDuplicates(["vec_id"])
    starts = asked.select(F.col("vec_id").alias("query"), "digest").join(nodes, "digest").select("query", F.col("node").alias("start"))
    queries = materialize(starts.join(codes.select(F.col("node").alias("start"), "code"), "start"))
    near = _nearest(_walk(edges, codes, queries, beam, degree), "query", "node", 4 * k)
    exact = (
        near.join(firsts.select(F.col("vec_id").alias("node"), "vector"), "node").join(nodes.select("node", "ids"), "node")
        .join(asked.select(F.col("vec_id").alias("query"), F.col("vector").alias("own")), "query")
    )
    squares = F.zip_with("own", "vector", lambda a, b: (a - b) * (a - b))
    scored = exact.select(F.col("query").alias("query_id"), F.explode("ids").alias("vec_id"),
                          F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("score"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = scored.where("vec_id != query_id").withColumn("rank", best).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
