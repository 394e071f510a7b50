"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables.

A fingerprint is cut into d + 3 blocks of bits. Two fingerprints that differ in at most d
bits agree on at least three whole blocks, so one table for every three blocks brings each
linked pair together. With d = 3, a table's key has about 32 bits, which few unlike
fingerprints share even among billions. Within a key, the distances of each fingerprint to fixed reference fingerprints are computed once; two fingerprints
whose distances to any reference differ by more than d cannot be within d of each
other, and only the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctstrata.llm.batches import whole_groups
from acctstrata.llm.components import connected_components
from acctstrata.llm.storage import materialize

SEED = 42
#: Reference fingerprints, from a fixed generator.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints of one key that a task compares at once; more are split into blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles: the bits set in over half of their XXH64 hashes."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    votes, count = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*parts))), np.uint64, count)
    for at in range(0, count, 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a signed long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fp"])

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, fp long")


def _close_pairs(fps: np.ndarray, groups: np.ndarray, sides: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join everything the groups' pairs within ``distance`` join; ``groups`` is sorted.

    ``sides`` marks the two blocks of a split key: there only pairs across are needed.
    """
    pivots = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(len(fps))
    lefts, rights, step = [], [], 0
    while True:
        step += 1
        left = left[left + step < len(fps)]
        left = left[groups[left] == groups[left + step]]
        if not len(left):
            break
        right = left + step
        pair = (sides[left] != sides[right]) | (sides[left] == 0)
        near = pair & (np.abs(pivots[left] - pivots[right]).max(axis=1) <= distance)
        a, b = left[near], right[near]
        close = np.bitwise_count(fps[a] ^ fps[b]) <= distance
        lefts.append(a[close])
        rights.append(b[close])
    a, b = (np.concatenate(x) if x else np.empty(0, int) for x in (lefts, rights))
    roots = _roots(len(fps), a, b)
    inner = np.flatnonzero(roots != np.arange(len(fps)))
    return inner, roots[inner]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position linked to each position, directly or not."""
    roots = np.arange(size)
    while len(a):
        x, y = roots[a], roots[b]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (deeper := roots[roots]).tobytes() != roots.tobytes():
            roots = deeper
        split = roots[a] != roots[b]
        a, b = a[split], b[split]
    return roots


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``-``b`` between representatives that connect all fingerprints within ``distance`` bits.

    ``distinct`` has each ``fp`` once with its ``node``. A key that very many
    fingerprints share is split into blocks, and every pair of its blocks is compared
    in a task of its own.
    """
    edges = [round(64 * i / (distance + 3)) for i in range(distance + 4)]
    masks = [sum((1 << high) - (1 << low) for low, high in chosen) for chosen in combinations(zip(edges, edges[1:]), 3)]
    bands = [F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(mask - (mask >> 63 << 64)).cast("long")).alias("value"))
             for i, mask in enumerate(masks)]
    dealt = distinct.select("node", "fp", F.explode(F.array(*bands)).alias("b")).select("node", "fp", "b.*")
    large = dealt.groupBy("band", "value").count().where(F.col("count") > BLOCK)
    large = large.select("band", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).cast("int")
    split = dealt.join(large, ["band", "value"], "left").withColumn("own", block)
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    task = F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    rows = split.select(task.alias("task"), "node", "fp", side.alias("side"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "task"):
            nodes = rows.node.to_numpy()
            a, b = _close_pairs(rows.fp.to_numpy().view(np.uint64), rows.task.to_numpy(), rows.side.to_numpy(), distance)
            yield pd.DataFrame({"a": nodes[a], "b": nodes[b]})

    return rows.repartition("task").sortWithinPartitions("task").mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over links. Null and empty texts have
    fingerprint zero and are linked like any other; texts with fewer words than a
    shingle are one shingle. Repeated rows share a component; rows with a null id keep
    their fingerprint and get the component of their text.
    """
    marked = materialize(fingerprints(docs, shingle, doc_id, text))
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("node")))
    roots = connected_components(fingerprint_links(distinct.where("node is not null"), distance))
    classes = distinct.join(roots, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return marked.join(classes, "fp").select("doc_id", hexed.alias("fingerprint"), "component_id")
