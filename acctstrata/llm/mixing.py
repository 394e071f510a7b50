"""Mixing documents of many sources to target weights.

Each source's documents lie in blocks in a hashed order. A source whose target is
p times its size and a rest gives every block p times and, once more, the blocks that
make up the rest; the last of these is filled document by document, so the words taken
come as near the target as whole documents allow. A splitting tree then deals the
blocks to output shards: at every node a multivariate hypergeometric draw parts the
counts of all sources between the two halves, so every shard gets a fair mix and the
counts add up exactly. Shards draw disjoint runs of each source's blocks. The tree is
drawn over groups of sources first, then within each group, so that no task holds
all sources.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctstrata.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCS = 128
#: Sources whose blocks one task deals to shards, and the most whose plan is sent to every executor.
GROUP_SOURCES, BROADCAST_SOURCES = 4096, 10_000


def cyclic_weights(source: Column, number: Column) -> Column:
    """Weights 1, 2, 3, repeating, over sources in code point order."""
    return 1.0 + number % 3


def water_filled_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Shares of the total by weight, none above ``max_repeats`` times its size; the excess is shared again."""
    caps, targets, full = max_repeats * sizes.astype(float), np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while not full.all():
        rest = sizes.sum() - caps[full].sum()
        targets = np.where(full, caps, rest * weights / weights[~full].sum())
        above = ~full & (targets > caps)
        if not above.any():
            return targets
        full |= above
    return caps


def shard_quotas(counts: np.ndarray, room: np.ndarray, seed: int, part: int) -> np.ndarray:
    """How many of each row's ``counts`` every shard gets; ``room`` holds what each shard takes in all."""
    quotas = np.zeros((len(counts), len(room)), np.int64)

    def split(counts: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            quotas[:, low] = counts
            return
        middle = (low + high) // 2
        draws = int(room[low:middle].sum())
        left = np.random.default_rng([seed, low, high, part]).multivariate_hypergeometric(counts, draws, method="marginals")
        split(left, low, middle)
        split(counts - left, middle, high)

    split(counts, 0, len(room))
    return quotas


def _order(doc_id: str | Column, seed: int) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def _fill(room: float, ranks: list[int], sizes: list[int]) -> tuple[int | None, list[int]]:
    """Take a block's documents in hashed order while they fit the ``room`` that the source still needs.

    Gives the rank up to which all are taken, and the ranks taken beyond it.
    """
    through, extra, stopped = None, [], False
    for rank, size in zip(ranks, sizes):
        if size <= room:
            room -= size
            through, extra = (through, [*extra, rank]) if stopped else (rank, extra)
        else:
            stopped = True
    taken, best, nearest = set(extra), None, room
    for rank, size in zip(ranks, sizes):
        if (through is None or rank > through) and rank not in taken and abs(size - room) < min(room, nearest):
            best, nearest = rank, abs(size - room)
    return through, extra + ([] if best is None else [best])


def _fill_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        filled = [_fill(room, ranks.tolist(), sizes.tolist()) for room, ranks, sizes in zip(batch.room, batch.ranks, batch.sizes)]
        yield pd.DataFrame({"slot": batch.slot, "through": pd.array([t for t, _ in filled], "Int64"), "extra": [e for _, e in filled]})


def _source_targets(sized: DataFrame, weigh: Callable[[Column, Column], Column], max_repeats: int) -> tuple[DataFrame, int]:
    """One row per source with its ``slot`` in code point order, size, target and blocks; and how many there are."""
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    ordered = materialize(totals.orderBy(F.asc_nulls_last("source")).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).cast("int")
    rows = dict(map(tuple, ordered.groupBy(part).count().collect()))
    before = np.cumsum([0, *(rows.get(i, 0) for i in range(max(rows, default=0) + 1))]).tolist()
    slot = F.array(*map(F.lit, before))[part] + F.col("row").bitwiseAND(F.lit(2**33 - 1))
    weighed = ordered.withColumn("slot", slot.cast("long")).drop("row")
    weighed = weighed.withColumn("weight", weigh(F.col("source"), F.col("slot")).cast("double"))
    # Sources with the same size for their weight reach their cap together, so one row stands for all of them.
    alike = weighed.groupBy(F.try_divide("source_size", "weight").alias("ratio")).agg(F.sum("source_size"), F.sum("weight"))
    sizes, weights = np.array([r[1:] for r in alike.orderBy("ratio").collect()], float).reshape(-1, 2).T
    targets = water_filled_targets(sizes, weights, max_repeats)
    level = float(np.divide(targets, weights, out=np.zeros(len(targets)), where=weights > 0).max(initial=0))
    target = F.least(max_repeats * F.col("source_size").cast("double"), level * F.col("weight"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1))
    planned = weighed.withColumn("target", target).withColumn("passes", F.least(whole, F.lit(max_repeats)).cast("int"))
    rest = F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))
    return planned.withColumn("rest", rest).drop("weight"), before[-1]


def _deal_blocks(plan: DataFrame, shards: int, seed: int) -> DataFrame:
    """``slot`` and ``cuts``: the block numbers at which a source's shards 1, 2, ... begin."""
    # A last block of which nothing is taken needs no place.
    filled = (F.col("last") < 0) | F.col("through").isNotNull() | (F.size("extra") > 0)
    places = F.col("passes") * F.col("blocks").cast("long") + F.col("last") + F.coalesce(filled, F.lit(False)).cast("int")
    counted = plan.select("slot", places.alias("places"), F.floor(F.col("slot") / GROUP_SOURCES).alias("part"))
    totals = np.array([r[1] for r in sorted(counted.groupBy("part").agg(F.sum("places")).collect())], np.int64)
    room = np.diff(int(totals.sum()) * np.arange(shards + 1) // shards)
    rooms = shard_quotas(totals, room, seed, len(totals)) if len(totals) else None

    def deal(sources: pd.DataFrame) -> pd.DataFrame:
        sources, part = sources.sort_values("slot"), int(sources.part.iloc[0])
        quotas = shard_quotas(sources.places.to_numpy(), rooms[part], seed, part)
        return pd.DataFrame({"slot": sources.slot.to_numpy(), "cuts": list(quotas.cumsum(axis=1)[:, :-1])})

    return counted.groupBy("part").applyInPandas(deal, "slot long, cuts array<long>")


def plan_mix(docs: DataFrame, weigh: Callable[[Column, Column], Column] = cyclic_weights,
             max_repeats: int = 3, shards: int = 16, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target``, ``_copies`` and ``_shards`` (one for each copy).

    Every source's target is its share by weight of all words, at most ``max_repeats``
    times its own size; ``weigh`` makes the weight from a source and its number in code
    point order. Null sources form one source, sorted last; null texts have size 0;
    rows that repeat an id are taken together. The same input gives the same mix. No
    row is dropped here: documents that the mix leaves out have no copies.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select(F.col(source).alias("source"), F.col(doc_id).alias("id"), size.alias("size")))
    plan, sources = _source_targets(sized, weigh, max_repeats)

    def placed(rows: DataFrame, plan: DataFrame, name: str, row_id: str) -> DataFrame:
        table = plan.select(F.struct("*").alias("_plan"))
        table = F.broadcast(table) if sources <= BROADCAST_SOURCES else table
        joined = rows.join(table, F.col(name).eqNullSafe(F.col("_plan.source")), "left")
        return joined.withColumn("_block", F.pmod(_order(row_id, seed), F.col("_plan.blocks")).cast("int"))

    by_block = placed(sized, plan, "source", "id").where("_plan.rest > 0").groupBy(
        "_plan.slot", "_plan.rest", "_block").agg(F.sum("size").alias("words"))
    through = F.sum("words").over(Window.partitionBy("slot").orderBy("_block"))
    ends = by_block.withColumn("through", through).where("through > rest").groupBy("slot").agg(
        F.min_by(F.struct("_block", (F.col("rest") - F.col("through") + F.col("words")).alias("room")), "_block").alias("end"))
    plan = materialize(plan.join(ends, "slot", "left").select(
        *plan.columns, F.coalesce("end._block", F.lit(-1)).alias("last"), F.col("end.room").alias("room")))
    partial = placed(sized, plan, "source", "id").where("_block = _plan.last").groupBy(
        "_plan.slot", "_plan.room", _order("id", seed + 1).alias("rank")).agg(F.sum("size").alias("size"))
    blocks = partial.groupBy("slot", "room").agg(F.array_sort(F.collect_list(F.struct("rank", "size"))).alias("docs"))
    chosen = blocks.select("slot", "room", F.col("docs.rank").alias("ranks"), F.col("docs.size").alias("sizes")).mapInPandas(
        _fill_blocks, "slot long, through long, extra array<long>")
    plan = materialize(plan.join(chosen, "slot", "left"))
    plan = materialize(plan.join(_deal_blocks(plan, shards, seed), "slot"))

    rank, last = _order(doc_id, seed + 1), F.col("_plan.last")
    more = (F.col("_block") < last) | (F.col("_block") == last) & (
        F.coalesce(rank <= F.col("_plan.through"), F.lit(False)) | F.coalesce(F.array_contains("_plan.extra", rank), F.lit(False)))
    copies = F.col("_plan.passes") + more.cast("int")
    numbers = F.transform(F.sequence(F.lit(1), F.col("_copies")), lambda c: (c - 1) * F.col("_plan.blocks") + F.col("_block"))
    shard = F.transform(numbers, lambda n: F.size(F.filter("_plan.cuts", lambda cut: cut <= n)))
    return (
        placed(docs, plan, source, doc_id).withColumn("_copies", copies)
        .withColumn("_shards", F.when(F.col("_copies") > 0, shard).otherwise(F.array().cast("array<int>")))
        .withColumns({"_size": size, "_source_size": F.col("_plan.source_size"), "_target": F.col("_plan.target")})
        .drop("_plan", "_block")
    )


def mix_report(planned: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document, its words, its source's words and target, and the words the mix takes of it."""
    return planned.select(
        F.col(doc_id).alias("doc_id"), F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"), F.col("_shards").alias("shards"))


def mixed_documents(planned: DataFrame, shards: int, seed: int = 42, doc_id: str = "doc_id") -> DataFrame:
    """The mix itself: every copy of every document, one partition for each shard, shuffled within it."""
    copies = planned.withColumn("_at", F.explode("_shards"))
    kept = [c for c in copies.columns if c not in ("_size", "_source_size", "_target", "_copies", "_shards", "_at")]
    return copies.repartition(shards, "_at").sortWithinPartitions("_at", F.xxhash64(doc_id, "_at", F.lit(seed))).select(*kept)
