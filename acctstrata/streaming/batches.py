"""What an incremental run has stored so far, batch by batch.

Each micro-batch writes a folder of its own: the accounts of its new lines, the numbers of
these lines as bitmaps, and the counts that the reports need. A last entry, ``done``, puts
the folder in force. A batch that stopped half-way is written again to another folder, and
one that was finished but is asked for again is left alone; so every line is stored once,
and nothing is ever changed or deleted.

All but the accounts adds up, so every ``MERGE_EVERY`` batches a folder holds the sums of
all before it, and readers start from there. What a batch costs thus depends on its own
lines, and on one bit for each earlier line of the same files.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctstrata.operators.counted import count_amounts, count_strata, merge_counts
from acctstrata.schema import ACCOUNT_SCHEMA
from acctstrata.sources.ingest import dedupe_lines
from acctstrata.sources.sinks import read_accounts, write_accounts

MERGE_EVERY = 32
#: One bit per line number, in blocks of 32,768.
BLOCK = ["client_id", "source_file", "block"]


class Batch(NamedTuple):
    """A finished batch; ``merged`` tells that its bitmaps and counts cover all earlier ones too."""

    number: int
    folder: str
    merged: bool


def finished_batches(spark: SparkSession, work_dir: str) -> list[Batch]:
    """The batches in force below ``work_dir``, in order (a few short rows each)."""
    try:
        done = spark.read.schema("number long, folder string, merged boolean").parquet(f"{work_dir}/batches/*/done")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [Batch(*row) for row in done.orderBy("number").toLocalIterator()]


def _read(spark: SparkSession, work_dir: str, batches: list[Batch], name: str) -> DataFrame | None:
    """``name`` of the batches since the last merged one, or None before the first batch."""
    start = max((at for at, b in enumerate(batches) if b.merged), default=0)
    return spark.read.parquet(*[f"{work_dir}/batches/{b.folder}/{name}" for b in batches[start:]]) if batches else None


def line_blocks(lines: DataFrame) -> DataFrame:
    """The line numbers of every file as bitmaps."""
    return lines.groupBy("client_id", "source_file", F.bitmap_bucket_number("line_no").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines"))


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """One bitmap per block from those of several batches."""
    return blocks.groupBy(*BLOCK).agg(F.bitmap_or_agg("lines").alias("lines"))


def unseen_lines(lines: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Each line of ``lines`` once, unless a bitmap in ``seen`` holds it.

    Only the blocks that ``lines`` reach into are looked at.
    """
    lines = dedupe_lines(lines)
    if seen is None:
        return lines
    placed = lines.withColumn("block", F.bitmap_bucket_number("line_no"))
    reached = merge_blocks(seen.join(placed.select(*BLOCK).distinct(), BLOCK, "left_semi"))
    at = F.bitmap_bit_position("line_no")
    byte = F.conv(F.hex(F.substring("lines", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0, F.lit(False))
    return placed.join(reached, BLOCK, "left").where(~held).select(*lines.columns)


def store_batch(lines: DataFrame, number: int, work_dir: str) -> None:
    """Store the lines that no earlier batch has stored, as batch ``number``."""
    spark, batches = lines.sparkSession, finished_batches(lines.sparkSession, work_dir)
    if any(b.number == number for b in batches):
        return
    name = f"{number:012d}-{uuid.uuid4().hex}"
    folder = f"{work_dir}/batches/{name}"
    # Not parted by client, which would shuffle and sort all lines once more.
    write_accounts(unseen_lines(lines, _read(spark, work_dir, batches, "lines")), f"{folder}/accounts", partition_by=())
    accounts = read_accounts(spark, f"{folder}/accounts")
    merged = bool(batches) and number % MERGE_EVERY == 0
    for part, count, merge in (("lines", line_blocks, merge_blocks), ("strata", count_strata, merge_counts), ("amounts", count_amounts, merge_counts)):
        new = count(accounts)
        if merged:
            new = merge(new.unionByName(_read(spark, work_dir, batches, part)))
        new.write.parquet(f"{folder}/{part}")
    done = spark.createDataFrame([(number, name, merged)], "number long, folder string, merged boolean")
    done.coalesce(1).write.parquet(f"{folder}/done")


def stored_accounts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The account table that all finished batches make up."""
    parts = [read_accounts(spark, f"{work_dir}/batches/{b.folder}/accounts") for b in finished_batches(spark, work_dir)]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], ACCOUNT_SCHEMA))


def stored_counts(spark: SparkSession, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """The counted strata and deposit amounts of all finished batches."""
    batches = finished_batches(spark, work_dir)
    if not batches:
        nothing = spark.createDataFrame([], ACCOUNT_SCHEMA)
        return count_strata(nothing), count_amounts(nothing)
    return tuple(merge_counts(_read(spark, work_dir, batches, part)) for part in ("strata", "amounts"))
