"""Incremental ingest: landed lines -> account table and report counts, each line once.

Both landed layouts are read as file streams. Each micro-batch is parsed into the
canonical schema and stored by ``acctstrata.streaming.batches``, which knows the lines of
all earlier batches: files may arrive months late, or twice, and the stream itself keeps no
state. One stream at a time may write to a work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from acctstrata.functions.parse import client_id
from acctstrata.schema import ACCOUNT_COLUMNS, to_canonical
from acctstrata.sources.ingest import KEY_COLUMNS, parse_fields, text_fields
from acctstrata.sources.landed import LANDED_TABLES, table_path
from acctstrata.streaming.batches import store_batch


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder, a glob, or a one-file glob for a file.

    A file stream source lists a folder or glob; a single landed file such as
    ``landing/od_extract.parquet`` becomes the glob ``landing/[o]d_extract.parquet``,
    which matches only that file.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed lines at ``path``, headers renamed to canonical names."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return to_canonical(reader.parquet(stream_path(path)))


def canonical_stream(streams) -> DataFrame:
    """Union of landed line streams, parsed into the canonical schema; repeated lines stay."""
    typed = [parse_fields(text_fields(s, ACCOUNT_COLUMNS), ACCOUNT_COLUMNS) for s in streams]
    lines = reduce(DataFrame.unionByName, typed)
    return lines.select(client_id("source_file").alias("client_id"), *KEY_COLUMNS, *ACCOUNT_COLUMNS)


def start_incremental_ingest(
    spark: SparkSession,
    sources,
    work_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from landed-line ``sources`` (paths) into ``work_dir``.

    ``work_dir`` must be on storage shared by the cluster; using it again resumes where
    the last run stopped. With ``available_now`` the query processes what has landed and
    stops; otherwise it keeps running.
    """
    streams = [landed_stream(spark, p, max_files_per_trigger) for p in sources]
    writer = (
        canonical_stream(streams).writeStream
        .foreachBatch(lambda lines, number: store_batch(lines, number, work_dir.rstrip("/")))
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def catch_up(spark: SparkSession, landing_dir: str, work_dir: str) -> None:
    """Store every line of a landing folder that ``work_dir`` does not hold yet."""
    query = start_incremental_ingest(spark, [table_path(landing_dir, t) for t in LANDED_TABLES], work_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
