"""Readers of the landing area: landed extract lines, delivery log and raw CSV files.

A landing folder holds three Parquet tables:

* ``od_extract`` -- landed lines of the standard layout;
* ``od_extract_alt`` -- landed lines of the alternative layout (other headers, no
  returned-items field);
* ``extract_files`` -- one row per load of a file, with its verbatim header line.

Every landed field is text exactly as found in the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctstrata.schema import DoubledHeaderError, to_canonical

LANDED_TABLES = ("od_extract", "od_extract_alt")
DELIVERY_TABLE = "extract_files"


def table_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landed Parquet table of the landing folder."""
    return spark.read.parquet(table_path(landing_dir, name))


def read_landed_lines(spark: SparkSession, landing_dir: str) -> list[DataFrame]:
    """The landed tables of both layouts, with headers renamed to canonical names."""
    return [to_canonical(read_table(spark, landing_dir, t)) for t in LANDED_TABLES]


def read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The delivery log: delivery_id, source_file, received_at, byte_size, header_line."""
    return read_table(spark, landing_dir, DELIVERY_TABLE)


def source_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct source_file over both landed tables and the delivery log."""
    parts = [read_table(spark, landing_dir, t).select("source_file") for t in LANDED_TABLES]
    parts.append(read_deliveries(spark, landing_dir).select("source_file"))
    return reduce(DataFrame.unionByName, parts).distinct()


def read_extract_csv(spark: SparkSession, paths) -> DataFrame:
    """Read headed UTF-8 extract CSV files or folders as canonical text columns plus source_file.

    Each file is read by its own header, so files whose columns come in different orders or
    spellings line up by meaning. A file that names a column twice raises
    DoubledHeaderError. Every field stays text.
    """
    from acctstrata.operators.deliveries import delivery_headers
    from acctstrata.sources.records import read_csv_text

    text, files = read_csv_text(spark, paths)
    log = files.select(F.col("path").alias("delivery_id"), F.col("path").alias("source_file"), "header_line")
    doubled = delivery_headers(log).where("doubled").orderBy("delivery_id", "position").first()
    if doubled:
        raise DoubledHeaderError(f"{doubled['source_file']} names {doubled['canonical']} twice, as {doubled['raw_header']!r} and again")
    return text.withColumnRenamed("path", "source_file")
