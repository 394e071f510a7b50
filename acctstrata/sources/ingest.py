"""Ingest: landed raw lines of both layouts -> one typed canonical account table.

One output row per distinct (source_file, line_no): a line landed twice (a load run
again after it stopped part-way) counts once.  Because such copies are identical in
every field, any one of them can be kept; only the columns a caller needs travel,
so a report that reads five fields shuffles five fields.  Parsing runs
after the duplicate removal, in the shuffle's reduce tasks, so each line is parsed
once.  A filter on code fields is applied to the landed text before the duplicate
removal, where it reaches the scan; copies of a line pass or fail it together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctstrata.config import DATE_FORMATS
from acctstrata.functions.parse import client_id, decimal_value, finite, missing_to_null, parse_count, parse_date, parse_first_count
from acctstrata.schema import (
    ACCOUNT_COLUMNS,
    AMOUNT_COLUMNS,
    CODE_COLUMNS,
    COUNT_COLUMNS,
    require_columns,
)
from acctstrata.sources.landed import read_landed_lines

KEY_COLUMNS = ("source_file", "line_no")


def text_fields(lines: DataFrame, columns=ACCOUNT_COLUMNS) -> DataFrame:
    """Key columns plus the wanted canonical text fields; absent fields are null."""
    require_columns(lines, KEY_COLUMNS)
    cols = [F.col(k) for k in KEY_COLUMNS]
    for c in columns:
        cols.append(F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c))
    return lines.select(*cols)


def parse_fields(text: DataFrame, columns=ACCOUNT_COLUMNS, suffix: str = "", dates=DATE_FORMATS) -> DataFrame:
    """Typed canonical columns from canonical text columns (other columns pass through).

    Amounts are read in a projection of their own and checked in the next, since a single
    nested expression would read each of them twice. With ``suffix`` the typed columns are
    added next to the text columns under ``name + suffix`` instead of replacing them.
    """
    columns = list(columns)

    def typed(c: str) -> Column:
        if c == "open_date":
            return parse_date(c, dates)
        if c in CODE_COLUMNS:
            return missing_to_null(c)
        if c == "deposit_count":
            return parse_first_count(c)
        return parse_count(c) if c in COUNT_COLUMNS else decimal_value(c)

    keep = [c for c in text.columns if c not in columns or suffix]
    read = text.select(*keep, *[typed(c).alias(f"_t_{c}") for c in columns])
    return read.select(*keep, *[(finite(f"_t_{c}") if c in AMOUNT_COLUMNS else F.col(f"_t_{c}")).alias(c + suffix) for c in columns])


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Keep each landed line once: shuffle by (source_file, line_no), then drop repeats.

    Repeated lines are a few percent of the rows, so a map-side partial aggregate
    would process every row to save almost nothing.  Hash-partitioning on the line
    key first satisfies the de-duplication's clustering, so Spark adds no second
    exchange and de-duplicates entirely after the one shuffle.  The key is
    fine-grained, so a client holding a large share of the rows does not skew it.
    Numbering the copies of a line passes its fields on untouched, where
    ``dropDuplicates`` aggregates each of them.
    """
    # The line number comes first since it tells lines apart sooner when they are sorted.
    copies = Window.partitionBy("line_no", "source_file").orderBy("line_no")
    return lines.repartition(*KEY_COLUMNS).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def canonical_accounts(parts, columns=ACCOUNT_COLUMNS, only: Column | None = None, dates=DATE_FORMATS) -> DataFrame:
    """Union landed line tables, parse them and keep each (source_file, line_no) once.

    ``parts`` are DataFrames of landed lines with canonical headers.  The result has
    client_id, source_file, line_no and the requested canonical columns.  ``only``
    keeps rows by their code columns, which must be among ``columns``.
    """
    columns = tuple(columns)
    texts = [text_fields(p, columns) for p in parts]
    if only is not None:
        texts = [t.where(only) for t in texts]
    text = dedupe_lines(reduce(DataFrame.unionByName, texts))
    typed = parse_fields(text, columns, dates=dates)
    return typed.select(client_id("source_file").alias("client_id"), *KEY_COLUMNS, *columns)


def ingest_extracts(
    spark: SparkSession, landing_dir: str, columns=ACCOUNT_COLUMNS, only: Column | None = None, dates=DATE_FORMATS
) -> DataFrame:
    """The canonical account table of a landing folder: one row per landed line.

    ``columns`` narrows the canonical fields carried along (all by default) and
    ``only`` the rows, by a predicate on code columns. ``dates`` lists the date formats.
    """
    return canonical_accounts(read_landed_lines(spark, landing_dir), columns, only, dates)
