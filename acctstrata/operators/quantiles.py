"""Exact medians by counting, in steps that never gather a group's rows in one task.

Equal values are counted first, so every later step handles distinct values only.  The
counts are summed per coarse range of values (those that share their four leading
digits), a running sum over a group's ranges finds the one or two that hold the middle
ranks, and only the values of these are ranked one by one.  Every group takes the same
path, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEADING_DIGITS = 4


def value_range(value: F.Column) -> F.Column:
    """The range a value lies in: a number that never falls as the value grows."""
    digits = F.length(F.floor(F.abs(value)).cast("string"))
    unit = F.pow(F.lit(10.0), digits - LEADING_DIGITS)
    return F.floor(value / unit) * unit


def median_of_counts(counts: DataFrame, group_cols, out_col: str) -> DataFrame:
    """Interpolated medians from ``_v`` (a value) and ``_c`` (how often its group has it)."""
    g = list(group_cols)
    ranges = counts.groupBy(*g, value_range(F.col("_v")).alias("_range")).agg(
        F.sum("_c").alias("_n"), F.collect_list(F.struct("_v", "_c")).alias("_values"))
    group = Window.partitionBy(*g)
    ranges = ranges.withColumn("_upto", F.sum("_n").over(group.orderBy("_range"))).withColumn("_all", F.sum("_n").over(group))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = ranges.where((F.col("_upto") >= low) & (F.col("_upto") - F.col("_n") < high))
    values = middle.withColumn("_below", F.min(F.col("_upto") - F.col("_n")).over(group)).select(
        *g, "_all", "_below", F.inline("_values"))
    rank = F.col("_below") + F.sum("_c").over(group.orderBy("_v"))
    found = values.withColumn("_rank", rank).groupBy(*g).agg(
        F.min(F.when(F.col("_rank") >= low, F.col("_v"))).alias("_v1"),
        F.min(F.when(F.col("_rank") >= high, F.col("_v"))).alias("_v2"))
    return found.select(*g, (F.col("_v1") + (F.col("_v2") - F.col("_v1")) * 0.5).alias(out_col))


def exact_median(rows: DataFrame, group_cols, value_col: str, out_col: str = "median") -> DataFrame:
    """Exact interpolated median of the non-null ``value_col`` per group.

    Returns the group columns and ``out_col``; groups without values are absent.
    Group columns may be null (a null group is a group of its own).
    """
    g = list(group_cols)
    if not g:
        return exact_median(rows.withColumn("_one", F.lit(0)), ["_one"], value_col, out_col).drop("_one")
    values = rows.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    return median_of_counts(values.groupBy(*g, "_v").agg(F.count("*").alias("_c")), g, out_col)
