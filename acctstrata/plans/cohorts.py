"""Cohort predicates and per-report null policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctstrata.config import DEFAULT_CONFIG, ReportConfig
from acctstrata.operators.counted import ROWS, number_of, sum_of_values
from acctstrata.schema import NUMERIC_COLUMNS

COHORTS = ("all", "open", "personal", "business", "labelled")


def is_open(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Open-account predicate: account_status exactly one of the open codes."""
    return F.col("account_status").isin(list(config.open_codes))


def cohort_predicate(kind: str, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Rows of a cohort: all, open, open personal, open business, or either of the last two."""
    if kind == "all":
        return F.lit(True)
    if kind == "open":
        return is_open(config)
    if kind == "personal":
        return is_open(config) & F.col("business_flag").isin(list(config.personal_codes))
    if kind == "business":
        return is_open(config) & F.col("business_flag").isin(list(config.business_codes))
    if kind == "labelled":
        return cohort_predicate("personal", config) | cohort_predicate("business", config)
    raise ValueError(f"unknown cohort {kind!r}; expected one of {COHORTS}")


def cohort(df: DataFrame, kind: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of ``df`` in a cohort."""
    return df if kind == "all" else df.where(cohort_predicate(kind, config))


def cohort_label(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """'personal' or 'business' for open personal or business rows, else null."""
    return F.when(cohort_predicate("personal", config), F.lit("personal")).when(
        cohort_predicate("business", config), F.lit("business")
    )


def fill_zero(df: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Read null numbers as 0 (the zero-fill policy of most reports).

    Counted strata then count a value for every account.
    """
    present = [c for c in columns if c in df.columns]
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in present}
    counted = [c for c in columns if number_of(c) in df.columns]
    filled |= {number_of(c): F.col(ROWS) for c in counted}
    return df.withColumns(filled | {sum_of_values(c): F.coalesce(sum_of_values(c), F.lit(0)) for c in counted})
