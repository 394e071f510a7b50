"""Accounts counted once, in the finest strata that any report needs.

All reports of a bundle count the same accounts, each by other columns. ``count_strata``
does that counting in one pass: its rows stand for all accounts that agree in the columns
of one family, with their number and, for every measured column, its values' number and
sum. ``stratify`` takes such rows in place of accounts. They add up: strata counted from
new accounts can be put beside older ones, and every report on them equals the report on
all accounts.

Exact medians need the values themselves. ``count_amounts`` counts those of the one
measured column that has too many different values to be a family of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many accounts a row stands for.
ROWS = "_rows"
#: Columns that the reports count, add up or average.
MEASURED = ("acct_no", "total_items", "paid_items", "deposit_count", "deposit_amount", "swipes", "od_limit")
#: Columns that decide an account's cohort, part of every family.
COHORT = ("client_id", "account_status", "business_flag")
#: What the reports group by, beside the cohort. Dates are those of the year's first day.
FAMILIES = {
    "deposits": ("deposit_count",),
    "items": ("total_items",),
    "codes": ("od_status", "reg_e_flag"),
    "limits": ("od_limit",),
    "years": ("open_date", "reg_e_flag"),
}


def number_of(column: str) -> str:
    """The column that holds how many accounts have a value in ``column``."""
    return f"_n_{column}"


def sum_of_values(column: str) -> str:
    """The column that holds the sum of ``column``."""
    return f"_sum_{column}"


def is_counted(df: DataFrame) -> bool:
    """Whether rows of ``df`` stand for several accounts."""
    return ROWS in df.columns


def _totals(measured, prefix: str = "") -> list[Column]:
    """How many accounts there are and, for every measured column, its values' number and sum."""
    found = [F.count("*").alias(ROWS)]
    for c in measured:
        found.append(F.count(prefix + c).alias(number_of(c)))
        if c != "acct_no":
            found.append(F.sum(prefix + c).alias(sum_of_values(c)))
    return found


def count_strata(accounts: DataFrame) -> DataFrame:
    """Every family's strata of ``accounts``, told apart by ``family``; one scan and one shuffle of partial sums."""
    keys = list(dict.fromkeys([*COHORT, *(c for family in FAMILIES.values() for c in family)]))
    rows = accounts.select(*[F.trunc(c, "year").alias(c) if c == "open_date" else F.col(c) for c in keys],
                           *[F.col(c).alias(f"_{c}") for c in MEASURED])
    counted = _totals(MEASURED, "_")
    ids = {name: sum(1 << at for at, key in enumerate(reversed(keys)) if key not in (*COHORT, *family)) for name, family in FAMILIES.items()}
    family = F.element_at(F.create_map(*[F.lit(x) for name, i in ids.items() for x in (i, name)]), F.grouping_id().cast("int"))
    return rows.groupingSets([[*COHORT, *f] for f in FAMILIES.values()], *keys).agg(family.alias("family"), *counted)


def count_amounts(accounts: DataFrame, column: str = "deposit_amount") -> DataFrame:
    """How many accounts of each cohort have each value of ``column``."""
    return accounts.groupBy(*COHORT, column).agg(F.count("*").alias(ROWS))


def count_deposits(accounts: DataFrame) -> DataFrame:
    """The accounts of each cohort with the same number and amount of deposits.

    One pass gives what both the means and the exact medians of deposits need.
    """
    return accounts.groupBy(*COHORT, "deposit_count", "deposit_amount").agg(*_totals([c for c in MEASURED if c in accounts.columns]))


def strata_of(strata: DataFrame, family: str) -> DataFrame:
    """The rows of one family, which count every account once."""
    return strata.where(F.col("family") == family)


def merge_counts(counts: DataFrame) -> DataFrame:
    """One row for each stratum, or amount, from rows that were counted at different times."""
    added = [c for c in counts.columns if c.startswith("_")]
    return counts.groupBy(*[c for c in counts.columns if c not in added]).agg(*[F.sum(c).alias(c) for c in added])
