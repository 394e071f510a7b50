"""Every report as display text in reading order, for spreadsheets and slides."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from acctstrata.config import DEPOSIT_LABELS, NSF_LABELS
from acctstrata.functions.expr import count_text, decimal_text, money_text, percent_text
from acctstrata.operators.stratify import IS_TOTAL

COUNTS = ("accounts", "items", "paid_items", "opt_in_accounts")
MONEY = ("avg_deposit_amount", "median_deposit_amount", "avg_od_limit")
#: Columns that name a report's strata, with the column to show for each.
STRATA = {
    "account_status": "account_status", "business_flag": "account_type", "deposit_bin": "deposit_bin",
    "nsf_bin": "nsf_bin", "od_status": "od_status", "eligibility": "eligibility", "reg_e_flag": "reg_e_flag",
    "od_limit": "od_limit_label", "year_bin": "year_bin",
}


def measure_text(name: str) -> Column:
    """A measure as text: counts, percentages, pay ratios, money and other means each in their own way."""
    if name in COUNTS:
        return count_text(name)
    if "pct" in name:
        return percent_text(name)
    if name == "pay_ratio":
        return decimal_text(name, 2)
    if name in MONEY:
        return money_text(name)
    return F.translate(decimal_text(name, 1), ",", "")


def _reading_order(key: str) -> list[Column]:
    if key in ("nsf_bin", "deposit_bin"):
        labels = NSF_LABELS if key == "nsf_bin" else DEPOSIT_LABELS
        return [F.array_position(F.array(*map(F.lit, labels)), F.col(key))]
    if key == "year_bin":
        return [F.desc(F.col(key).startswith("<")), F.col(key)]
    return [F.col(key)]


def text_table(report: DataFrame) -> DataFrame:
    """``client_id``, ``row_no``, ``label``, ``sublabel`` and every measure as text.

    Rows count from 1 for each client: bands and limits ascending, other strata in code
    point order, the total last. Where a report has two strata columns, the first is
    blank when it repeats the row above, and the second is the sublabel.
    """
    keys = [c for c in STRATA if c in report.columns]
    measures = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    order = Window.partitionBy("client_id").orderBy(IS_TOTAL, *[o for k in keys for o in _reading_order(k)])
    shown = STRATA[keys[0]] if STRATA[keys[0]] in report.columns else keys[0]
    label, sublabel = F.col(shown), F.lit("")
    if len(keys) == 2:
        label = F.when(F.lag(shown).over(order).eqNullSafe(F.col(shown)), "").otherwise(label)
        sublabel = F.when(~F.col(IS_TOTAL), F.col(keys[1]))
    return report.select(
        "client_id", F.row_number().over(order).alias("row_no"), F.coalesce(label, F.lit("")).alias("label"),
        F.coalesce(sublabel, F.lit("")).alias("sublabel"), *[measure_text(m).alias(m) for m in measures])


def book_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All text tables in one: a row for each report, client, report row and measure."""
    ids = ["client_id", "row_no", "label", "sublabel"]
    parts = [
        table.unpivot(ids, [c for c in table.columns if c not in ids], "measure", "text").select(F.lit(name).alias("report"), *ids, "measure", "text")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
