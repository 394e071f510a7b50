"""Which reports a client's extracts can fill, and the reports for those that can.

A report that lacks a column it cannot do without is stopped, one whose cohort has no
accounts is stopped as well, and one that only lacks columns behind some means or medians is
written without these.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctstrata.config import DEFAULT_CONFIG, ReportConfig
from acctstrata.operators.counted import ROWS, strata_of
from acctstrata.operators.deliveries import delivery_headers
from acctstrata.plans.cohorts import cohort_predicate
from acctstrata.schema import ACCOUNT_COLUMNS

STATUS, TYPE = ("account_status",), ("account_status", "business_flag")
PAY, ACTIVITY = ("acct_no", "total_items", "paid_items"), ("deposit_count", "deposit_amount", "swipes", "od_limit")


class Needs(NamedTuple):
    """A report's cohort, the columns it cannot do without, and the measures that one column each is behind."""

    cohort: str
    columns: tuple[str, ...]
    measures: dict[str, tuple[str, ...]] = {}
    family: str = "codes"
    known: tuple[str, ...] = ()


def _means(*columns: str) -> dict[str, tuple[str, ...]]:
    return {c: (f"avg_{c}",) for c in columns}


_BANDS = {
    "deposit_distribution": Needs("", (*TYPE, "acct_no", "deposit_count"), _means("deposit_amount")),
    "nsf_volume": Needs("", (*TYPE, "acct_no", "total_items")),
    "nsf_pay": Needs("", (*TYPE, *PAY)),
    "nsf_behavior": Needs("", (*TYPE, *PAY), _means(*ACTIVITY)),
    "od_status": Needs("", (*TYPE, *PAY, "od_status")),
    "reg_e_eligibility": Needs("", (*TYPE, "acct_no", "od_status", "reg_e_flag")),
    "od_limit": Needs("", (*TYPE, *PAY, "od_limit"), _means(*ACTIVITY[:3])),
}
#: What every report needs.
NEEDS = {
    "account_status_summary": Needs("all", (*STATUS, *PAY)),
    "account_type_summary": Needs("open", (*TYPE, *PAY)),
    "account_type_deposit_profile": Needs("open", (*TYPE, *PAY), {
        c: (f"avg_{c}", f"median_{c}") for c in ("deposit_count", "deposit_amount")}),
    "reg_e_distribution": Needs("personal", (*TYPE, "acct_no", "reg_e_flag")),
    "reg_e_behavior": Needs("personal", (*TYPE, *PAY, "reg_e_flag"), _means(*ACTIVITY)),
    "reg_e_by_year": Needs("personal", (*TYPE, "acct_no", "open_date", "reg_e_flag"), family="years", known=("open_date", "reg_e_flag")),
    **{f"{name}_{cohort}": needs._replace(cohort=cohort) for name, needs in _BANDS.items() for cohort in ("personal", "business")},
}
NEEDS["od_limit_business"] = NEEDS["od_limit_business"]._replace(family="limits", known=("od_limit",))


def lacking_columns(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``client_id`` and ``lacking``: the columns that the latest header of any of its files lacks.

    ``files`` holds every landed ``source_file`` with its client. A file that was never
    logged lacks nothing.
    """
    newest = F.row_number().over(Window.partitionBy("source_file").orderBy(F.desc("received_at"), F.desc("delivery_id")))
    latest = deliveries.withColumn("_newest", newest).where("_newest = 1")
    named = delivery_headers(latest).groupBy("source_file").agg(F.collect_set("canonical").alias("_named"))
    lacks = F.array_except(F.array(*map(F.lit, ACCOUNT_COLUMNS)), "_named")
    found = files.join(named, "source_file", "left").select("client_id", F.explode_outer(lacks).alias("column"))
    return found.groupBy("client_id").agg(F.collect_set("column").alias("lacking"))


def report_readiness(strata: DataFrame, lacking: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per client and report with its ``state``: blocked, empty, partial or ready.

    ``missing`` and ``omitted`` list the lacking columns that stop the report, or only
    some of its measures. ``cohort_rows`` counts the accounts it is about.
    """
    def rows_of(needs: Needs):
        chosen = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in needs.known], cohort_predicate(needs.cohort, config))
        return F.coalesce(F.sum(F.when(chosen & (F.col("family") == needs.family), F.col(ROWS))), F.lit(0))

    wide = strata.groupBy("client_id").agg(*[rows_of(needs).alias(name) for name, needs in NEEDS.items()])
    counts = wide.unpivot("client_id", list(NEEDS), "report", "cohort_rows").join(lacking, "client_id", "left")

    def lists(pick):
        return F.create_map(*[x for name, needs in NEEDS.items() for x in (F.lit(name), F.array(*map(F.lit, pick(needs))).cast("array<string>"))])

    known = F.coalesce("lacking", F.array().cast("array<string>"))
    missing, omitted = (F.array_sort(F.array_intersect(lists(pick)[F.col("report")], known))
                        for pick in (lambda n: n.columns, lambda n: tuple(n.measures)))
    judged = counts.select("client_id", "report", missing.alias("missing"), omitted.alias("omitted"), "cohort_rows")
    state = F.when(F.size("missing") > 0, "blocked").when(F.col("cohort_rows") == 0, "empty").when(F.size("omitted") > 0, "partial").otherwise("ready")
    return judged.select("client_id", "report", state.alias("state"), "missing", "omitted", "cohort_rows")


def fitting_reports(reports: dict[str, DataFrame], readiness: DataFrame) -> dict[str, DataFrame]:
    """The reports of the clients that can fill them; a measure whose column a client lacks is null."""
    def fitting(name: str, report: DataFrame) -> DataFrame:
        states = readiness.where((F.col("report") == name) & F.col("state").isin("ready", "partial")).select("client_id", "omitted")
        joined = report.join(states, "client_id")
        left_out = {m: F.when(~F.array_contains("omitted", column), F.col(m)) for column, ms in NEEDS[name].measures.items() for m in ms}
        return joined.withColumns(left_out).select(*report.columns)

    return {name: fitting(name, report) for name, report in reports.items()}


def stopped_reports(readiness: DataFrame, strata: DataFrame, k: int = 10) -> DataFrame:
    """``client_id``, ``report`` and the ``reason`` why it was stopped.

    The reason names the missing columns or, for an empty cohort, the client's most
    frequent account status values with their number of accounts.
    """
    counts = strata_of(strata, "codes").groupBy("client_id", "account_status").agg(F.sum(ROWS).alias("n"))
    rank = F.row_number().over(Window.partitionBy("client_id").orderBy(F.desc("n"), F.asc_nulls_last("account_status")))
    text = F.concat(F.coalesce("account_status", F.lit("(none)")), F.lit(" "), F.col("n").cast("string"))
    frequent = counts.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("client_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("rank", text.alias("text"))))["text"], ", ").alias("statuses"))
    stopped = readiness.where("state in ('blocked', 'empty')").join(frequent, "client_id", "left")
    reason = F.when(F.col("state") == "blocked", F.concat(F.lit("missing columns: "), F.array_join("missing", ", "))).otherwise(
        F.concat(F.lit("no accounts; status values: "), "statuses"))
    return stopped.select("client_id", "report", reason.alias("reason"))
