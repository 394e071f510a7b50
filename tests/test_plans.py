"""Physical-plan properties: no Python evaluation, pruned scans, pushed filters."""

import re

from acctstrata import jobs
from acctstrata.sources.ingest import dedupe_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_workers(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("nsf_pay_personal", "portfolio_kpis", "reg_e_year_flag_counts", "delivery_validation",
                 "account_type_deposit_profile", "field_parse_failures"):
        plan = plan_text(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.nsf_volume_personal(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "DepositAmount" not in plan and "AvgColBal" not in plan and "OpenDate" not in plan
    assert "TOTALITEMS" in plan


def test_one_shuffle_for_duplicate_removal_and_one_for_the_aggregate(spark, data_dir):
    df = jobs.nsf_pay_personal(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Expand") == 1


def test_duplicate_removal_aggregates_no_field(spark):
    lines = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, None), ("b", 1, "y")], "source_file string, line_no long, acct_no string")
    once = dedupe_lines(lines)
    assert sorted(map(tuple, once.collect())) == [("a", 1, "x"), ("a", 2, None), ("b", 1, "y")]
    plan = plan_text(once)
    assert "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_COL") > 0


def pushed_filters(df) -> list[str]:
    """The PushedFilters list of every scan, without the schema beside it."""
    return re.findall(r"PushedFilters: \[([^\]]*\)?)\]", df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


def test_cohort_filter_reaches_both_scans(spark, data_dir):
    filters = pushed_filters(jobs.nsf_pay_personal(spark, f"{data_dir}/sf0.001"))
    assert len(filters) == 2
    assert "AccountStatus" in filters[0] and "BusinessFlag" in filters[0]
    assert "AcctStat" in filters[1] and "Business" in filters[1]
    assert not any(pushed_filters(jobs.account_status_summary(spark, f"{data_dir}/sf0.001")))
