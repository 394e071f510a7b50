"""The report pack: ingest once, store the account table, derive every report from it.

Spark does not share work between actions, so running twenty reports straight from
the landed tables would parse and de-duplicate the landed lines twenty times.  The
pack writes the canonical account table once (Parquet, partitioned by client), which
also cuts the lineage so a lost executor only recomputes from that table, and then
reads it back. One pass over it counts the strata that the reports need; these are stored
as well, and the reports and most findings are derived from them alone.

Every run writes a new folder below the output folder, named by its time, and lists its
outputs in ``contents`` at the very end. ``latest_run`` finds the newest complete run, so
a run that fails leaves the earlier one in force, and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctstrata.config import DEFAULT_CONFIG, ReportConfig
from acctstrata.operators import deliveries as D
from acctstrata.operators import profile as P
from acctstrata.operators.counted import FAMILIES, count_amounts, count_strata, strata_of
from acctstrata.operators.features import account_features, with_features
from acctstrata.plans import insights as I
from acctstrata.plans import kpis as K
from acctstrata.plans import reports as R
from acctstrata.plans.book import book_rows, text_table
from acctstrata.plans.cohorts import cohort_label
from acctstrata.plans.display import report_display_text
from acctstrata.plans.readiness import fitting_reports, lacking_columns, report_readiness, stopped_reports
from acctstrata.sources.csv_files import load_csv_folder
from acctstrata.sources.ingest import KEY_COLUMNS, ingest_extracts
from acctstrata.sources.landed import read_deliveries
from acctstrata.sources.sinks import read_accounts, read_report, write_accounts, write_report

BY_COHORT = ("client_id", "cohort")


#: The reports that go into a bundle for a client.
REPORTS = (
    "account_status_summary", "account_type_summary", "account_type_deposit_profile", "reg_e_distribution",
    "reg_e_behavior", "reg_e_by_year", "deposit_distribution_personal", "deposit_distribution_business",
    "nsf_volume_personal", "nsf_volume_business", "nsf_pay_personal", "nsf_pay_business", "nsf_behavior_personal",
    "nsf_behavior_business", "od_status_personal", "od_status_business", "reg_e_eligibility_personal",
    "reg_e_eligibility_business", "od_limit_personal", "od_limit_business",
)
BUNDLE = ("run_manifest", "delivery_validation", *REPORTS)


def store_counts(accounts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the counted strata and deposit amounts of ``accounts`` below ``folder`` and read them back."""
    spark = accounts.sparkSession
    write_report(count_strata(accounts), f"{folder}/strata")
    write_report(count_amounts(accounts), f"{folder}/amounts")
    return spark.read.parquet(f"{folder}/strata"), spark.read.parquet(f"{folder}/amounts")


def counted_reports(strata: DataFrame, amounts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> dict:
    """The twenty reports of a bundle, by name, from strata and amounts that were counted before (lazy)."""
    deposits, items, codes, limits, years = (strata_of(strata, family) for family in FAMILIES)
    return {
        "account_status_summary": R.account_status_summary(codes, config),
        "account_type_summary": R.account_type_summary(codes, config),
        "account_type_deposit_profile": R.account_type_deposit_profile(deposits, config, amounts=amounts),
        "reg_e_distribution": R.reg_e_distribution(codes, config),
        "reg_e_behavior": R.reg_e_behavior(codes, config),
        "reg_e_by_year": R.reg_e_by_year(years, config),
        "deposit_distribution_personal": R.deposit_distribution_personal(deposits, config),
        "deposit_distribution_business": R.deposit_distribution_business(deposits, config),
        "nsf_volume_personal": R.nsf_volume_personal(items, config),
        "nsf_volume_business": R.nsf_volume_business(items, config),
        "nsf_pay_personal": R.nsf_pay_personal(items, config),
        "nsf_pay_business": R.nsf_pay_business(items, config),
        "nsf_behavior_personal": R.nsf_behavior_personal(items, config),
        "nsf_behavior_business": R.nsf_behavior_business(items, config),
        "od_status_personal": R.od_status_personal(codes, config),
        "od_status_business": R.od_status_business(codes, config),
        "reg_e_eligibility_personal": R.reg_e_eligibility_personal(codes, config),
        "reg_e_eligibility_business": R.reg_e_eligibility_business(codes, config),
        "od_limit_personal": R.od_limit_personal(limits, config),
        "od_limit_business": R.od_limit_business(limits, config),
    }


def write_each(reports: dict, run: str) -> dict:
    """Write every table to a folder of its name below ``run``; return them by name, read back."""
    spark = next(iter(reports.values())).sparkSession

    def write(report):
        write_report(report[1], f"{run}/{report[0]}")
        return report[0], read_report(spark, f"{run}/{report[0]}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(pool.map(write, reports.items()))


def write_fitting_reports(accounts: DataFrame, deliveries: DataFrame, out_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> dict:
    """Write the reports that each client's extracts can fill to a new run's folder.

    ``readiness`` beside them tells the state of every client's reports, and ``stopped`` why
    some were not written.
    """
    run, spark = new_run(out_dir), accounts.sparkSession
    write_accounts(accounts, f"{run}/accounts", partition_by=())
    stored = read_accounts(spark, f"{run}/accounts")
    strata, amounts = store_counts(stored, run)
    lacking = lacking_columns(stored.select("client_id", "source_file").distinct(), deliveries)
    readiness = write_each({"readiness": report_readiness(strata, lacking, config)}, run)["readiness"]
    reports = fitting_reports(counted_reports(strata, amounts, config), readiness)
    return write_each({"stopped": stopped_reports(readiness, strata), **reports}, run) | {"readiness": readiness}


def reports_of(accounts: DataFrame, strata: DataFrame, amounts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> dict:
    """Every report, KPI table and finding of one account table, by name (lazy).

    ``strata`` and ``amounts`` are the counts that ``store_counts`` made of ``accounts``;
    whatever can be derived from them reads no account again.
    """
    def by_cohort(family):
        rows = strata_of(strata, family).withColumn("cohort", cohort_label(config))
        return rows.where(F.col("cohort").isNotNull())

    features = with_features(accounts, config)
    reports = counted_reports(strata, amounts, config)
    status = reports["account_status_summary"]
    pay = R.nsf_summary(by_cohort("items"), None, config, BY_COHORT, "pay")
    deposits = R._deposit_distribution(by_cohort("deposits"), "all", config, BY_COHORT)
    codes = strata_of(strata, "codes")
    return reports | {
        "approx_deposit_medians": R.approx_deposit_medians(accounts, config),
        "nsf_pay_by_cohort": pay,
        "benchmark_nsf_pay_personal": R.benchmark_nsf_pay_personal(strata_of(strata, "items"), config),
        "reg_e_year_flag_counts": R.reg_e_year_flag_counts(accounts, config),
        "opt_in_distribution": R.opt_in_distribution(features, config),
        "report_display_text": report_display_text(status),
        "account_features": account_features(accounts, config),
        "portfolio_kpis": K.portfolio_kpis(features),
        "segment_kpis": K.segment_kpis(features),
        "frequency_band_kpis": K.frequency_band_kpis(features),
        "risk_flag_summary": K.risk_flag_summary(features),
        "od_frequency_distribution": K.od_frequency_distribution(features),
        "paid_vs_returned": K.paid_vs_returned(accounts),
        "frequent_user_rate": K.frequent_user_rate(features),
        "item_disposition": I.item_disposition(status),
        "top_statuses": I.top_statuses(status),
        "share_gap": I.share_gap(R.account_type_shares(codes, config)),
        "deposit_highlights": I.deposit_highlights(deposits),
        "nsf_tail": I.nsf_tail(pay),
        "nsf_concentration": I.nsf_concentration(pay),
        "zero_nsf_gap": I.zero_nsf_gap(pay),
        "pay_ratio_gap": I.pay_ratio_gap(pay),
        "behavior_contrast": I.behavior_contrast(reports["nsf_behavior_personal"]),
        "extract_profile": P.extract_profile(accounts),
        "code_domains": P.code_domains(accounts),
        "status_value_counts": P.status_value_counts(accounts),
        "key_metrics": P.key_metrics(accounts, config),
        "empty_cohort_check": P.empty_cohort_check(accounts, config),
        "approx_distinct_accounts": P.approx_distinct_accounts(accounts),
    }


def stored_format(name: str, fmt: str) -> str:
    """Display text is always stored as CSV, other outputs as asked."""
    return "csv" if name == "report_display_text" else fmt


def new_run(out_dir: str) -> str:
    """The path of a new run's folder; later runs have later names."""
    return f"{out_dir.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest run that wrote all its outputs."""
    contents = spark.read.parquet(f"{out_dir.rstrip('/')}/*/contents")
    run = F.regexp_extract("_metadata.file_path", "([^/]*)/contents/[^/]*$", 1)
    return f"{out_dir.rstrip('/')}/{contents.agg(F.max(run)).first()[0]}"


def run_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
               config: ReportConfig = DEFAULT_CONFIG) -> tuple[str, DataFrame]:
    """Write the canonical account table and the delivery validation to a new run's folder.

    Returns the folder and the failing deliveries (lazy), so a caller can stop or report
    on them.
    """
    run = new_run(out_dir)
    write_accounts(ingest_extracts(spark, landing_dir), f"{run}/accounts")
    write_report(D.delivery_validation(read_deliveries(spark, landing_dir), config), f"{run}/delivery_validation")
    return run, spark.read.parquet(f"{run}/delivery_validation").where(~F.col("passes"))


def run_report_pack(spark: SparkSession, landing_dir: str, out_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                    as_of: dt.date | None = None, fmt: str = "parquet", names=None, parallel_jobs: int = 1) -> dict:
    """Ingest a landing folder and write the account table and every report; name -> path."""
    validation = D.delivery_validation(read_deliveries(spark, landing_dir), config)
    return write_pack(ingest_extracts(spark, landing_dir), validation, out_dir, config, as_of, fmt, names, parallel_jobs)


def run_csv_pack(spark: SparkSession, csv_dir: str, out_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                 as_of: dt.date | None = None, fmt: str = "parquet", names=None, parallel_jobs: int = 1) -> dict:
    """Load a folder of CSV files and write their account table and every report; name -> path.

    ``delivery_validation`` lists every file, with the missing and doubled columns of the
    rejected ones.
    """
    accounts, verdicts = load_csv_folder(spark, csv_dir, config)
    return write_pack(accounts, verdicts, out_dir, config, as_of, fmt, names, parallel_jobs)


def write_pack(accounts: DataFrame, validation: DataFrame, out_dir: str, config: ReportConfig = DEFAULT_CONFIG,
               as_of: dt.date | None = None, fmt: str = "parquet", names=None, parallel_jobs: int = 1) -> dict:
    """Write ``accounts`` and the reports on them (``names``, or all) to a new run's folder.

    Each output has a subfolder of its name. Returns name -> path of everything written.
    The reports are independent Spark jobs over the stored table, so up to
    ``parallel_jobs`` of them are submitted at once from driver threads.
    """
    spark, run = accounts.sparkSession, new_run(out_dir)
    paths = {"accounts": f"{run}/accounts"}
    write_accounts(accounts, paths["accounts"])
    stored = read_accounts(spark, paths["accounts"])
    outputs = reports_of(stored, *store_counts(stored, run), config)
    outputs["run_manifest"] = D.run_manifest(stored.select(*KEY_COLUMNS), as_of)
    outputs["delivery_validation"] = validation
    todo = [n for n in outputs if names is None or n in names]

    def write(name):
        write_report(outputs[name], f"{run}/{name}", stored_format(name, fmt))
        return name, f"{run}/{name}"

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        paths.update(pool.map(write, todo))
    paths["contents"] = f"{run}/contents"
    write_report(pack_contents(spark, {n: p for n, p in paths.items() if n != "contents"}, fmt), paths["contents"])
    return paths


def pack_contents(spark: SparkSession, paths: dict, fmt: str = "parquet") -> DataFrame:
    """Per stored output: its columns by code point, its rows and its distinct clients."""
    parts = []
    for name, path in paths.items():
        df = read_accounts(spark, path) if name == "accounts" else read_report(spark, path, stored_format(name, fmt))
        clients = F.count_distinct("client_id") if "client_id" in df.columns else F.lit(None).cast("long")
        parts.append(df.agg(F.count("*").alias("rows"), clients.alias("clients")).select(
            F.lit(name).alias("output"), F.array(*map(F.lit, sorted(df.columns))).alias("column_names"), "rows", "clients"))
    return reduce(DataFrame.unionByName, parts)


def write_report_book(accounts: DataFrame, out_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> str:
    """Write each report's text table as CSV, rows in reading order, to a new run's folder."""
    spark, run = accounts.sparkSession, new_run(out_dir)
    write_accounts(accounts, f"{run}/accounts", partition_by=())
    reports = counted_reports(*store_counts(read_accounts(spark, f"{run}/accounts"), run), config)
    for name in REPORTS:
        write_report(text_table(reports[name]).orderBy("client_id", "row_no"), f"{run}/{name}", "csv")
    return run


def read_report_book(spark: SparkSession, run: str) -> DataFrame:
    """The text tables of a run in one, a row for each measure."""
    rows = book_rows({name: read_report(spark, f"{run}/{name}", "csv") for name in REPORTS})
    return rows.withColumn("row_no", F.col("row_no").cast("int")).fillna("", ["label", "sublabel", "text"])
