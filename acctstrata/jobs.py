"""Runnable jobs: each reads a landing folder and returns one result DataFrame.

Every job takes ``(spark, landing_dir)``.  The landing folder holds the landed
extract tables ``od_extract`` and ``od_extract_alt`` and the delivery log
``extract_files`` (Parquet).  Jobs read only the fields they use, so Parquet column
pruning and the ingest's duplicate removal carry no unused columns, and cohort
filters are pushed below the duplicate removal to the scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctstrata.config import DEFAULT_CONFIG
from acctstrata.operators import deliveries as D
from acctstrata.operators import profile as P
from acctstrata.operators.counted import COHORT, FAMILIES, MEASURED, ROWS, count_deposits
from acctstrata.operators.features import FEATURE_INPUTS, account_features as _features, with_features
from acctstrata.plans import insights as I
from acctstrata.plans import kpis as K
from acctstrata.plans import reports as R
from acctstrata.plans.cohorts import cohort_label, cohort_predicate
from acctstrata.plans.display import report_display_text as _display
from acctstrata.plans.peers import ALL_SPELLINGS, WORD_CODES, client_peer_ranking as _ranking
from acctstrata.schema import ACCOUNT_COLUMNS, PARSED_COLUMNS
from acctstrata.sources.ingest import KEY_COLUMNS, ingest_extracts as _ingest, parse_fields, text_fields
from acctstrata.sources.landed import LANDED_TABLES, read_deliveries, read_landed_lines, read_table, source_files
from acctstrata.sources.shared import new_folder
from acctstrata.functions.parse import client_id

COHORT_KEYS = ("acct_no", "account_status", "business_flag")
VOLUME = COHORT_KEYS + ("total_items",)
PAY = VOLUME + ("paid_items",)
BEHAVIOR = PAY + ("deposit_count", "deposit_amount", "swipes", "od_limit")
DEPOSITS = COHORT_KEYS + ("deposit_count", "deposit_amount")
COUNTED = tuple(dict.fromkeys((*COHORT_KEYS, *MEASURED, *(c for family in FAMILIES.values() for c in family))))
FEATURES = ("acct_no", "account_status", "business_flag", "segment", "spend", "od_limit") + FEATURE_INPUTS


def accounts(spark: SparkSession, landing_dir: str, columns=ACCOUNT_COLUMNS, only: Column | None = None) -> DataFrame:
    """The canonical account table restricted to ``columns`` and to rows that fulfil ``only``."""
    return _ingest(spark, landing_dir, tuple(dict.fromkeys(columns)), only)


def features_of(spark, landing_dir, config=DEFAULT_CONFIG, columns=FEATURES) -> DataFrame:
    """Account rows with their derived features."""
    return with_features(accounts(spark, landing_dir, columns), config)


# Ingest and landing checks

def ingest_extracts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One typed canonical row per landed line, with its client id."""
    return accounts(spark, landing_dir)


def source_client_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed source file with its file name and client id."""
    return D.source_client_ids(source_files(spark, landing_dir))


def delivery_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each delivered header field resolved to its canonical column."""
    return D.delivery_headers(read_deliveries(spark, landing_dir))


def delivery_validation(spark: SparkSession, landing_dir: str, config=DEFAULT_CONFIG) -> DataFrame:
    """Per delivery, missing required columns and doubled columns."""
    return D.delivery_validation(read_deliveries(spark, landing_dir), config)


def run_manifest(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One cover row per landed file with its distinct line count."""
    keys = [read_table(spark, landing_dir, t).select(*KEY_COLUMNS) for t in LANDED_TABLES]
    return D.run_manifest(reduce(DataFrame.unionByName, keys), as_of)


def landed_text(spark: SparkSession, landing_dir: str, columns=ACCOUNT_COLUMNS) -> DataFrame:
    """Each landed line once, as canonical text fields with its client id."""
    from acctstrata.sources.ingest import dedupe_lines

    parts = [text_fields(p, columns) for p in read_landed_lines(spark, landing_dir)]
    lines = dedupe_lines(reduce(DataFrame.unionByName, parts))
    return lines.withColumn("client_id", client_id("source_file"))


def field_parse_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per client and parsed field, present values that fail to parse."""
    return P.field_parse_failures(landed_text(spark, landing_dir, PARSED_COLUMNS), PARSED_COLUMNS)


def extract_preview(spark: SparkSession, landing_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` landed lines of each source file in canonical form."""
    parts = [text_fields(p, ACCOUNT_COLUMNS) for p in read_landed_lines(spark, landing_dir)]
    head = P.first_lines(reduce(DataFrame.unionByName, parts), n).dropDuplicates(list(KEY_COLUMNS))
    typed = parse_fields(head, ACCOUNT_COLUMNS)
    return typed.select(client_id("source_file").alias("client_id"), *KEY_COLUMNS, *ACCOUNT_COLUMNS)


def extract_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per client and canonical column: type, nulls and null percentage."""
    return P.extract_profile(accounts(spark, landing_dir))


def code_domains(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per client, the sorted distinct values of each code column."""
    cols = P.CODE_DOMAIN_COLUMNS
    parts = []
    for p in read_landed_lines(spark, landing_dir):
        parts.append(parse_fields(text_fields(p, cols), cols))
    lines = reduce(DataFrame.unionByName, parts).withColumn("client_id", client_id("source_file"))
    return P.code_domains(lines)


def status_value_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per client, the ten most frequent account status values."""
    return P.status_value_counts(accounts(spark, landing_dir, ("account_status",)))


def frequent_values(spark: SparkSession, landing_dir: str, out_dir: str | None = None, min_share: float = 0.01) -> DataFrame:
    """Per client and canonical column, every value that at least one line in a hundred holds.

    Shows placeholders, defaults and local codes before reports are trusted. The account
    table is stored first, since it is read twice.
    """
    from acctstrata.operators.frequent import frequent_values as run
    from acctstrata.plans.pack import new_run
    from acctstrata.sources.sinks import read_accounts, write_accounts

    path = f"{new_run(out_dir or new_folder(spark, 'frequent-values'))}/accounts"
    write_accounts(accounts(spark, landing_dir), path, partition_by=())
    return run(read_accounts(spark, path), ACCOUNT_COLUMNS, min_share=min_share)


def key_metrics(spark: SparkSession, landing_dir: str, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client: accounts with items, total spend, active accounts."""
    return P.key_metrics(accounts(spark, landing_dir, ("account_status", "total_items", "spend")), config)


def empty_cohort_check(spark: SparkSession, landing_dir: str, config=DEFAULT_CONFIG) -> DataFrame:
    """Clients whose open personal or business cohort is empty."""
    return P.empty_cohort_check(accounts(spark, landing_dir, ("account_status", "business_flag")), config)


def approx_distinct_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per client, rows with an account number and an approximate distinct count."""
    return P.approx_distinct_accounts(accounts(spark, landing_dir, ("acct_no",)))


# Features and KPIs

def account_features(spark: SparkSession, landing_dir: str, config=DEFAULT_CONFIG) -> DataFrame:
    """Per-account overdraft features, risk flags, bands and normalised opt-in."""
    return _features(accounts(spark, landing_dir, FEATURE_INPUTS), config)


def portfolio_kpis(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Ten portfolio KPIs per client."""
    return K.portfolio_kpis(features_of(spark, landing_dir, config))


def segment_kpis(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Portfolio KPIs per client and segment."""
    return K.segment_kpis(features_of(spark, landing_dir, config))


def frequency_band_kpis(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Portfolio KPIs per client and overdraft frequency band."""
    return K.frequency_band_kpis(features_of(spark, landing_dir, config))


def risk_flag_summary(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client, counts and percentages of the three risk flags."""
    return K.risk_flag_summary(features_of(spark, landing_dir, config, FEATURE_INPUTS))


def od_frequency_distribution(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client, rows in each overdraft frequency band, empty bands included."""
    return K.od_frequency_distribution(
        features_of(spark, landing_dir, config, ("paid_items", "returned_items")))


def paid_vs_returned(spark, landing_dir) -> DataFrame:
    """Per client, total paid against total returned items."""
    return K.paid_vs_returned(accounts(spark, landing_dir, ("paid_items", "returned_items")))


def frequent_user_rate(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Share of frequent overdraft users per client and segment."""
    return K.frequent_user_rate(
        features_of(spark, landing_dir, config, ("segment",) + FEATURE_INPUTS))


# Reports

def account_status_summary(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Accounts, items and paid items by account status."""
    return R.account_status_summary(accounts(spark, landing_dir, PAY), config)


def account_type_summary(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open accounts by account type."""
    return R.account_type_summary(accounts(spark, landing_dir, PAY, cohort_predicate("open", config)), config)


def account_type_deposit_profile(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open accounts by account type with deposit means and medians.

    The landed lines are read once; means and medians both come from the stored counts.
    """
    path = new_folder(spark, "deposit-counts")
    count_deposits(accounts(spark, landing_dir, PAY + DEPOSITS, cohort_predicate("open", config))).write.parquet(path)
    counts = spark.read.parquet(path)
    return R.account_type_deposit_profile(counts, config, amounts=counts.select(*COHORT, "deposit_amount", ROWS))


def deposit_distribution_personal(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts by deposit band."""
    return R.deposit_distribution_personal(accounts(spark, landing_dir, DEPOSITS, cohort_predicate("personal", config)), config)


def deposit_distribution_business(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open business accounts by deposit band."""
    return R.deposit_distribution_business(accounts(spark, landing_dir, DEPOSITS, cohort_predicate("business", config)), config)


def approx_deposit_medians(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts by deposit band with approximate medians."""
    return R.approx_deposit_medians(accounts(spark, landing_dir, DEPOSITS, cohort_predicate("personal", config)), config)


def nsf_volume_personal(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts and items per NSF band."""
    return R.nsf_volume_personal(accounts(spark, landing_dir, VOLUME, cohort_predicate("personal", config)), config)


def nsf_volume_business(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open business accounts and items per NSF band."""
    return R.nsf_volume_business(accounts(spark, landing_dir, VOLUME, cohort_predicate("business", config)), config)


def nsf_pay_personal(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts per NSF band with the pay rate (the flagship report)."""
    return R.nsf_pay_personal(accounts(spark, landing_dir, PAY, cohort_predicate("personal", config)), config)


def nsf_pay_business(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open business accounts per NSF band with the pay rate."""
    return R.nsf_pay_business(accounts(spark, landing_dir, PAY, cohort_predicate("business", config)), config)


def nsf_behavior_personal(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts per NSF band with activity means."""
    return R.nsf_behavior_personal(accounts(spark, landing_dir, BEHAVIOR, cohort_predicate("personal", config)), config)


def nsf_behavior_business(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open business accounts per NSF band with activity means."""
    return R.nsf_behavior_business(accounts(spark, landing_dir, BEHAVIOR, cohort_predicate("business", config)), config)


def nsf_pay_by_cohort(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Personal and business NSF pay reports in one result."""
    return R.nsf_pay_by_cohort(accounts(spark, landing_dir, PAY, cohort_predicate("labelled", config)), config)


def benchmark_nsf_pay_personal(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """The NSF pay report over all clients' open personal accounts pooled."""
    return R.benchmark_nsf_pay_personal(accounts(spark, landing_dir, PAY, cohort_predicate("personal", config)), config)


def od_status_personal(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts by overdraft programme status."""
    return R.od_status_personal(accounts(spark, landing_dir, PAY + ("od_status",), cohort_predicate("personal", config)), config)


def od_status_business(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open business accounts by overdraft programme status."""
    return R.od_status_business(accounts(spark, landing_dir, PAY + ("od_status",), cohort_predicate("business", config)), config)


def reg_e_distribution(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts by opt-in value as landed."""
    return R.reg_e_distribution(accounts(spark, landing_dir, COHORT_KEYS + ("reg_e_flag",), cohort_predicate("personal", config)), config)


def reg_e_eligibility_personal(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts by eligibility and opt-in value."""
    cols = COHORT_KEYS + ("od_status", "reg_e_flag")
    return R.reg_e_eligibility_personal(accounts(spark, landing_dir, cols, cohort_predicate("personal", config)), config)


def reg_e_eligibility_business(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open business accounts by eligibility and opt-in value."""
    cols = COHORT_KEYS + ("od_status", "reg_e_flag")
    return R.reg_e_eligibility_business(accounts(spark, landing_dir, cols, cohort_predicate("business", config)), config)


def od_limit_personal(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts by overdraft limit."""
    return R.od_limit_personal(accounts(spark, landing_dir, BEHAVIOR, cohort_predicate("personal", config)), config)


def od_limit_business(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open business accounts with a known limit, by limit."""
    return R.od_limit_business(accounts(spark, landing_dir, BEHAVIOR, cohort_predicate("business", config)), config)


def reg_e_behavior(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts by opt-in value with volume, pay ratio and activity."""
    return R.reg_e_behavior(accounts(spark, landing_dir, BEHAVIOR + ("reg_e_flag",), cohort_predicate("personal", config)), config)


def reg_e_by_year(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Opt-in rate of open personal accounts by opening year."""
    cols = COHORT_KEYS + ("open_date", "reg_e_flag")
    return R.reg_e_by_year(accounts(spark, landing_dir, cols, cohort_predicate("personal", config)), config)


def reg_e_year_flag_counts(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Year band by opt-in value cross-tab in long form."""
    cols = COHORT_KEYS + ("open_date", "reg_e_flag")
    return R.reg_e_year_flag_counts(accounts(spark, landing_dir, cols, cohort_predicate("personal", config)), config)


def opt_in_distribution(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Open personal accounts by normalised opt-in status."""
    cols = COHORT_KEYS + ("reg_e_flag",)
    return R.opt_in_distribution(with_features(accounts(spark, landing_dir, cols + FEATURE_INPUTS, cohort_predicate("personal", config)), config), config)


def report_display_text(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """The account status summary as display text."""
    return _display(account_status_summary(spark, landing_dir, config))


# Findings

def _by_cohort(spark, landing_dir, columns, config) -> DataFrame:
    rows = accounts(spark, landing_dir, columns, cohort_predicate("labelled", config))
    return rows.withColumn("cohort", cohort_label(config)).where(F.col("cohort").isNotNull())


def item_disposition(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client and status, items paid against returned."""
    return I.item_disposition(account_status_summary(spark, landing_dir, config))


def top_statuses(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client, the three statuses with the most items."""
    return I.top_statuses(account_status_summary(spark, landing_dir, config))


def share_gap(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client and type, item share minus account share."""
    rows = accounts(spark, landing_dir, VOLUME, cohort_predicate("open", config))
    return I.share_gap(R.account_type_shares(rows, config))


def deposit_highlights(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client and cohort, headline deposit facts."""
    rows = _by_cohort(spark, landing_dir, DEPOSITS, config)
    dist = R._deposit_distribution(rows, "all", config, ("client_id", "cohort"))
    return I.deposit_highlights(dist)


def _volume_by_cohort(spark, landing_dir, config) -> DataFrame:
    rows = _by_cohort(spark, landing_dir, VOLUME, config)
    return R.nsf_summary(rows, None, config, ("client_id", "cohort"), "volume")


def nsf_tail(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client and cohort, accounts with no and with many NSF items."""
    return I.nsf_tail(_volume_by_cohort(spark, landing_dir, config))


def nsf_concentration(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client and cohort, the two NSF bands with the largest item share."""
    return I.nsf_concentration(_volume_by_cohort(spark, landing_dir, config))


def zero_nsf_gap(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client, business against personal share with no NSF items."""
    return I.zero_nsf_gap(_volume_by_cohort(spark, landing_dir, config))


def pay_ratio_gap(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client, business against personal overall pay ratio."""
    return I.pay_ratio_gap(nsf_pay_by_cohort(spark, landing_dir, config))


def behavior_contrast(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per client, activity of personal accounts without and with many NSF items."""
    return I.behavior_contrast(nsf_behavior_personal(spark, landing_dir, config))


def client_peer_ranking(spark, landing_dir, config=ALL_SPELLINGS) -> DataFrame:
    """Clients ranked against each other by overdraft use, pay ratio and opt-in."""
    only = cohort_predicate("labelled", config)
    return _ranking(accounts(spark, landing_dir, PAY + ("reg_e_flag",), only), config)


def portfolio_drilldown(spark, landing_dir, config=ALL_SPELLINGS) -> DataFrame:
    """Overdraft figures for every mix of client, cohort, opt-in, eligibility, segment and item band."""
    from acctstrata.plans.drilldown import portfolio_drilldown as run

    columns = PAY + ("reg_e_flag", "od_status", "segment", "returned_items")
    return run(accounts(spark, landing_dir, columns, cohort_predicate("labelled", config)), config)


def line_reconciliation(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Per landed file, how many lines each report cohort counts and why it counts the others not."""
    from acctstrata.plans.reconciliation import LINE_FIELDS, line_reconciliation as run

    parts = [text_fields(p, LINE_FIELDS) for p in read_landed_lines(spark, landing_dir)]
    return run(reduce(DataFrame.unionByName, parts), config)


# Bundles of outputs

def report_pack(spark, landing_dir, out_dir: str | None = None, config=DEFAULT_CONFIG) -> DataFrame:
    """Write the account table and the whole report bundle; return what was written, read back."""
    from acctstrata.plans.pack import BUNDLE, run_report_pack

    paths = run_report_pack(spark, landing_dir, out_dir or new_folder(spark, "report-pack"), config, names=BUNDLE, parallel_jobs=4)
    return spark.read.parquet(paths["contents"])


def report_book(spark, landing_dir, out_dir: str | None = None, config=DEFAULT_CONFIG) -> DataFrame:
    """Write every report's display text as CSV in reading order; return all of it, read back."""
    from acctstrata.plans.pack import read_report_book, write_report_book

    run = write_report_book(accounts(spark, landing_dir), out_dir or new_folder(spark, "report-book"), config)
    return read_report_book(spark, run)


def configured_reports(spark, landing_dir, out_dir: str | None = None, config=WORD_CODES) -> DataFrame:
    """Write the twenty reports under other settings than the defaults; return their figures.

    By default, codes may be words or digits, null numbers are skipped, dates may lack
    separators, and every spelling of an opt-in counts.
    """
    from acctstrata.plans.pack import counted_reports, new_run, store_counts, write_each
    from acctstrata.plans.values import report_values

    run = new_run(out_dir or new_folder(spark, "configured-reports"))
    # Stored once, since the accounts are counted twice.
    found = write_each({"accounts": _ingest(spark, landing_dir, COUNTED, dates=config.date_formats)}, run)["accounts"]
    return report_values(write_each(counted_reports(*store_counts(found, run), config), run))


def behaviour_segments(spark, landing_dir, out_dir: str | None = None, segments: int = 5, config=DEFAULT_CONFIG) -> DataFrame:
    """Cluster all accounts by how they are used and write the portfolio KPIs of every client and segment.

    Returns the segment of every account line.
    """
    from acctstrata.plans.pack import new_run, write_each
    from acctstrata.plans.segments import FIGURES, behaviour_segments as run

    folder = new_run(out_dir or new_folder(spark, "behaviour-segments"))
    columns = tuple(c for c in dict.fromkeys((*FEATURES, *FIGURES)) if c != "segment")
    # Stored first, since clustering reads the accounts many times.
    lines = write_each({"lines": accounts(spark, landing_dir, columns)}, folder)["lines"]
    found = write_each({"accounts": run(lines, segments)}, folder)["accounts"]
    write_each({"segment_kpis": K.segment_kpis(with_features(found, config), segment="behaviour_segment")}, folder)
    return found.select("source_file", "line_no", "client_id", "behaviour_segment")


def report_readiness(spark, landing_dir, out_dir: str | None = None, config=DEFAULT_CONFIG) -> DataFrame:
    """Write the reports that each client's extracts can fill; return the state of every client's reports."""
    from acctstrata.plans.pack import write_fitting_reports

    out = out_dir or new_folder(spark, "fitting-reports")
    return write_fitting_reports(accounts(spark, landing_dir), read_deliveries(spark, landing_dir), out, config)["readiness"]


# Streaming

def incremental_extract_ingest(spark, landing_dir, work_dir: str | None = None) -> DataFrame:
    """Ingest landed lines as they arrive, each once; return the account table so far.

    Calls with the same ``work_dir`` carry on where the last one stopped; without it, each
    call starts anew in a new shared folder.
    """
    from acctstrata.streaming.batches import stored_accounts
    from acctstrata.streaming.incremental import catch_up

    work = (work_dir or new_folder(spark, "incremental-ingest")).rstrip("/")
    catch_up(spark, landing_dir, work)
    return stored_accounts(spark, work)


def incremental_reports(spark, landing_dir, work_dir: str | None = None, config=DEFAULT_CONFIG) -> DataFrame:
    """Bring the twenty reports up to date with newly landed lines; return their figures.

    Only new lines are read; what older ones add is in the stored counts. ``work_dir`` is
    used as in ``incremental_extract_ingest``.
    """
    from acctstrata.plans.pack import counted_reports, new_run, write_each
    from acctstrata.plans.values import report_values
    from acctstrata.streaming.batches import stored_counts
    from acctstrata.streaming.incremental import catch_up

    work = (work_dir or new_folder(spark, "incremental-reports")).rstrip("/")
    catch_up(spark, landing_dir, work)
    return report_values(write_each(counted_reports(*stored_counts(spark, work), config), new_run(f"{work}/reports")))


# Delivery and benchmark checks

def late_deliveries(spark, landing_dir, max_days: int = 7) -> DataFrame:
    """Per delivery, days from the extract date in the file name to receipt, flagged late."""
    from acctstrata.plans.quality import late_deliveries as run

    return run(read_deliveries(spark, landing_dir), max_days)


def delivery_reload_summary(spark, landing_dir) -> DataFrame:
    """Per landed file: deliveries, landed rows, distinct lines and repeated lines."""
    from acctstrata.plans.quality import delivery_reload_summary as run

    keys = [read_table(spark, landing_dir, t).select(*KEY_COLUMNS) for t in LANDED_TABLES]
    return run(reduce(DataFrame.unionByName, keys), read_deliveries(spark, landing_dir))


def client_nsf_pay_vs_benchmark(spark, landing_dir, config=DEFAULT_CONFIG) -> DataFrame:
    """Each client's NSF pay report beside the pooled benchmark for the same band."""
    from acctstrata.plans.quality import versus_benchmark

    rows = accounts(spark, landing_dir, PAY, cohort_predicate("personal", config))
    return versus_benchmark(R.nsf_pay_personal(rows, config), R.benchmark_nsf_pay_personal(rows, config))


def repeated_accounts(spark, landing_dir) -> DataFrame:
    """Per client: lines, distinct and repeated account numbers, placeholder numbers."""
    from acctstrata.plans.quality import repeated_accounts as run

    return run(accounts(spark, landing_dir, ("acct_no",)))


def item_count_conflicts(spark, landing_dir) -> DataFrame:
    """Account lines whose total, paid and returned items contradict each other."""
    from acctstrata.plans.quality import item_count_conflicts as run

    return run(accounts(spark, landing_dir, ("acct_no", "total_items", "paid_items", "returned_items")))
