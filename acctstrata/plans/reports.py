"""The stratified reports, each one cohort, one optional binning and one ``stratify``.

Every report takes the canonical account table and returns one row per client and
stratum plus one 'Grand Total' row per client (``is_total`` true).  ``by`` can widen or
narrow the grouping: ``by=()`` pools all clients into one portfolio, and adding a
``cohort`` column summarises personal and business accounts in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctstrata.config import DEFAULT_CONFIG, TOTAL_LABEL, ReportConfig
from acctstrata.functions.bins import deposit_bin, nsf_bin, year_bin
from acctstrata.functions.parse import normalize_opt_in, relabel
from acctstrata.operators.stratify import (
    IS_TOTAL,
    Ratio,
    Share,
    count_of,
    count_where,
    mean_of,
    median_of,
    approx_median_of,
    stratify,
    sum_of,
)
from acctstrata.plans.cohorts import cohort, cohort_label, fill_zero

BY_CLIENT = ("client_id",)

# Measure sets shared by several reports.
ACCOUNTS = count_of("accounts", "acct_no")
ITEMS = sum_of("items", "total_items")
PAID = sum_of("paid_items", "paid_items")


def _prep(accounts: DataFrame, kind: str, config: ReportConfig, zero_fill: bool, band: str | None = None) -> DataFrame:
    """A cohort's rows with null numbers read as 0, or kept, as the report or ``config`` says.

    ``band`` is the number that decides a row's stratum, if there is one.
    """
    rows = cohort(accounts, kind, config)
    if config.null_policy == "keep":
        return rows.where(F.col(band).isNotNull()) if band else rows
    return fill_zero(rows) if zero_fill or config.null_policy == "zero" else rows


def _cols(by, *rest):
    return [*by, *rest]


def account_status_summary(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Accounts, items and paid items by account status over all accounts."""
    rows = _prep(accounts, "all", config, True)
    return stratify(
        rows,
        by,
        [("account_status", F.col("account_status"))],
        [ACCOUNTS, ITEMS, PAID],
        [
            Share("pct_accounts", "accounts", 2),
            Share("pct_items", "items", 2),
            Ratio("pay_ratio", "paid_items", "items", digits=2, on_zero=0.0),
        ],
        columns=_cols(by, "account_status", IS_TOTAL, "accounts", "pct_accounts", "items",
                      "pct_items", "paid_items", "pay_ratio"),
    )


def account_type_summary(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open accounts by business flag, relabelled Personal and Business."""
    rows = _prep(accounts, "open", config, True)
    out = stratify(
        rows,
        by,
        [("business_flag", F.col("business_flag"))],
        [ACCOUNTS, ITEMS, PAID],
        [
            Share("pct_accounts", "accounts", 2),
            Share("pct_items", "items", 2),
            Ratio("pay_ratio", "paid_items", "items", digits=2, on_zero=0.0),
        ],
    )
    out = out.withColumn(
        "account_type",
        F.when(F.col(IS_TOTAL), F.lit(TOTAL_LABEL)).otherwise(
            relabel("business_flag", config.account_type_labels)
        ),
    )
    return out.select(*_cols(by, "business_flag", IS_TOTAL, "account_type", "accounts",
                             "pct_accounts", "items", "pct_items", "paid_items", "pay_ratio"))


def account_type_deposit_profile(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT, amounts=None) -> DataFrame:
    """Open accounts by business flag (null as 'Unknown') with deposit means and medians.

    Counted strata need ``amounts`` beside them, the counted deposit amounts.
    """
    rows = _prep(accounts, "open", config, False)
    share = dict(digits=None, floor_total=True, total_value_if_zero=0.0)
    return stratify(
        rows,
        by,
        [("business_flag", F.coalesce(F.col("business_flag"), F.lit("Unknown")))],
        [
            ACCOUNTS, ITEMS, PAID,
            mean_of("avg_deposit_count", "deposit_count"),
            median_of("median_deposit_count", "deposit_count", few_values=True),
            mean_of("avg_deposit_amount", "deposit_amount"),
            median_of("median_deposit_amount", "deposit_amount"),
        ],
        [
            Share("pct_accounts", "accounts", **share),
            Share("pct_items", "items", **share),
            Ratio("pay_ratio", "paid_items", "items", on_zero=0.0),
        ],
        columns=_cols(by, "business_flag", IS_TOTAL, "accounts", "pct_accounts", "items",
                      "pct_items", "paid_items", "pay_ratio", "avg_deposit_count",
                      "median_deposit_count", "avg_deposit_amount", "median_deposit_amount"),
        values=None if amounts is None else _prep(amounts, "open", config, False),
    )


def account_type_shares(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open accounts by business flag (null as 'Unknown') with their shares of accounts and items."""
    share = dict(digits=None, floor_total=True, total_value_if_zero=0.0)
    return stratify(
        _prep(accounts, "open", config, False), by,
        [("business_flag", F.coalesce(F.col("business_flag"), F.lit("Unknown")))],
        [ACCOUNTS, ITEMS],
        [Share("pct_accounts", "accounts", **share), Share("pct_items", "items", **share)],
    )


def _deposit_distribution(accounts, kind, config, by) -> DataFrame:
    rows = _prep(accounts, kind, config, True, "deposit_count")
    return stratify(
        rows,
        by,
        [("deposit_bin", deposit_bin("deposit_count"))],
        [
            ACCOUNTS,
            mean_of("avg_deposit_amount", "deposit_amount"),
            mean_of("avg_deposit_count", "deposit_count"),
            median_of("median_deposit_count", "deposit_count", few_values=True),
        ],
        [Share("pct_accounts", "accounts", 2)],
        columns=_cols(by, "deposit_bin", IS_TOTAL, "accounts", "pct_accounts",
                      "avg_deposit_amount", "avg_deposit_count", "median_deposit_count"),
    )


def deposit_distribution_personal(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts by monthly deposit-count band."""
    return _deposit_distribution(accounts, "personal", config, by)


def deposit_distribution_business(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open business accounts by monthly deposit-count band."""
    return _deposit_distribution(accounts, "business", config, by)


def approx_deposit_medians(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT, kind="personal",
                           accuracy: int = 10000) -> DataFrame:
    """Deposit bands with approximate medians of deposit amount and count.

    ``percentile_approx`` keeps a bounded sketch per group instead of every distinct
    value, so it suits very large portfolios; its rank error is at most n / accuracy.
    """
    rows = _prep(accounts, kind, config, True, "deposit_count")
    return stratify(
        rows,
        by,
        [("deposit_bin", deposit_bin("deposit_count"))],
        [
            ACCOUNTS,
            approx_median_of("approx_median_deposit_amount", "deposit_amount", accuracy),
            approx_median_of("approx_median_deposit_count", "deposit_count", accuracy),
        ],
        columns=_cols(by, "deposit_bin", IS_TOTAL, "accounts",
                      "approx_median_deposit_amount", "approx_median_deposit_count"),
    )


NSF_VOLUME_COLUMNS = ("nsf_bin", IS_TOTAL, "accounts", "pct_accounts", "items", "pct_items")
NSF_PAY_COLUMNS = NSF_VOLUME_COLUMNS + ("paid_items", "pay_rate_pct")
NSF_BEHAVIOR_COLUMNS = NSF_PAY_COLUMNS + (
    "avg_deposit_count", "avg_deposit_amount", "avg_swipes", "avg_od_limit")


def nsf_summary(accounts, kind="personal", config=DEFAULT_CONFIG, by=BY_CLIENT,
                level: str = "behavior") -> DataFrame:
    """NSF-band summary of a cohort at one of three levels.

    ``volume`` has accounts and items with shares; ``pay`` adds paid items and the
    pay rate; ``behavior`` adds mean deposits, deposit amount, swipes and limit.  The
    three levels are projections of one aggregate.
    """
    rows = _prep(accounts, kind or "all", config, True, "total_items")
    measures = [ACCOUNTS, ITEMS]
    derived = [
        Share("pct_accounts", "accounts", 2),
        Share("pct_items", "items", 2, on_zero_total=0.0),
    ]
    columns = NSF_VOLUME_COLUMNS
    if level in ("pay", "behavior"):
        measures.append(PAID)
        derived.append(Ratio("pay_rate_pct", "paid_items", "items", 100.0, 1, 0.0))
        columns = NSF_PAY_COLUMNS
    if level == "behavior":
        measures += [
            mean_of("avg_deposit_count", "deposit_count", 2),
            mean_of("avg_deposit_amount", "deposit_amount", 2),
            mean_of("avg_swipes", "swipes", 2),
            mean_of("avg_od_limit", "od_limit", 2),
        ]
        columns = NSF_BEHAVIOR_COLUMNS
    return stratify(rows, by, [("nsf_bin", nsf_bin("total_items"))], measures, derived,
                    columns=_cols(by, *columns))


def nsf_volume_personal(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts and items per NSF band."""
    return nsf_summary(accounts, "personal", config, by, "volume")


def nsf_volume_business(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open business accounts and items per NSF band."""
    return nsf_summary(accounts, "business", config, by, "volume")


def nsf_pay_personal(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts per NSF band with item shares and the pay rate."""
    return nsf_summary(accounts, "personal", config, by, "pay")


def nsf_pay_business(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open business accounts per NSF band with item shares and the pay rate."""
    return nsf_summary(accounts, "business", config, by, "pay")


def nsf_behavior_personal(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts per NSF band with pay rate and activity means."""
    return nsf_summary(accounts, "personal", config, by, "behavior")


def nsf_behavior_business(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open business accounts per NSF band with pay rate and activity means."""
    return nsf_summary(accounts, "business", config, by, "behavior")


def nsf_pay_by_cohort(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Personal and business NSF pay reports in one pass, keyed by cohort."""
    rows = accounts.withColumn("cohort", cohort_label(config)).where(F.col("cohort").isNotNull())
    return nsf_summary(rows, None, config, (*by, "cohort"), "pay")


def benchmark_nsf_pay_personal(accounts, config=DEFAULT_CONFIG) -> DataFrame:
    """The NSF pay report over all clients' open personal accounts pooled together."""
    return nsf_summary(accounts, "personal", config, (), "pay")


def _od_status(accounts, kind, config, by) -> DataFrame:
    rows = _prep(accounts, kind, config, True)
    return stratify(
        rows,
        by,
        [("od_status", F.col("od_status"))],
        [ACCOUNTS, ITEMS, PAID],
        [
            Share("pct_accounts", "accounts", 2),
            Share("pct_items", "items", 2, on_zero_total=0.0),
            Ratio("pay_ratio", "paid_items", "items", digits=4, on_zero=0.0),
        ],
        columns=_cols(by, "od_status", IS_TOTAL, "accounts", "pct_accounts", "items",
                      "pct_items", "paid_items", "pay_ratio"),
    )


def od_status_personal(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts by overdraft programme status."""
    return _od_status(accounts, "personal", config, by)


def od_status_business(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open business accounts by overdraft programme status."""
    return _od_status(accounts, "business", config, by)


def reg_e_distribution(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts by opt-in value exactly as landed."""
    rows = _prep(accounts, "personal", config, True)
    return stratify(
        rows, by, [("reg_e_flag", F.col("reg_e_flag"))], [ACCOUNTS],
        [Share("pct_accounts", "accounts", 2)],
        columns=_cols(by, "reg_e_flag", IS_TOTAL, "accounts", "pct_accounts"),
    )


def eligibility(config: ReportConfig = DEFAULT_CONFIG):
    """'Eligible' when od_status is an eligible code, otherwise (null too) 'Ineligible'."""
    return F.when(F.col("od_status").isin(list(config.eligible_od_codes)), F.lit("Eligible")) \
        .otherwise(F.lit("Ineligible"))


def _reg_e_eligibility(accounts, kind, config, by, digits) -> DataFrame:
    rows = _prep(accounts, kind, config, False)
    return stratify(
        rows,
        by,
        [("eligibility", eligibility(config)), ("reg_e_flag", F.col("reg_e_flag"))],
        [ACCOUNTS],
        [Share("pct_accounts", "accounts", digits)],
        columns=_cols(by, "eligibility", "reg_e_flag", IS_TOTAL, "accounts", "pct_accounts"),
    )


def reg_e_eligibility_personal(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts by eligibility and opt-in value, shares to 2 places."""
    return _reg_e_eligibility(accounts, "personal", config, by, 2)


def reg_e_eligibility_business(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open business accounts by eligibility and opt-in value, shares unrounded."""
    return _reg_e_eligibility(accounts, "business", config, by, None)


def _od_limit(rows, by, pct_digits, pct_zero, ratio_digits, ratio_zero) -> DataFrame:
    out = stratify(
        rows,
        by,
        [("od_limit", F.col("od_limit"))],
        [
            ACCOUNTS, ITEMS, PAID,
            mean_of("avg_deposit_count", "deposit_count"),
            mean_of("avg_deposit_amount", "deposit_amount"),
            mean_of("avg_swipes", "swipes"),
        ],
        [
            Share("pct_accounts", "accounts", pct_digits),
            Share("pct_items", "items", pct_digits, on_zero_total=pct_zero),
            Ratio("pay_ratio", "paid_items", "items", digits=ratio_digits, on_zero=ratio_zero),
        ],
        total_labels={"od_limit": None},
    )
    label = F.when(F.col(IS_TOTAL), F.lit(TOTAL_LABEL)).otherwise(
        F.col("od_limit").try_cast("long").cast("string"))
    return out.withColumn("od_limit_label", label).select(
        *_cols(by, "od_limit", IS_TOTAL, "od_limit_label", "accounts", "pct_accounts", "items",
               "pct_items", "paid_items", "pay_ratio", "avg_deposit_count",
               "avg_deposit_amount", "avg_swipes"))


def od_limit_personal(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts by each distinct overdraft limit (null limits read as 0)."""
    rows = _prep(accounts, "personal", config, True, "od_limit")
    return _od_limit(rows, by, 2, 0.0, 4, 0.0)


def od_limit_business(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open business accounts with a known limit, by limit; nulls kept, all unrounded."""
    rows = _prep(accounts, "business", config, False).where(F.col("od_limit").isNotNull())
    return _od_limit(rows, by, None, None, None, None)


def reg_e_behavior(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts by opt-in value with volume, pay ratio and activity means."""
    rows = _prep(accounts, "personal", config, False)
    return stratify(
        rows,
        by,
        [("reg_e_flag", F.col("reg_e_flag"))],
        [
            ACCOUNTS, ITEMS, PAID,
            mean_of("avg_deposit_count", "deposit_count"),
            mean_of("avg_deposit_amount", "deposit_amount"),
            mean_of("avg_od_limit", "od_limit"),
            mean_of("avg_swipes", "swipes"),
        ],
        [
            Share("pct_accounts", "accounts", None),
            Share("pct_items", "items", None),
            Ratio("pay_ratio", "paid_items", "items", on_zero=None),
        ],
        columns=_cols(by, "reg_e_flag", IS_TOTAL, "accounts", "pct_accounts", "items",
                      "pct_items", "paid_items", "pay_ratio", "avg_deposit_count",
                      "avg_deposit_amount", "avg_od_limit", "avg_swipes"),
    )


def _dated_flags(accounts, config) -> DataFrame:
    rows = cohort(accounts, "personal", config)
    return rows.where(F.col("open_date").isNotNull() & F.col("reg_e_flag").isNotNull()) \
        .withColumn("year_bin", year_bin("open_date", config.first_year, config.last_year))


def reg_e_by_year(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Opt-in rate of open personal accounts by the year they were opened."""
    rows = _dated_flags(accounts, config)
    opted = F.col("reg_e_flag") == config.opt_in_flag if config.opt_in_flag else normalize_opt_in("reg_e_flag")
    return stratify(
        rows,
        by,
        [("year_bin", F.col("year_bin"))],
        [ACCOUNTS, count_where("opt_in_accounts", opted, "acct_no")],
        [Ratio("opt_in_pct", "opt_in_accounts", "accounts", 100.0, 1, 0.0)],
        columns=_cols(by, "year_bin", IS_TOTAL, "accounts", "opt_in_accounts", "opt_in_pct"),
    )


def reg_e_year_flag_counts(accounts, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Year band x opt-in value cross-tab in long form, zero-filled, with flag totals.

    One aggregate counts each (year band, flag) cell. Every flag then gets one cell for
    each year band that its group knows, so nothing larger than the list of year bands
    is ever gathered and no join is needed.
    """
    by = list(by)
    rows = _dated_flags(accounts, config)
    cells = rows.groupBy(*by, "year_bin", "reg_e_flag").agg(F.count("acct_no").alias("accounts"))
    years = F.collect_set("year_bin").over(Window.partitionBy(*by))
    flags = cells.withColumn("_years", years).groupBy(*by, "reg_e_flag").agg(
        F.first("_years").alias("_years"), F.sum("accounts").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct("year_bin", "accounts"))).alias("_counts"))

    def cell(year, is_total, accounts):
        return F.struct(year.alias("year_bin"), F.lit(is_total).alias(IS_TOTAL), accounts.alias("accounts"))

    grid = F.transform("_years", lambda y: cell(y, False, F.coalesce(F.try_element_at("_counts", y), F.lit(0))))
    total = F.array(cell(F.lit(TOTAL_LABEL), True, F.col("_total")))
    out = flags.select(*by, "reg_e_flag", F.explode(F.concat(grid, total)).alias("_r"))
    return out.select(*by, "_r.year_bin", "reg_e_flag", F.col(f"_r.{IS_TOTAL}").alias(IS_TOTAL), "_r.accounts")


def opt_in_distribution(features, config=DEFAULT_CONFIG, by=BY_CLIENT) -> DataFrame:
    """Open personal accounts by normalised opt-in: 'true', 'false' or 'unknown'."""
    rows = _prep(features, "personal", config, False)
    label = F.coalesce(F.col("opted_in").cast("string"), F.lit("unknown"))
    return stratify(
        rows, by, [("opt_in", label)], [ACCOUNTS],
        [Share("pct_accounts", "accounts", 2)],
        columns=_cols(by, "opt_in", IS_TOTAL, "accounts", "pct_accounts"),
    )
