"""Per-account overdraft features, risk flags, bands and the normalised opt-in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctstrata.config import DEFAULT_CONFIG, ReportConfig
from acctstrata.functions.bins import frequency_band
from acctstrata.functions.parse import normalize_opt_in

FEATURE_COLUMNS = (
    "net_od_items",
    "od_usage_rate",
    "return_ratio",
    "low_balance_od",
    "frequent_user",
    "high_return_ratio",
    "od_frequency_band",
    "opted_in",
    "eligibility",
)
FEATURE_INPUTS = ("paid_items", "returned_items", "swipes", "avg_bal", "reg_e_flag", "od_status")


def with_features(accounts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """``accounts`` plus the feature columns; nulls in the inputs are kept.

    * net_od_items: paid plus returned items; the one present if the other is null.
    * od_usage_rate: net items per card swipe, when there are swipes.
    * return_ratio: returned share of net items, when there are net items.
    * low_balance_od: balance below the limit while overdrawing (nulls read as 0).
    * frequent_user: more net items than the frequent-user limit.
    * high_return_ratio: return ratio above its limit (null gives false).
    * od_frequency_band: band of net items, null read as 0.
    * opted_in: the debit-card opt-in flag normalised to a boolean.
    * eligibility: 'Eligible' for an eligible overdraft programme, else 'Ineligible'.
    """
    cols = set(accounts.columns)
    paid, returned = F.col("paid_items"), F.col("returned_items")
    df = accounts.withColumn("net_od_items", F.coalesce(paid + returned, paid, returned))
    net = F.col("net_od_items")
    ratio = F.when(net > 0, returned.cast("double") / net.cast("double"))
    features = {
        "return_ratio": ratio,
        "frequent_user": F.coalesce(net, F.lit(0)) > config.frequent_user_limit,
        "high_return_ratio": F.coalesce(ratio > config.high_return_ratio_limit, F.lit(False)),
        "od_frequency_band": frequency_band(net),
    }
    # Features whose inputs a narrowed account table lacks are left out.
    if "swipes" in cols:
        features["od_usage_rate"] = F.when(F.col("swipes") > 0, net.cast("double") / F.col("swipes"))
    if "avg_bal" in cols:
        features["low_balance_od"] = (
            F.coalesce(F.col("avg_bal"), F.lit(0.0)) < config.low_balance_limit
        ) & (F.coalesce(net, F.lit(0)) > 0)
    if "reg_e_flag" in cols:
        features["opted_in"] = normalize_opt_in("reg_e_flag")
    if "od_status" in cols:
        features["eligibility"] = F.when(
            F.col("od_status").isin(list(config.eligible_od_codes)), F.lit("Eligible")
        ).otherwise(F.lit("Ineligible"))
    return df.withColumns(features)


def account_features(accounts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One feature row per account row, keyed by (source_file, line_no)."""
    return with_features(accounts, config).select(
        "source_file", "line_no", "client_id", *FEATURE_COLUMNS
    )
