"""The figures of many reports in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from acctstrata.config import TOTAL_LABEL
from acctstrata.operators.stratify import IS_TOTAL

#: The column that names a report's strata, the first that it has.
LABELS = ("account_status", "business_flag", "deposit_bin", "nsf_bin", "od_status", "eligibility", "od_limit_label", "year_bin", "reg_e_flag")


def report_values(reports: dict[str, DataFrame]) -> DataFrame:
    """A row for each report, client, report row and measure.

    ``label`` is the stratum as it was delivered, null for accounts without a type, and
    'Grand Total' on total rows. ``sublabel`` is the second stratum of reports by two, and
    ``od_limit`` the exact limit of reports by limit; both are blank or null elsewhere.
    """
    parts = []
    for name, report in reports.items():
        key = next(c for c in LABELS if c in report.columns)
        label = F.col(key)
        if name == "account_type_deposit_profile":
            label = F.when(label != "Unknown", label)
        sublabel = F.when(~F.col(IS_TOTAL), F.col("reg_e_flag")) if key == "eligibility" else F.lit("")
        limit = F.when(~F.col(IS_TOTAL), F.col("od_limit")) if "od_limit" in report.columns else F.lit(None)
        measures = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name != "od_limit"]
        rows = report.select(
            F.lit(name).alias("report"), "client_id", IS_TOTAL, F.when(F.col(IS_TOTAL), TOTAL_LABEL).otherwise(label).alias("label"),
            F.coalesce(sublabel, F.lit("")).alias("sublabel"), limit.cast("double").alias("od_limit"), *[F.col(m).cast("double").alias(m) for m in measures])
        parts.append(rows.unpivot(rows.columns[:6], measures, "measure", "value"))
    return reduce(DataFrame.unionByName, parts)
