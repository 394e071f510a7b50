"""acctstrata: overdraft and NSF portfolio analytics for bank deposit-account extracts on Spark.

The library ingests raw landed extract lines into one typed canonical account table,
profiles their quality and computes stratified reports (shares, pay ratios and grand
totals), account-level risk features, portfolio KPIs and derived findings.  Every
operator is a plain function from DataFrame to DataFrame built from native Spark
expressions, so results stay lazy and can be queried further or written out.
"""

from acctstrata.config import ReportConfig, DEFAULT_CONFIG

__all__ = ["ReportConfig", "DEFAULT_CONFIG"]
