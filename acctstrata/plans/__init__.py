"""Report, KPI and finding definitions over the canonical account table."""
