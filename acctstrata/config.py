"""Settings shared by the reports: code sets, bins, thresholds and labels."""

from __future__ import annotations

from dataclasses import dataclass, field

# Label of the grand-total row of every stratified report.
TOTAL_LABEL = "Grand Total"

# Field values that mean "missing" in a landed extract; a field equal to one of
# these is read as null before any parsing.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

# Bin presets.  Edges are right-closed: a value v falls in bin i when
# edges[i] < v <= edges[i + 1].  Range labels use an en dash (U+2013).
NSF_EDGES = (-1, 0, 6, 12, 24, 36, 48, float("inf"))
NSF_LABELS = ("0", "1–6", "7–12", "13–24", "25–36", "37–48", "49+")
DEPOSIT_EDGES = (-1, 0, 1, 2, 5, 10, float("inf"))
DEPOSIT_LABELS = ("0", "1", "2", "3–5", "6–10", "10+")
FREQUENCY_EDGES = (float("-inf"), 0, 3, 6, 12, float("inf"))
FREQUENCY_LABELS = ("0", "1–3", "4–6", "7–12", "13+")

# Date formats of the standard extracts.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# Opt-in spellings, compared after trimming and lower-casing.
OPT_IN_TRUE = ("y", "yes", "opt-in", "opt in")
OPT_IN_FALSE = ("n", "no", "opt-out", "opt out", "default opt out")


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the report pack.

    The defaults are the single-letter codes of the standard extract layout.  Clients
    that write codes as words can pass their own sets, for example
    ``ReportConfig(open_codes=("O", "Open"))``.

    ``null_policy`` is None where each report treats null numbers in its own way, ``zero``
    to read them as 0 everywhere, or ``keep`` to skip them everywhere; accounts whose band
    or limit would come from a null number then stay out of the report. Without an
    ``opt_in_flag``, every known spelling of an opt-in counts as one.
    """

    open_codes: tuple[str, ...] = ("O",)
    personal_codes: tuple[str, ...] = ("P",)
    business_codes: tuple[str, ...] = ("B",)
    eligible_od_codes: tuple[str, ...] = ("ODP Account",)
    opt_in_flag: str | None = "Y"
    null_policy: str | None = None
    date_formats: tuple[str, ...] = DATE_FORMATS
    account_type_labels: dict = field(
        default_factory=lambda: {"P": "Personal", "B": "Business"}
    )
    first_year: int = 2010
    last_year: int = 2025
    low_balance_limit: float = 100.0
    frequent_user_limit: int = 6
    high_return_ratio_limit: float = 0.5
    required_columns: tuple[str, ...] = (
        "acct_no",
        "account_status",
        "business_flag",
        "total_items",
        "paid_items",
    )


DEFAULT_CONFIG = ReportConfig()
