"""The canonical account schema and the header alias table.

Client banks deliver the same fields under many headers (``Total Items``,
``TOTALITEMS``, ``# of Deposits`` ...).  A header is compared after stripping,
lower-casing and removing spaces and underscores; the result is looked up in
``HEADER_ALIASES``.  Every canonical name also matches itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Canonical columns of one account line, in output order, with their Spark types.
CODE_COLUMNS = (
    "acct_no",
    "account_status",
    "business_flag",
    "od_status",
    "reg_e_flag",
    "product_code",
    "segment",
)
COUNT_COLUMNS = ("total_items", "paid_items", "returned_items", "deposit_count", "swipes")
AMOUNT_COLUMNS = ("deposit_amount", "od_limit", "avg_bal", "spend")
NUMERIC_COLUMNS = (
    "total_items",
    "paid_items",
    "returned_items",
    "deposit_count",
    "deposit_amount",
    "od_limit",
    "avg_bal",
    "swipes",
    "spend",
)
ACCOUNT_COLUMNS = CODE_COLUMNS + ("open_date",) + NUMERIC_COLUMNS
PARSED_COLUMNS = ("open_date",) + NUMERIC_COLUMNS

ACCOUNT_TYPES = {
    **{c: T.StringType() for c in CODE_COLUMNS},
    "open_date": T.DateType(),
    **{c: T.LongType() for c in COUNT_COLUMNS},
    **{c: T.DoubleType() for c in AMOUNT_COLUMNS},
}

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
    ]
    + [T.StructField(c, ACCOUNT_TYPES[c], True) for c in ACCOUNT_COLUMNS]
)

# Normalised header aliases of each canonical column.
HEADER_ALIASES = {
    "acct_no": ("acctno", "accountnumber", "accountno"),
    "account_status": ("accountstatus", "acctstat", "opstatus"),
    "business_flag": ("businessflag", "business?", "business"),
    "od_status": ("odstatus", "statcode", "odcode"),
    "reg_e_flag": ("regevalue", "regeflag", "rege"),
    "product_code": ("prodcode", "productcode"),
    "open_date": ("opendate", "dateopen", "dateopened"),
    "total_items": ("totalitems", "items", "totalnsf"),
    "paid_items": ("paiditems", "itemspaid", "numberofitemspaid", "#ofitemspaid", "paid"),
    "returned_items": ("returneditems",),
    "deposit_count": ("depositcount", "#ofdeposits", "numberofdeposits", "deps", "nbrdeplastmonth"),
    "deposit_amount": (
        "depositamount",
        "depsamt",
        "monthlydeposits",
        "amountdeplastmonth",
        "amountdepositedinlastmonth",
    ),
    "od_limit": ("odlimit", "overdraftlimit", "limitod"),
    "avg_bal": ("avgbal", "avgcolbal", "averagecollectedbalance", "avgcollectedbalance"),
    "swipes": ("swipes", "trancount"),
    "spend": ("spend", "transamt"),
    "segment": (),
}


def normalize_header(name: str) -> str:
    """Strip, lower-case and drop spaces and underscores, as headers are compared."""
    return re.sub(r"[ _]", "", name.strip().lower())


def alias_lookup() -> dict[str, str]:
    """Normalised header -> canonical column, each canonical name matching itself."""
    lookup: dict[str, str] = {}
    for canonical, aliases in HEADER_ALIASES.items():
        for alias in (normalize_header(canonical),) + tuple(aliases):
            lookup[alias] = canonical
    return lookup


class DoubledHeaderError(ValueError):
    """Two headers of one input resolve to the same canonical column."""


class MissingColumnsError(ValueError):
    """An input lacks columns that a job requires."""


def canonical_names(columns) -> list[str]:
    """Canonical name of each column; unknown headers pass through unchanged.

    Raises DoubledHeaderError, naming both headers, when two map to one column.
    """
    lookup = alias_lookup()
    out: list[str] = []
    seen: dict[str, str] = {}
    for c in columns:
        target = lookup.get(normalize_header(c), c)
        if target in seen:
            raise DoubledHeaderError(
                f"headers {seen[target]!r} and {c!r} both map to {target!r}"
            )
        seen[target] = c
        out.append(target)
    return out


def to_canonical(df: DataFrame) -> DataFrame:
    """Rename every known header of ``df`` to its canonical column name."""
    return df.toDF(*canonical_names(df.columns))


def require_columns(df: DataFrame, names) -> DataFrame:
    """Fail before any job starts, naming every required column ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df
