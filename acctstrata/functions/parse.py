"""Lenient parsing of landed extract text into typed values.

All functions return Spark Columns built from native expressions, so they run inside
whole-stage codegen and never in a Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctstrata.config import DATE_FORMATS, MISSING_TOKENS, OPT_IN_FALSE, OPT_IN_TRUE

# An optionally signed decimal with an optional exponent; no separators or symbols.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional time behind a date, and the digits that each part of a date format stands for.
TIME_SUFFIX = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
DATE_PARTS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}
# A file name whose first four characters are ASCII digits names its client.
CLIENT_ID_PATTERN = r"^([0-9]{4})"
UNKNOWN_CLIENT = "0000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c) -> Column:
    """True when the text is null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(MISSING_TOKENS))


def missing_to_null(c) -> Column:
    """Null for a missing-value token, the text unchanged otherwise."""
    c = _col(c)
    return F.when(~F.array_contains(F.array(*map(F.lit, MISSING_TOKENS)), c), c)


WHITE_SPACE = " \t\n\r\x0b\x0c"
# A character that no decimal holds, not even with white space around it.
NOT_DECIMAL = r"[^0-9.eE+\- \t\n\r\x0b\x0c]"


def trim_ws(c) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def first_token(c, sep: str = "\t") -> Column:
    """The text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def decimal_value(text) -> Column:
    """Double of decimal text; null unless it is a decimal (``DECIMAL_PATTERN``), white space around it aside.

    Text made only of digits, '.', signs and 'e' that the double parser accepts is exactly
    a decimal of that pattern. The search for other characters rules out what the parser
    would also take (NaN, Infinity, hex, 'd' or 'f' suffixes). No missing-value token is a
    decimal.
    """
    t = _col(text)
    return F.when(~t.rlike(NOT_DECIMAL), t.try_cast("double"))


def finite(value) -> Column:
    """The value when finite, else null (a decimal with a huge exponent overflows)."""
    v = _col(value)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_decimal(c) -> Column:
    """Decimal text to double; anything else, or a non-finite value, is null."""
    return finite(decimal_value(c))


def parse_count(c) -> Column:
    """Decimal text truncated toward zero to a long; null when invalid or out of range.

    Plain integers are read as such, which is fast and exact beyond what a double holds.
    The cast of a double gives null for infinity too. Checking for it here would double the
    generated code, which the JVM then compiles poorly when many fields are read at once.
    """
    return F.coalesce(_col(c).try_cast("long"), decimal_value(c).try_cast("long"))


def parse_first_count(c, sep: str = "\t") -> Column:
    """A count read from the text before the first tab."""
    return parse_count(first_token(c, sep))


def date_pattern(fmt: str) -> str:
    """The regular expression of texts in a date format, such as ``yyyy-MM-dd`` or ``M/d/yyyy``."""
    return "^" + re.sub("y+|M+|d+", lambda part: DATE_PARTS[part[0]], re.escape(fmt).replace("\\-", "-")) + TIME_SUFFIX + r"\z"


def date_value(day, fmt: str) -> Column:
    """The date of a text that has the pattern of ``fmt``; null when there is no such day.

    The cast reads year-month-day several times faster than a formatter reads any format.
    """
    if fmt == "M/d/yyyy":
        month_day = F.translate(F.substring_index(day, "/", 2), "/", "-")
        return F.concat_ws("-", F.substring_index(day, "/", -1), month_day).try_cast("date")
    return day.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(day, fmt)


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """A date in the first of ``formats`` that fits, with an optional `` hh:mm:ss``; else null.

    The text must match a format exactly (it is not trimmed); the date part is then
    parsed strictly, so nonexistent dates such as ``2/30/2016``, ``00/00/0000`` or year 0
    are null.
    """
    t = _col(c)
    day = F.substring_index(t, " ", 1)
    return F.coalesce(*[F.when(t.rlike(date_pattern(f)), date_value(day, f)) for f in formats])


def normalize_opt_in(c) -> Column:
    """Debit-card overdraft opt-in as a boolean; unknown spellings give null."""
    t = F.lower(trim_ws(_col(c)))
    return F.when(t.isin(list(OPT_IN_TRUE)), F.lit(True)).when(
        t.isin(list(OPT_IN_FALSE)), F.lit(False)
    )


def relabel(c, mapping: dict, null_label: str | None = None) -> Column:
    """Replace codes by labels; other codes pass unchanged, null gives ``null_label``."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label)))
    out = c if out is None else out.otherwise(c)
    return F.coalesce(out, F.lit(null_label)) if null_label is not None else out


def file_name(path) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def client_id(path) -> Column:
    """Client id carried by a landed file's name: its first four digits, else '0000'."""
    name = file_name(path)
    return F.when(name.rlike(CLIENT_ID_PATTERN), F.substring(name, 1, 4)).otherwise(
        F.lit(UNKNOWN_CLIENT)
    )
