"""Guarded arithmetic, NumPy-style rounding and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c, digits: int | None) -> Column:
    """Round half to even at ``digits`` places as NumPy does: rint(x * 10^d) / 10^d.

    ``None`` leaves the value unrounded.
    """
    c = _col(c)
    if digits is None:
        return c
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num, den, scale: float = 1.0, on_zero=None, digits: int | None = None) -> Column:
    """``num / den * scale`` when ``den`` is not 0; ``on_zero`` (null by default) otherwise.

    The division happens before the scaling and the rounding, so a percentage is
    ``round(a / b * 100)``.
    """
    num, den = _col(num), _col(den)
    value = num.cast("double") / den.cast("double")
    if scale != 1.0:
        value = value * F.lit(float(scale))
    value = round_even(value, digits)
    fallback = F.lit(on_zero).cast("double") if on_zero is not None else F.lit(None).cast("double")
    return F.when(den != 0, value).otherwise(fallback)


def count_text(c) -> Column:
    """An integer with ',' between thousands, such as '12,345'; null gives ''."""
    return F.coalesce(F.format_number(_col(c).cast("double"), 0), F.lit(""))


def percent_text(c, digits: int = 1) -> Column:
    """A percentage with ``digits`` decimals and '%', such as '12.3%'; null gives ''."""
    return F.coalesce(F.concat(F.format_number(_col(c), digits), F.lit("%")), F.lit(""))


def decimal_text(c, digits: int = 2) -> Column:
    """A number with ``digits`` decimals, such as '0.51'; null gives ''."""
    return F.coalesce(F.format_number(_col(c), digits), F.lit(""))


def money_text(c) -> Column:
    """Money: '$' with no decimals from 100 up, two decimals below; null gives ''."""
    c = _col(c)
    body = F.when(F.abs(c) >= 100, F.format_number(c, 0)).otherwise(F.format_number(c, 2))
    return F.coalesce(F.concat(F.lit("$"), body), F.lit(""))
