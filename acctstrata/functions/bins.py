"""Binning of numbers into labelled, right-closed ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctstrata.config import (
    DEPOSIT_EDGES,
    DEPOSIT_LABELS,
    FREQUENCY_EDGES,
    FREQUENCY_LABELS,
    NSF_EDGES,
    NSF_LABELS,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c, edges, labels) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding the value.

    Null, or a value at or below the first edge, gives null.  Unlike
    ``ml.feature.Bucketizer`` (left-closed) the upper edge belongs to the bin.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    c = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = c > F.lit(lo) if lo != float("-inf") else F.lit(True)
        if hi != float("inf"):
            cond = cond & (c <= F.lit(hi))
        cond = c.isNotNull() & cond
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bin_order(c, labels) -> Column:
    """1-based position of a label in ``labels``; null for other text."""
    c = _col(c)
    out = None
    for i, label in enumerate(labels, start=1):
        out = F.when(c == label, F.lit(i)) if out is None else out.when(c == label, F.lit(i))
    return out


def nsf_bin(c) -> Column:
    """NSF item band: '0', '1–6', '7–12', '13–24', '25–36', '37–48', '49+'."""
    return bucketize(c, NSF_EDGES, NSF_LABELS)


def deposit_bin(c) -> Column:
    """Monthly deposit-count band: '0', '1', '2', '3–5', '6–10', '10+'."""
    return bucketize(c, DEPOSIT_EDGES, DEPOSIT_LABELS)


def frequency_band(c) -> Column:
    """Overdraft frequency band of net items, null read as 0: '0' ... '13+'."""
    return bucketize(F.coalesce(_col(c), F.lit(0)), FREQUENCY_EDGES, FREQUENCY_LABELS)


def year_bin(date_col, first_year: int = 2010, last_year: int = 2025) -> Column:
    """'<first' before ``first_year``, the year itself up to ``last_year``, then 'last+'.

    A null date gives 'Unknown'.
    """
    y = F.year(_col(date_col))
    return (
        F.when(y.isNull(), F.lit("Unknown"))
        .when(y < first_year, F.lit(f"<{first_year}"))
        .when(y <= last_year, y.cast("string"))
        .otherwise(F.lit(f"{last_year}+"))
    )
