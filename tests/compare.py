"""Row-set comparison of a Spark result against expected rows, tolerant of float noise."""

from __future__ import annotations

import math


def floats_close(a: float, b: float, rounded_mean: bool = False) -> bool:
    """Equal up to summation-order noise; a rounded mean may differ by one unit of its last place.

    Two engines can sum the same values in different orders, so a mean that lands on a
    rounding half-point may round either way.
    """
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b)):
        return True
    places = max(len(repr(x).partition(".")[2]) for x in (a, b))
    return rounded_mean and places <= 4 and abs(a - b) <= 10**-places * 1.000001


def _key(row) -> tuple:
    return tuple(repr(v) if not isinstance(v, float) else "" for v in row)


def rows_match(got, expected, rounded_means=()) -> tuple[bool, str]:
    """Compare two lists of tuples as multisets; ``rounded_means`` are positions of rounded means."""
    if len(got) != len(expected):
        return False, f"row counts differ: {len(got)} against {len(expected)}"
    norm = lambda rows: sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows),
                               key=lambda r: (_key(r), tuple(v if isinstance(v, float) else 0.0 for v in r)))
    g, e = norm(got), norm(expected)
    for a, b in zip(g, e):
        if len(a) != len(b):
            return False, f"widths differ: {a} against {b}"
        for at, (x, y) in enumerate(zip(a, b)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} against {b}"
                elif not floats_close(float(x), float(y), at in rounded_means):
                    return False, f"{a} against {b}"
            elif x != y:
                return False, f"{a} against {b}"
    return True, ""
