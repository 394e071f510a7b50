"""Spark's numeric parsing agrees with a plain Python statement of the rule."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acctstrata.functions.parse import parse_count, parse_decimal, parse_first_count

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"}
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_decimal(text):
    if text is None or text in MISSING:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def expected_count(text):
    v = expected_decimal(text)
    if v is None or abs(v) >= 2**63:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    return int(t) if re.fullmatch("[+-]?[0-9]+", t) else int(v)


def expected_first_count(text):
    if text is None or text in MISSING:
        return None
    return expected_count(text.split("\t", 1)[0])


texts = st.one_of(
    st.none(),
    st.sampled_from(sorted(MISSING)),
    st.text(alphabet="0123456789.+-eE ,$()\tx", max_size=12),
    st.from_regex(DECIMAL, fullmatch=True).map(lambda s: s[:20]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=300, max_size=300))
def test_numeric_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_decimal("v").alias("d"), parse_count("v").alias("c"),
                     parse_first_count("v").alias("f")).collect()
    for v, r in zip(values, rows):
        d = expected_decimal(v)
        assert (r["d"] is None and d is None) or r["d"] == d, v
        assert r["c"] == expected_count(v), v
        assert r["f"] == expected_first_count(v), v
