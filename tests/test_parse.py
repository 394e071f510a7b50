import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from acctstrata.functions.bins import deposit_bin, frequency_band, nsf_bin, year_bin
from acctstrata.functions.expr import round_even, safe_ratio
from acctstrata.functions.parse import (
    client_id,
    normalize_opt_in,
    parse_count,
    parse_date,
    parse_decimal,
    parse_first_count,
)
from acctstrata.schema import ACCOUNT_COLUMNS
from acctstrata.sources.ingest import parse_fields


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_counts_truncate_and_reject_dirty_text(spark):
    values = ["12", " 12", "3.7", "-3.7", "1e2", "12.0", "1,204", "$5", "(45.10)", "NaN", "#N/A", "-", "", None, "0x10", "1d", "Infinity"]
    got = one_col(spark, values, parse_count)
    assert got == [12, 12, 3, -3, 100, 12, None, None, None, None, None, None, None, None, None, None, None]


def test_amounts_keep_fraction(spark):
    got = one_col(spark, ["1234.56", "-0.5", ".5", "5.", "+7", "$1,234.56", "1e400", "nan", "\t3.25\t"], parse_decimal)
    assert got == [1234.56, -0.5, 0.5, 5.0, 7.0, None, None, None, 3.25]


def test_deposit_count_reads_text_before_first_tab(spark):
    got = one_col(spark, ["3\t120.5", "12\t18.40\t29", "3.7", "x", "", "\t5", "NaN\t4"], parse_first_count)
    assert got == [3, 12, 3, None, None, None, None]


def test_dates(spark):
    values = ["2023-12-15", "2023-11-09 00:00:00", "4/4/2025", "06/06/2024 00:00:00", "2/30/2016",
              "13/13/2013", "00/00/0000", "20140317", "1900-00-00", "2016-02-30", "N/A", "0", None,
              " 2023-12-15", "2023-1-5", "1/1/0000"]
    got = one_col(spark, values, parse_date)
    assert got == [dt.date(2023, 12, 15), dt.date(2023, 11, 9), dt.date(2025, 4, 4), dt.date(2024, 6, 6),
                   None, None, None, None, None, None, None, None, None, None, None, None]


def test_opt_in_normalisation(spark):
    values = [" Opt-In ", "default opt out", "true", None, "Y", "yes", "Opt In\t", "OPT IN", "No", "U"]
    got = one_col(spark, values, normalize_opt_in)
    assert got == [True, False, None, None, True, True, True, True, False, None]


def test_client_id_from_file_name(spark):
    values = ["landing/2026/02/4821_x_20260203.csv", "landing/2025/07/Copy of 1433_x.csv",
              "landing/2025/10/48213_x.csv", "landing/2025/10/od data final (7100).csv", "123_x.csv"]
    assert one_col(spark, values, client_id) == ["4821", "0000", "4821", "0000", "0000"]


def test_bins_are_right_closed(spark):
    assert one_col(spark, [-1, 0, 6, 7, 48, 49, None], nsf_bin, "long") == [None, "0", "1–6", "7–12", "37–48", "49+", None]
    assert one_col(spark, [10, 11, 2, 3], deposit_bin, "long") == ["6–10", "10+", "2", "3–5"]
    assert one_col(spark, [None, -2, 0, 3, 4, 12, 13], frequency_band, "long") == ["0", "0", "0", "1–3", "4–6", "7–12", "13+"]


def test_year_bins(spark):
    dates = [dt.date(2009, 1, 1), dt.date(2010, 1, 1), dt.date(2025, 1, 1), dt.date(2026, 1, 1), None]
    assert one_col(spark, dates, year_bin, "date") == ["<2010", "2010", "2025", "2025+", "Unknown"]


@pytest.mark.parametrize("num,den,digits,expected", [(1, 8, 2, 0.12), (3, 8, 2, 0.38), (0, 0, 2, 0.0), (2, 3, 4, 0.6667)])
def test_ratio_rounds_half_to_even(spark, num, den, digits, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(safe_ratio("n", "d", 1.0, 0.0, digits)).first()[0] == expected


def test_round_even_matches_numpy_rule(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_even("x", 2)).collect()] == [0.12, 0.38, 2.5]


def test_large_counts_stay_exact_and_dates_end_where_the_text_does(spark):
    rows = [("9007199254740993", "2023-11-09 00:00:00\n"), ("1e2", "2023-11-09 00:00:00"), ("12.7", "11/9/2023")]
    df = spark.createDataFrame(rows, "n string, d string")
    got = [tuple(r) for r in df.select(parse_count("n"), parse_date("d")).collect()]
    assert got == [(9007199254740993, None), (100, dt.date(2023, 11, 9)), (12, dt.date(2023, 11, 9))]


def test_parsing_all_fields_makes_no_method_too_long_to_compile(spark, capsys):
    lines = spark.range(1).select(*[F.col("id").cast("string").alias(c) for c in ACCOUNT_COLUMNS])
    parse_fields(lines).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods


def test_parsing_calls_no_function_value_by_value(spark, capsys):
    """Spark interprets lambdas and builds a formatter's date field by field, both slow on many lines."""
    lines = spark.range(1).select(*[F.col("id").cast("string").alias(c) for c in ACCOUNT_COLUMNS])
    parse_fields(lines, dates=("yyyy-MM-dd",)).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert "lambda" not in plan and "gettimestamp" not in plan.lower()


def test_slashed_dates_need_no_formatter(spark, capsys):
    values = ["5/1/2021", "02/29/2020 10:11:12", "2/29/2019", "13/1/2020", "0/5/2020", "1/1/0001", "5/1/21"]
    days = spark.createDataFrame([(v,) for v in values], "d string").select(parse_date("d"))
    assert [r[0] for r in days.collect()] == [dt.date(2021, 5, 1), dt.date(2020, 2, 29), None, None, None, dt.date(1, 1, 1), None]
    days.explain("extended")
    assert "gettimestamp" not in capsys.readouterr().out.lower()


def test_counts_beyond_a_long_are_null(spark):
    assert one_col(spark, ["9.3e18", "-1e400", "9.2e18", "-1e19"], parse_count) == [None, None, 9200000000000000000, None]


def test_white_space_around_numbers_is_no_part_of_them(spark):
    values = ["\t7 ", " 7.5\n", "7 5", "\u00a07", " ", "1e400", "-.5 "]
    assert one_col(spark, values, parse_count) == [7, 7, None, None, None, None, 0]
    assert one_col(spark, values, parse_decimal) == [7.0, 7.5, None, None, None, None, -0.5]
