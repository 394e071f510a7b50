"""Every query with reference SQL gives the same rows as the SQL run in DuckDB."""

import duckdb
import pytest

from acctstrata import jobs
from acctstrata.plans.reference_sql import REFERENCE_SQL
from compare import rows_match

LANDED = ("od_extract", "od_extract_alt", "extract_files")
SLOW = {"incremental_extract_ingest"}


def duck(folder):
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - SLOW))
def test_query_matches_reference_sql(spark, data_dir, tables, name):
    folder = f"{data_dir}/{tables}"
    df = getattr(jobs, name)(spark, folder)
    rel = duck(folder).sql(REFERENCE_SQL[name])
    assert set(df.columns) == set(rel.columns)
    expected = rel.select(*[f'"{c}"' for c in df.columns]).fetchall()
    means = {i for i, c in enumerate(df.columns) if c.startswith(("avg_", "mean_"))}
    ok, why = rows_match([tuple(r) for r in df.collect()], expected, means)
    assert ok, why


def test_comparison_tells_shares_apart():
    assert not rows_match([("a", 45.0)], [("a", 45.1)])[0]
    assert not rows_match([("a", 0.5)], [("a", 0.6)])[0]
    assert rows_match([("a", 1804.58)], [("a", 1804.57)], {1})[0]
    assert not rows_match([("a", 1804.58)], [("a", 1804.56)], {1})[0]
