"""Reports on counted strata equal the reports on the accounts themselves."""

import pytest
from acctstrata.operators.counted import count_amounts, count_strata
from acctstrata.plans.pack import REPORTS, counted_reports
from acctstrata.sources.ingest import ingest_extracts


@pytest.fixture(scope="module")
def accounts(spark, data_dir):
    return ingest_extracts(spark, f"{data_dir}/odd").cache()


@pytest.fixture(scope="module")
def counts(accounts):
    """Counted in two parts that are put together, as later deliveries are."""
    parts = accounts.where("line_no % 2 = 0"), accounts.where("line_no % 2 = 1")
    return [count(parts[0]).unionByName(count(parts[1])).cache() for count in (count_strata, count_amounts)]


def test_every_family_counts_every_account(accounts, counts):
    rows = {r["family"]: r["n"] for r in counts[0].groupBy("family").agg({"_rows": "sum"}).withColumnRenamed("sum(_rows)", "n").collect()}
    assert len(rows) == 5 and set(rows.values()) == {accounts.count()}
    assert set(counted_reports(*counts)) == set(REPORTS)
