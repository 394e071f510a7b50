"""Which reports are written for clients whose extracts lack columns or accounts. All rows are made up for the test."""

import datetime as dt

import pytest

from acctstrata.plans.pack import REPORTS, write_fitting_reports
from acctstrata.plans.readiness import NEEDS
from acctstrata.schema import ACCOUNT_SCHEMA

FULL = ("acct_no,account_status,business_flag,od_status,reg_e_flag,product_code,segment,open_date,total_items,paid_items,"
        "returned_items,deposit_count,deposit_amount,od_limit,avg_bal,swipes,spend")


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    def account(client, line, **values):
        row = {"client_id": client, "source_file": f"{client}.csv", "line_no": line, "acct_no": str(line), "account_status": "O",
               "business_flag": "P", "total_items": 3, "paid_items": 1, "reg_e_flag": "Y", "swipes": 5, "deposit_count": 2}
        return tuple((row | values).get(f) for f in ACCOUNT_SCHEMA.fieldNames())

    accounts = spark.createDataFrame(
        [account("1000", 2), account("1000", 3, business_flag="B"), account("2000", 2), account("3000", 2, account_status="Open"),
         account("3000", 3, account_status="Open"), account("3000", 4, account_status=None)], ACCOUNT_SCHEMA)
    day = dt.datetime(2026, 1, 1)
    log = [(1, "1000.csv", day, FULL), (2, "2000.csv", day, FULL), (3, "2000.csv", day + dt.timedelta(1), FULL.replace(",swipes", "").replace("paid_items,", ""))]
    deliveries = spark.createDataFrame(log, "delivery_id long, source_file string, received_at timestamp, header_line string")
    return write_fitting_reports(accounts, deliveries, str(tmp_path_factory.mktemp("reports")))


def test_states_and_their_columns(written):
    assert set(NEEDS) == set(REPORTS)
    found = {(r.client_id, r.report): tuple(r)[2:] for r in written["readiness"].collect()}
    assert len(found) == 60
    assert found["1000", "nsf_behavior_personal"] == ("ready", [], [], 1)
    assert found["1000", "od_limit_business"] == ("empty", [], [], 0)
    assert found["2000", "nsf_behavior_personal"] == ("blocked", ["paid_items"], ["swipes"], 1)
    assert found["2000", "nsf_volume_personal"] == ("ready", [], [], 1)
    assert found["2000", "reg_e_by_year"] == ("empty", [], [], 0)
    assert found["3000", "account_status_summary"] == ("ready", [], [], 3)


def test_only_fitting_reports_are_written(written):
    assert {r.client_id for r in written["nsf_behavior_personal"].collect()} == {"1000"}
    assert {r.client_id for r in written["nsf_volume_personal"].collect()} == {"1000", "2000"}
    reasons = {(r.client_id, r.report): r.reason for r in written["stopped"].collect()}
    assert reasons["2000", "nsf_pay_personal"] == "missing columns: paid_items"
    assert reasons["3000", "nsf_pay_personal"] == "no accounts; status values: Open 2, (none) 1"


def test_a_partial_report_leaves_measures_out(spark, written):
    from acctstrata.plans.readiness import fitting_reports

    states = written["readiness"].where("client_id = '1000'").selectExpr("client_id", "report", "'partial' as state", "array('swipes') as omitted")
    rows = fitting_reports({"nsf_behavior_personal": written["nsf_behavior_personal"]}, states)["nsf_behavior_personal"].collect()
    assert rows and all(r.avg_swipes is None and r.avg_deposit_count == 2.0 for r in rows)
