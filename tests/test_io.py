import os

import pytest
from pyspark.sql import functions as F
from acctstrata.schema import DoubledHeaderError, canonical_names
from acctstrata.sources.ingest import canonical_accounts
from acctstrata.sources.landed import read_extract_csv

# A made-up dirty extract: BOM, quoted header, stray spaces, dirty numbers, tabs.
DIRTY_CSV = (
    "\ufeff\"AcctNo\",Account Status,BusinessFlag,TOTALITEMS,Paid Items,# of Deposits,ODLimit,Open Date,RegEValue\n"
    "0001,O,P,12,6,\"3\t120.5\",500,2/3/2020,Y\n"
    "0002, O,P,\"1,204\",x,2,250.50,2020-02-30,N\n"
    "N/A,O,B,NaN,,11,,,\n"
)


def test_dirty_csv_ingests_to_canonical_table(spark, scratch):
    path = os.path.join(scratch, "4821_od_20260203.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(DIRTY_CSV)
    text = read_extract_csv(spark, path).withColumn("line_no", F.monotonically_increasing_id())
    acc = canonical_accounts([text], ("acct_no", "account_status", "business_flag", "total_items", "paid_items",
                                      "deposit_count", "od_limit", "open_date", "reg_e_flag"))
    rows = sorted(acc.collect(), key=lambda r: r["acct_no"] or "")
    assert [r["client_id"] for r in rows] == ["4821"] * 3
    assert [r["acct_no"] for r in rows] == [None, "0001", "0002"]
    assert [r["account_status"] for r in rows] == ["O", "O", " O"]
    assert [r["total_items"] for r in rows] == [None, 12, None]
    assert [r["deposit_count"] for r in rows] == [11, 3, 2]
    assert [r["od_limit"] for r in rows] == [None, 500.0, 250.5]
    assert str(rows[1]["open_date"]) == "2020-02-03" and rows[2]["open_date"] is None


def test_doubled_headers_are_rejected():
    try:
        canonical_names(["AcctNo", "Account Number", "AccountNo"])
    except DoubledHeaderError as e:
        assert "acct_no" in str(e)
    else:
        raise AssertionError("expected a doubled-header error")


def test_csv_files_with_different_header_orders_line_up(spark, scratch):
    # Two made-up extracts of one client with the same fields in different orders and spellings.
    a = os.path.join(scratch, "4821_a_20260203.csv")
    b = os.path.join(scratch, "4821_b_20260203.csv")
    with open(a, "w", encoding="utf-8") as f:
        f.write("AcctNo,AccountStatus,TOTALITEMS\n0001,O,5\n")
    with open(b, "w", encoding="utf-8") as f:
        f.write("Total Items,Acct Stat,Account Number,Segment\n7,C,0002,Consumer\n")
    text = read_extract_csv(spark, [a, b])
    rows = sorted((r["acct_no"], r["account_status"], r["total_items"], r["segment"]) for r in text.collect())
    assert rows == [("0001", "O", "5", None), ("0002", "C", "7", "Consumer")]


def test_csv_folder_with_mixed_column_orders(spark, scratch):
    for name, text in (("a.csv", "AcctNo,Paid Items\na1,7\n"), ("b.csv", "\ufeffPAIDITEMS,Acct_No\n8,a2\n")):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = read_extract_csv(spark, scratch).select("acct_no", "paid_items").collect()
    assert sorted(map(tuple, rows)) == [("a1", "7"), ("a2", "8")]


def test_repeated_csv_header_is_named(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", encoding="utf-8") as f:
        f.write("AcctNo,Items,AcctNo\n1,2,3\n")
    with pytest.raises(DoubledHeaderError, match="AcctNo"):
        read_extract_csv(spark, scratch)
