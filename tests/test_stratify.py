from pyspark.sql import functions as F

from acctstrata.operators.stratify import Ratio, Share, count_of, mean_of, median_of, stratify, sum_of
from acctstrata.plans import reports as R
from acctstrata.schema import ACCOUNT_SCHEMA


def accounts(spark, rows):
    """Canonical account rows from dicts; unspecified fields are null."""
    names = ACCOUNT_SCHEMA.fieldNames()
    full = []
    for i, r in enumerate(rows):
        base = {"client_id": "0001", "source_file": "landing/0001_test.csv", "line_no": i + 2}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, ACCOUNT_SCHEMA)


def test_null_key_is_masked_from_counts_but_kept_in_means(spark):
    df = spark.createDataFrame([("c", "Y", "a", 10), ("c", None, "b", 30)], "client_id string, flag string, acct string, swipes long")
    out = stratify(df, ["client_id"], [("flag", F.col("flag"))],
                   [count_of("accounts", "acct"), mean_of("avg_swipes", "swipes")])
    rows = {r["flag"]: r for r in out.collect()}
    assert set(rows) == {"Y", "Grand Total"}
    assert rows["Grand Total"]["accounts"] == 1
    assert rows["Grand Total"]["avg_swipes"] == 20.0


def test_strata_add_up_to_total(spark):
    df = spark.createDataFrame([("c", k % 3, k) for k in range(30)] + [("d", 1, 5)], "client_id string, k long, x long")
    out = stratify(df, ["client_id"], [("k", F.col("k").cast("string"))],
                   [sum_of("x_sum", "x")], [Share("pct", "x_sum", None)]).collect()
    for client in ("c", "d"):
        strata = [r for r in out if r["client_id"] == client and not r["is_total"]]
        total = [r for r in out if r["client_id"] == client and r["is_total"]][0]
        assert sum(r["x_sum"] for r in strata) == total["x_sum"]
        assert abs(sum(r["pct"] for r in strata) - 100.0) < 1e-9


def test_empty_input_gives_no_rows_with_full_schema(spark):
    df = accounts(spark, [{"account_status": "C", "business_flag": "P", "acct_no": "1"}])
    out = R.nsf_pay_personal(df)
    assert out.count() == 0
    assert out.columns == ["client_id", "nsf_bin", "is_total", "accounts", "pct_accounts", "items",
                           "pct_items", "paid_items", "pay_rate_pct"]


def test_zero_items_give_zero_pay_rate_and_item_share(spark):
    df = accounts(spark, [{"account_status": "O", "business_flag": "P", "acct_no": "1", "total_items": 0, "paid_items": 0}])
    row = [r for r in R.nsf_pay_personal(df).collect() if not r["is_total"]][0]
    assert row["pay_rate_pct"] == 0.0 and row["pct_items"] == 0.0 and row["pct_accounts"] == 100.0


def test_repeated_account_numbers_count_each_row(spark):
    df = accounts(spark, [{"account_status": "O", "acct_no": "a"}, {"account_status": "O", "acct_no": "a"},
                          {"account_status": "O", "acct_no": None}])
    total = [r for r in R.account_status_summary(df).collect() if r["is_total"]][0]
    assert total["accounts"] == 2


def test_fractional_limits_are_separate_strata_with_one_label(spark):
    df = accounts(spark, [{"account_status": "O", "business_flag": "P", "acct_no": "1", "od_limit": 500.25},
                          {"account_status": "O", "business_flag": "P", "acct_no": "2", "od_limit": 500.75}])
    rows = [r for r in R.od_limit_personal(df).collect() if not r["is_total"]]
    assert sorted(r["od_limit"] for r in rows) == [500.25, 500.75]
    assert {r["od_limit_label"] for r in rows} == {"500"}


def test_null_policies_differ(spark):
    rows = [{"account_status": "O", "business_flag": "P", "acct_no": "1", "deposit_count": None, "deposit_amount": 10.0},
            {"account_status": "O", "business_flag": "P", "acct_no": "2", "deposit_count": 4, "deposit_amount": None}]
    df = accounts(spark, rows)
    zero = {r["deposit_bin"]: r for r in R.deposit_distribution_personal(df).collect()}
    assert zero["0"]["accounts"] == 1 and zero["Grand Total"]["avg_deposit_amount"] == 5.0
    keep = {r["business_flag"]: r for r in R.account_type_deposit_profile(df).collect()}
    assert keep["P"]["avg_deposit_count"] == 4.0 and keep["P"]["avg_deposit_amount"] == 10.0
    assert keep["P"]["median_deposit_count"] == 4.0


def test_deposit_profile_shares_floor_the_total(spark):
    df = accounts(spark, [{"account_status": "O", "business_flag": None, "acct_no": None, "total_items": 0}])
    rows = {r["business_flag"]: r for r in R.account_type_deposit_profile(df).collect()}
    assert rows["Unknown"]["pct_accounts"] == 0.0
    assert rows["Grand Total"]["pct_accounts"] == 0.0 and rows["Grand Total"]["pct_items"] == 0.0


def test_median_interpolates(spark):
    df = spark.createDataFrame([("c", "k", float(v)) for v in (1, 2, 3, 10)], "client_id string, k string, v double")
    out = stratify(df, ["client_id"], [("k", F.col("k"))], [median_of("m", "v")]).collect()
    assert {r["m"] for r in out} == {2.5}


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    from acctstrata.sources.ingest import ingest_extracts

    acc = ingest_extracts(spark, f"{data_dir}/sf0.001")
    a = sorted(map(tuple, R.nsf_behavior_personal(acc).collect()))
    b = sorted(map(tuple, R.nsf_behavior_personal(acc.repartition(13, "acct_no")).collect()))
    assert a == b


def test_pay_ratio_tie_rounds_to_even(spark):
    df = accounts(spark, [{"account_status": "O", "acct_no": "1", "total_items": 8, "paid_items": 1}])
    total = [r for r in R.account_status_summary(df).collect() if r["is_total"]][0]
    assert total["pay_ratio"] == 0.12


def test_cross_tab_zero_fills_and_totals(spark):
    import datetime as dt

    rows = [{"account_status": "O", "business_flag": "P", "acct_no": str(i), "open_date": dt.date(y, 1, 1), "reg_e_flag": f}
            for i, (y, f) in enumerate([(2005, "Y"), (2012, "N"), (2012, "Y"), (2030, "Yes")])]
    out = {(r["year_bin"], r["reg_e_flag"]): r["accounts"] for r in R.reg_e_year_flag_counts(accounts(spark, rows)).collect()}
    assert out[("<2010", "N")] == 0 and out[("2012", "Y")] == 1 and out[("2025+", "Yes")] == 1
    assert out[("Grand Total", "Y")] == 2 and len(out) == 3 * 3 + 3
    by_year = {r["year_bin"]: r for r in R.reg_e_by_year(accounts(spark, rows)).collect()}
    assert by_year["2012"]["opt_in_pct"] == 50.0 and by_year["Grand Total"]["opt_in_pct"] == 50.0
