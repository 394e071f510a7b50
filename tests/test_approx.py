from acctstrata import jobs


def test_approx_medians_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {(r["client_id"], r["deposit_bin"]): r for r in jobs.approx_deposit_medians(spark, folder).collect()}
    exact = {(r["client_id"], r["deposit_bin"]): r for r in jobs.deposit_distribution_personal(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    from acctstrata.functions.bins import deposit_bin
    from acctstrata.plans.cohorts import cohort, fill_zero
    from pyspark.sql import functions as F

    rows = fill_zero(cohort(jobs.accounts(spark, folder, jobs.DEPOSITS), "personal")).withColumn(
        "deposit_bin", deposit_bin("deposit_count")).select("client_id", "deposit_bin", "deposit_amount").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["client_id"], "Grand Total"), []).append(r["deposit_amount"])
        if r["deposit_bin"] is not None:
            groups.setdefault((r["client_id"], r["deposit_bin"]), []).append(r["deposit_amount"])
    for key, values in groups.items():
        n = len(values)
        m = approx[key]["approx_median_deposit_amount"]
        assert m in values
        less = sum(v < m for v in values)
        leq = sum(v <= m for v in values)
        assert less - 0.01 * n <= n / 2 <= leq + 0.01 * n, key
        assert approx[key]["accounts"] == exact[key]["accounts"]


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["client_id"]: r for r in jobs.approx_distinct_accounts(spark, folder).collect()}
    acc = jobs.accounts(spark, folder, ("acct_no",))
    from pyspark.sql import functions as F

    exact = {r["client_id"]: r for r in acc.groupBy("client_id").agg(
        F.count("acct_no").alias("rows"), F.count_distinct("acct_no").alias("d")).collect()}
    for c, r in got.items():
        assert r["exact_rows"] == exact[c]["rows"]
        assert abs(r["approx_accounts"] - exact[c]["d"]) <= 0.05 * exact[c]["d"]
