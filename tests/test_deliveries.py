import datetime as dt

from acctstrata import jobs

# Header lines below are made up for the test.
HEADERS = [
    (1, "landing/2026/02/4821_a_20260203.csv", "\ufeffAcctNo, Account Status ,\"Business Flag\",Total Items,PaidItems,Branch"),
    (2, "landing/2026/02/4821_b_20260203.csv", "AccountNumber,AcctStat,Business,Items,ItemsPaid,# of Items Paid"),
    (3, "landing/2026/02/0007_c_20260203.csv", "acct_no,SEGMENT,Reg_E_Flag"),
]


def deliveries(spark):
    return spark.createDataFrame(
        [(i, f, dt.datetime(2026, 2, 4), 100, h) for i, f, h in HEADERS],
        "delivery_id long, source_file string, received_at timestamp, byte_size long, header_line string",
    )


def test_delivery_jobs_run_on_the_given_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{folder}/extract_files.parquet")
    headers = jobs.delivery_headers(spark, folder)
    assert headers.select("delivery_id").distinct().count() == log.count()
    validation = jobs.delivery_validation(spark, folder).collect()
    assert len(validation) == log.count()
    for r in validation:
        assert r["passes"] == (not r["missing"] and not r["doubled"])
    manifest = jobs.run_manifest(spark, folder, dt.date(2026, 2, 3))
    assert manifest.select("period_tag").distinct().collect()[0][0] == "FEB26"
