def test_optional_measures_drop_absent_columns(spark):
    from acctstrata.operators.stratify import count_of, mean_of, optional_measures

    df = spark.createDataFrame([("a", 1)], "acct_no string, swipes long")
    kept = optional_measures(df, [count_of("accounts", "acct_no"), mean_of("avg_swipes", "swipes"),
                                  mean_of("avg_spend", "spend")])
    assert [m.name for m in kept] == ["accounts", "avg_swipes"]
