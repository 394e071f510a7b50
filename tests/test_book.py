from acctstrata.plans.book import book_rows, text_table


def test_text_tables_read_in_order_with_each_measure_in_its_own_form(spark):
    report = spark.createDataFrame(
        [("a", "49+", False, 1234, 12.25, 99.5), ("a", "7–12", False, 5, None, -1234.5), ("a", "0", False, 0, 0.0, 0.0),
         ("a", "Grand Total", True, 1239, 100.0, 1e6)],
        "client_id string, nsf_bin string, is_total boolean, accounts long, pct_accounts double, avg_deposit_amount double")
    rows = sorted(map(tuple, text_table(report).collect()))
    assert rows == [
        ("a", 1, "0", "", "0", "0.0%", "$0.00"), ("a", 2, "7–12", "", "5", "", "$-1,234"),
        ("a", 3, "49+", "", "1,234", "12.2%", "$99.50"), ("a", 4, "Grand Total", "", "1,239", "100.0%", "$1,000,000")]
    book = book_rows({"nsf": text_table(report)})
    assert book.columns == ["report", "client_id", "row_no", "label", "sublabel", "measure", "text"] and book.count() == 12


def test_repeated_first_labels_are_blank(spark):
    report = spark.createDataFrame(
        [("a", "Eligible", "Y", False, 1), ("a", "Eligible", "N", False, 2), ("b", "Eligible", "N", False, 2),
         ("a", "Grand Total", "Grand Total", True, 3)],
        "client_id string, eligibility string, reg_e_flag string, is_total boolean, accounts long")
    assert sorted(map(tuple, text_table(report).drop("accounts").collect())) == [
        ("a", 1, "Eligible", "N"), ("a", 2, "", "Y"), ("a", 3, "Grand Total", ""), ("b", 1, "Eligible", "N")]
