"""URL verdicts, and the cascade against plain membership."""

from pyspark.sql import functions as F

from acctstrata.llm.url_filter import Cascade, judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = Cascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_rules_hosts_and_odd_urls(spark):
    urls = ["https://A.Example.ORG/es/1?x", "http://b.org/q", "http://b.org", "http://x.com/de/", "http://my-casino.net/a#b",
            None, "no scheme", "http://x.com/DE/", "http://anexample.org/es/"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rows = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, RULES, ["casino"]).collect()}
    assert rows[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[1] == ("b.org", "/q", "org/", "allow") and rows[2] == ("b.org", "", None, "allow")
    assert rows[3][2:] == ("com/de/", "block") and rows[4] == ("my-casino.net", "/a", None, "block")
    assert rows[5] == rows[6] == ("", "", None, "allow") and rows[7][2:] == (None, "allow") and rows[8][2] == "org/"
    assert judge_urls(pages, RULES, ["casino"]).count() == 18 and judge_urls(pages.limit(0), RULES, ["casino"]).count() == 0
