"""Mixing tables with very many sources."""

from pyspark.sql import functions as F

from acctstrata.llm import mixing


def test_mix_of_more_sources_than_one_task_plans(spark):
    number = F.col("id")
    source = F.when(number >= 100_001, "large").otherwise(F.concat(F.lit("host"), number))
    docs = spark.range(110_001).select(number.alias("doc_id"), F.repeat(F.lit("w "), (number % 7 + 1).cast("int")).alias("text"), source.alias("source"))
    planned = mixing.mix_report(mixing.plan_mix(docs, shards=4)).cache()
    assert planned.count() == 110_001
    assert planned.where("doc_id < 100001 and abs(taken - target) > size / 2 + 1e-6").isEmpty()
    sizes, targets = planned.where("doc_id < 100001").agg(F.sum("size"), F.sum("target")).first()
    large = planned.where("doc_id >= 100001").agg(F.max("target"), F.sum("taken")).first()
    assert abs(large[1] - large[0]) <= 7
    assert abs(targets + large[0] - sizes - planned.where("doc_id >= 100001").agg(F.sum("size")).first()[0]) < 1
    shards = [r["count"] for r in planned.select(F.explode("shards").alias("shard")).groupBy("shard").count().collect()]
    assert len(shards) == 4 and max(shards) < 1.1 * min(shards)
