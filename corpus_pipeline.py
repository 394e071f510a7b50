"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, corpus_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. All but the last return the
columns of ``documents``. A stage that fails can be run again from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctstrata.llm.jobs import vocabulary_file
from acctstrata.llm.languages import identify_languages
from acctstrata.llm.mixing import mixed_documents, plan_mix
from acctstrata.llm.packing import pack_documents
from acctstrata.llm.personal_data import find_personal_data, mask_personal_data
from acctstrata.llm.simhash import near_duplicates
from acctstrata.llm.storage import materialize
from acctstrata.sources.shared import new_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the classifier cannot tell.

    A corpus without any label teaches no language; its documents with letters all stay.
    """
    return identify_languages(docs, docs).where("_accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    A document is told by its id and text together, so different texts that share an id
    are judged each on its own. Rows that repeat both stay once. Documents without words
    are near duplicates of each other.
    """
    keyed = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    groups = materialize(near_duplicates(keyed, shingle=3, distance=3, doc_id="_document"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_document"))
    kept = keyed.join(others, "_document", "left_anti")
    repeated = materialize(groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select(F.col("doc_id").alias("_document")))
    if not repeated.isEmpty():
        once = kept.join(repeated, "_document", "left_semi").dropDuplicates(["_document", "doc_id"])
        kept = kept.join(repeated, "_document", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew; a null text stays null."""
    masked = mask_personal_data(docs, find_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Take and repeat documents so that sources come near their weights, shuffled over shards.

    Documents without words have no size to take and go.
    """
    shards = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return mixed_documents(plan_mix(docs, shards=shards), shards).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048; a null or empty text gives its end token alone."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; the stages' files stay in the shared folder."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, corpus_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
