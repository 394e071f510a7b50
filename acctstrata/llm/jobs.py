"""One job per operator over a folder of corpus tables; each takes ``(spark, corpus_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctstrata.llm import personal_data as pii
from acctstrata.llm import languages, mixing, neighbours, packing, quality, secrets, simhash, token_alignment, top_k, url_filter, warc

#: Allowed and blocked url prefixes.
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
]
#: Words in a host's labels that put it on the block list.
BLOCKED_TERMS = ("casino", "pills", "spam", "porn", "xxx", "betting", "viagra", "warez")


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """One corpus table."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data of every document."""
    return pii.personal_data_report(pii.find_personal_data(table(spark, corpus_dir, "documents")))


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Secrets of every document, with each document as a repository and its source as the owner."""
    return secrets.secrets_report(secrets.find_secrets(table(spark, corpus_dir, "documents")))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block every page's url."""
    return url_filter.judge_urls(table(spark, corpus_dir, "pages"), URL_RULES, BLOCKED_TERMS)


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, corpus_dir, "documents"), vocabulary_file())


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix all documents to the weights of their sources."""
    return mixing.mix_report(mixing.plan_mix(table(spark, corpus_dir, "documents")))


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group all documents by SimHash fingerprints of three-word shingles, three bits apart at most."""
    return simhash.near_duplicates(table(spark, corpus_dir, "documents"), shingle=3, distance=3)


def archive_derivatives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Metadata and plain-text records of every captured page."""
    return warc.derive_records(table(spark, corpus_dir, "pages"))


def best_inner_products(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, exactly."""
    vectors = table(spark, corpus_dir, "embeddings")
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, approximately."""
    return neighbours.nearest_neighbours(table(spark, corpus_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = table(spark, corpus_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    judged = languages.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return judged.select("doc_id", held_out.alias("held_out"), F.col("_language").alias("lang_pred"),
                         F.col("_score").alias("score"), F.col("_accepted").alias("accepted"))


def token_alignment_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    return token_alignment.align_tokenizers(
        table(spark, corpus_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, corpus_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality of every document; a quarter of the labels is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, corpus_dir, "labels").where(~held_out)
    scored = quality.score_quality(table(spark, corpus_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
