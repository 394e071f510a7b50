"""Secrets in texts, judged by who owns the texts that hold them.

Assignments of passwords and tokens, access keys and long hexadecimal strings are
found by pattern, and other random-looking tokens are gathered beside them. The hash
of each secret is then counted over the whole corpus: one that several owners publish
is a copied example, while one that stays with its owner looks live. Random-looking
tokens become findings only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctstrata.llm.spans import SPAN, Kind, count_kind, find_spans, occurrences, row_key, span_text
from acctstrata.llm.storage import materialize

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""

KINDS = [
    Kind("assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}+"),
    Kind("hex", r"[0-9a-f]{32,}+"),
]


def _random_looking(value: Column) -> Column:
    mixed = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    return mixed & (F.size(F.array_distinct(F.split(value, ""))) >= 12)


#: Long unbroken tokens that mix digits and both cases.
CANDIDATES = [Kind("token", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", _random_looking)]


def find_secrets(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    repository: str = "doc_id", owner: str = "source", example_owners: int = 3,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``base``, ``spans``, ``n_live``, ``n_example``.

    A secret that ``example_owners`` or more owners hold counts as an example, any
    other as live. Null owners and repositories count as one each. Null and empty
    texts have no secrets; repeated rows each keep their own row; other columns are
    ignored.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_key(doc_id, text, owner, repository).alias("key"),
        F.xxhash64(repository).alias("repository"), F.xxhash64(owner).alias("owner"),
    )
    rows = find_spans(find_spans(rows, "text", KINDS, "base"), "text", CANDIDATES, "extra")
    rows = materialize(rows.drop("text"))
    secret = F.when(F.col("kind") == "assign", F.regexp_extract("value", ASSIGN, 1)).otherwise(F.col("value"))
    seen = materialize(occurrences(rows, "base", "extra").withColumn("secret", F.sha2(secret, 256)))
    judged = seen.join(ownership(seen.join(rows.select("key", "repository", "owner").distinct(), "key")), "secret")
    live = F.col("owners") < example_owners
    kept = judged.where(F.col("is_base") | live).groupBy("key").agg(
        F.collect_set(F.when(~F.col("is_base"), F.struct("start", F.lit(len(KINDS)).alias("ord"), "end", "kind", "value", "before"))).alias("more"),
        F.sum(live.cast("long")).alias("n_live"), F.sum((~live).cast("long")).alias("n_example"),
    )
    more = F.coalesce("more", F.array().cast(SPAN))
    return rows.join(kept, "key", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )


def ownership(held: DataFrame) -> DataFrame:
    """Per ``secret``: how many different repositories and owners hold it.

    Pairs are made distinct first, so a secret with very many copies spreads over
    tasks and reaches its own group as a few counts.
    """
    return (
        held.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )


def secrets_report(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the fixed patterns' spans, all spans as text, and the ownership verdicts."""
    counts = [count_kind("base", k.name).alias(f"n_{k.name}") for k in KINDS]
    digest = F.sha2(span_text("base"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, span_text("spans").alias("spans"), "n_live", "n_example")
