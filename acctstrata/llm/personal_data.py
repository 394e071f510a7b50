"""Personal data in texts: fixed patterns, and identifiers learned from their context.

Emails, IP addresses, card and phone numbers are found by pattern. They then serve
as seeds: the two words in front of a seed form a lexical pattern, and patterns and
instances score each other over a graph of distinct (pattern, instance) pairs. A
pattern is trusted for a kind when most of the different strings behind it whose
nature is known are of that kind; an identifier-like string that no fixed pattern
knows is accepted when it stands behind trusted patterns. Until then it counts neither
for nor against a pattern. Dates and plain quantities are seeds of a kind of their own,
which speaks against a pattern and is never reported. Copies of a text add no weight,
since only distinct pairs count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctstrata.llm.spans import (
    SPAN, Kind, count_kind, find_spans, occurrences, replace_spans, row_key, span_text,
)
from acctstrata.llm.storage import materialize

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTETS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)(?:\.|$)){4}"


def _digits(value):
    return F.regexp_replace(value, "[^0-9]", "")


KINDS = [
    Kind("email", EMAIL),
    Kind("ip", IP, lambda v: v.rlike(OCTETS)),
    Kind("card", CARD, lambda v: F.length(_digits(v)).between(12, 19) & F.call_function("luhn_check", _digits(v))),
    Kind("phone", PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
]

#: Strings that look like identifiers but fit no fixed pattern: grouped digits and spelled-out addresses.
CANDIDATES = [
    Kind("number", r"(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}+[0-9]){5,}+"),
    Kind("address", r"(?<![\w.@-])[\w.-]++ ?(?:\(at\)|\[at\]|@) ?[\w-]++(?: ?(?:\(dot\)|\[dot\]|\.) ?[\w-]++)*+"),
]

#: Candidates that are no identifiers: dates, decimals below one, and round thousands.
PLAIN = (
    r"^(?:(?:19|20)[0-9]{2}([-. ])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])(?: [0-9]{2})?"
    r"|(?:0?[1-9]|[12][0-9]|3[01])([-. ])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2}"
    r"|0\.[0-9]+|[1-9][0-9]{0,2}(?:[ .]?000)+)$"
)


def find_personal_data(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    rounds: int = 3, min_seeds: int = 5, min_confidence: float = 0.8,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``key``, ``base`` and ``spans``.

    ``base`` holds the matches of the fixed patterns and ``spans`` these and the
    learned ones, both by start. ``min_seeds`` different identifiers must stand
    behind a pattern before it counts. Null and empty texts have no spans; repeated
    rows each keep their own row; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_key(doc_id, text).alias("key"))
    rows = find_spans(find_spans(rows, "text", KINDS, "base"), "text", CANDIDATES, "extra")
    rows = materialize(rows.drop("text"))
    seen = materialize(occurrences(rows, "base", "extra"))
    learned = _learn(seen, rounds, min_seeds, min_confidence)
    kinds = F.array(*[F.lit(k.name) for k in KINDS])
    found = (
        seen.where(~F.col("is_base")).drop("kind", "ord").join(learned, "value")
        .withColumn("ord", F.array_position(kinds, F.col("kind")).cast("int") - 1)
        .groupBy("key").agg(F.collect_set(F.struct("start", "ord", "end", "kind", "value", "before")).alias("more"))
    )
    joined = rows.select("doc_id", "key", "base").join(found, "key", "left")
    more = F.coalesce("more", F.array().cast(SPAN))
    return joined.select("doc_id", "key", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def _learn(seen: DataFrame, rounds: int, min_seeds: int, min_confidence: float) -> DataFrame:
    """``value`` and ``kind`` of the candidates that trusted patterns accept."""
    pairs = materialize(
        seen.where(F.col("before") != "").groupBy("before", "value")
        .agg(F.max(F.when(F.col("is_base"), F.col("kind")).when(F.col("value").rlike(PLAIN), "plain")).alias("seed"))
    )
    seeds = pairs.where("seed is not null").groupBy("value", F.col("seed").alias("kind")).agg(F.lit(1.0).alias("score"))
    open_pairs = pairs.where("seed is null").select("before", "value")
    contexts = open_pairs.groupBy("value").agg(F.count("*").alias("contexts"))
    known = F.sum("instances").over(Window.partitionBy("before"))
    scored, accepted = seeds, None
    for _ in range(rounds):
        patterns = (
            pairs.join(scored, "value").groupBy("before", "kind")
            .agg(F.sum("score").alias("hits"), F.count("*").alias("instances"))
            .select("before", "kind", "hits", (F.col("hits") / known).alias("trust"))
            .where((F.col("hits") >= min_seeds) & (F.col("trust") >= min_confidence)).drop("hits")
        )
        accepted = (
            open_pairs.join(patterns, "before").groupBy("value", "kind").agg(F.sum("trust").alias("trust"))
            .join(contexts, "value").select("value", "kind", (F.col("trust") / F.col("contexts")).alias("score"))
        )
        accepted = materialize(accepted.where(F.col("score") >= min_confidence))
        scored = seeds.unionByName(accepted)
    return accepted.where("kind != 'plain'").groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the fixed patterns' spans, and all spans as text."""
    counts = [count_kind("base", k.name).alias(f"n_{k.name}") for k in KINDS]
    digest = F.sha2(span_text("base"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, span_text("spans").alias("spans"))


def mask_personal_data(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of ``found`` replaced by its kind in angle brackets.

    Rows without spans stay as they are; columns and row count do not change.
    """
    spans = found.where(F.size("spans") > 0).groupBy(F.col("key").alias("_key")).agg(F.first("spans").alias("_spans"))
    joined = docs.withColumn("_key", row_key(doc_id, text)).join(spans, "_key", "left")
    masked = replace_spans(text, "_spans", lambda kind: F.concat(F.lit("<"), kind, F.lit(">")))
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)
