"""URL verdicts from prefix rules and an exact Bloom filter cascade.

The first level of the cascade encodes the listed keys; the second encodes those
unlisted keys of the universe that the first lets through; the third the listed keys
that the second lets through, and so on, until a level has no false positives. A key
of the universe is then judged exactly by the first level that rejects it, from a few
bits per key and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctstrata.llm.storage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits set and bits kept for each key of a level: about one false positive in fifty.
HASHES, BITS_PER_KEY = 4, 9
#: Largest level in bytes that tasks receive; longer lists are matched by a join.
MAX_LEVEL_BYTES = 8 << 20


def _position(key: Column, level: int, hash_no: int, words: int) -> Column:
    """The key comes last, hashed with a seed of its own each time: keys that collide once part at the next level."""
    return F.pmod(F.xxhash64(F.lit(level), F.lit(hash_no), key), F.lit(words * 64))


def _level(keys: DataFrame, level: int, words: int) -> DataFrame:
    """One row with the level's bits as an array of 64-bit words."""
    positions = F.array(*[_position(F.col("key"), level, i, words) for i in range(HASHES)])
    bits = keys.select(F.explode(positions).alias("at")).select(
        F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bits"))
    blank = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = bits.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("w")).select(F.col("w.bits").alias("bits"))


def _passes(key: Column, level: int, bits: Column, words: int) -> Column:
    held = F.lit(True)
    for i in range(HASHES):
        at = _position(key, level, i, words)
        word = F.get(bits, F.floor(at / 64).cast("int"))
        held = held & (F.getbit(word, (at % 64).cast("int")) == 1)
    return held


class Cascade:
    """Exact membership of listed keys within a known universe of keys."""

    def __init__(self, universe: DataFrame):
        """``universe``: distinct non-null ``key`` with ``listed``, whether the list names it."""
        self.levels: list[tuple[Column, int]] = []
        inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
        count = inside.count()
        while count:
            words = math.ceil(count * BITS_PER_KEY / 64)
            if words * 8 > MAX_LEVEL_BYTES:
                raise OverflowError(f"{count} keys need a filter beyond {MAX_LEVEL_BYTES} bytes")
            level = len(self.levels)
            bits = materialize(_level(inside, level, words)).scalar()
            self.levels.append((bits, words))
            inside, outside = materialize(outside.where(_passes(F.col("key"), level, bits, words))), inside
            count = inside.count()

    def contains(self, key: Column) -> Column:
        """Whether ``key``, a key of the universe, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            bits, words = self.levels[level]
            answer = F.when(_passes(key, level, bits, words), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def split_url(df: DataFrame, url: str) -> DataFrame:
    """Add ``host`` (its Latin capitals lowered) and ``path``; both empty without a scheme."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    parts = df.withColumn("_rest", F.coalesce(rest, F.lit("")))
    host = F.regexp_extract("_rest", "^[^/?#]*", 0)
    path = F.regexp_extract("_rest", "^[^/?#]*([^?#]*)", 1)
    return parts.withColumn("host", F.translate(host, UPPER, LOWER)).withColumn("path", path).drop("_rest")


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls where none fits.

    A rule is (verdict, ``host/path``). It fits its host and every subdomain, if the
    path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, _, rule_path = text.partition("/")
        fits = (F.col(host) == rule_host) | F.col(host).endswith("." + rule_host)
        fits = fits & F.col(path).startswith("/" + rule_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked_terms: Sequence[str],
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row.

    Prefix rules decide first. Other urls are blocked if their host is on the block
    list, which names every host of ``pages`` with a label made of one of
    ``blocked_terms``. Null urls have an empty host and are allowed; repeated rows each
    get a verdict.
    """
    parts = split_url(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")), "url").drop("url")
    terms = "(^|[.-])(" + "|".join(blocked_terms) + ")([.-]|$)"
    hosts = materialize(parts.groupBy(F.col("host").alias("key")).agg(F.lit(1).alias("one"))
                        .select("key", F.col("key").rlike(terms).alias("listed")))
    try:
        judged = parts.withColumn("listed", Cascade(hosts).contains(F.col("host")))
    except OverflowError:
        judged = parts.join(hosts.withColumnRenamed("key", "host"), "host")
    rule, verdict = matching_rule("host", "path", rules)
    listed = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, listed).alias("verdict"))
