"""Pattern matches with their positions, in Spark's own string and array functions.

A position counts code points from 0; an end is exclusive. Patterns use possessive
quantifiers and start where a run of their characters starts (or where the last
match ended), so their cost stays linear in the text, however long a run is.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Matches whose spans are gathered in one array before they join the others, and those cut out together.
#: Taking a part of an array reads all of it, so long arrays are cut in two steps.
CHUNK, LARGE_CHUNK = 256, 8192
SPAN = "array<struct<start:int,ord:int,end:int,kind:string,value:string,before:string>>"


class Kind(NamedTuple):
    """One kind of entity: its name, its pattern and what a match must fulfil."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


def find_spans(df: DataFrame, text: str, kinds: list[Kind], out: str) -> DataFrame:
    """Add column ``out``: the valid matches of every kind, by start, then by kind as listed.

    Matches of one kind are the leftmost non-overlapping ones. ``before`` holds the
    two words in front of a match, lower-cased. A null text has no match.
    """
    found = []
    for order, kind in enumerate(kinds):
        hits, gaps, spans = (f"_{part}_{kind.name}" for part in ("hits", "gaps", "spans"))
        df = df.withColumn(hits, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
        df = df.withColumn(gaps, F.when(F.size(hits) > 0, F.split(text, kind.pattern, -1)))
        df = df.withColumn(spans, F.when(F.size(hits) > 0, _placed(gaps, hits, order, kind)))
        found.append(spans)
    empty = F.array().cast(SPAN)
    joined = F.array_sort(F.concat(*[F.coalesce(F.col(c), empty) for c in found]))
    return df.withColumn(out, joined).drop(*[c.replace("_spans_", p) for c in found for p in ("_hits_", "_gaps_", "_spans_")])


def _cut(columns: list[str], joined: Callable[[list[Column]], Column]) -> Column:
    """The arrays ``columns``, which are equally long, cut into chunks; ``joined`` makes one value of each chunk's parts."""
    def numbers(array: Column, length: int) -> Column:
        return F.sequence(F.lit(0), F.floor((F.size(array) - 1) / length).cast("int"))

    def part(array: Column, number: Column, length: int, name: str) -> Column:
        return F.slice(array, number * length + 1, length).alias(name)

    large = F.transform(numbers(F.col(columns[0]), LARGE_CHUNK), lambda i: F.struct(*[part(F.col(c), i, LARGE_CHUNK, c) for c in columns]))
    return F.flatten(F.transform(large, lambda whole: F.transform(
        numbers(whole[columns[0]], CHUNK), lambda i: joined([part(whole[c], i, CHUNK, c) for c in columns]))))


def _in_chunks(columns: list[str], start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Walk over the zipped array ``columns`` with a state of ``at`` and ``found``, and return all that was found.

    Appending to an array copies it. ``found`` therefore begins anew with each chunk of
    items, and the chunks' arrays are joined at the end, which keeps the cost in
    proportion to the items. ``start`` is the state at the beginning.
    """
    chunks = _cut(columns, lambda parts: F.arrays_zip(*parts))

    def walk(state: Column, chunk: Column) -> Column:
        inner = F.aggregate(chunk, F.struct(state["at"].alias("at"), start["found"].alias("found")), step)
        # The array of one binds the chunk's result, which would be worked out again at each use.
        return F.aggregate(F.array(inner), state, lambda s, done: F.struct(
            done["at"].alias("at"), F.concat(s["found"], F.array(done["found"])).alias("found")))

    outer = F.struct(start["at"].alias("at"), F.slice(F.array(start["found"]), 1, 0).alias("found"))
    return F.flatten(F.aggregate(chunks, outer, walk, lambda state: state["found"]))


def _placed(gaps: str, hits: str, order: int, kind: Kind) -> Column:
    """Walk over (gap, hit) pairs, keeping the position, and collect the valid hits."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        gap, hit = pair[gaps], pair[hits]
        begin = state["at"] + F.length(gap)
        end = begin + F.coalesce(F.length(hit), F.lit(0))
        words = F.lower(F.regexp_extract(F.substring(gap, -80, 80), r"(\S+\s+\S+)\s*$", 1))
        span = F.struct(
            begin.alias("start"), F.lit(order).alias("ord"), end.alias("end"),
            F.lit(kind.name).alias("kind"), hit.alias("value"), words.alias("before"),
        )
        keep = hit.isNotNull() if kind.valid is None else hit.isNotNull() & kind.valid(hit)
        grown = F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), grown.alias("found"))

    return _in_chunks([gaps, hits], start, step)


def span_text(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, joined by commas; empty for no spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def row_key(*columns: str) -> Column:
    """A key of a row's id and text, so that rows which repeat an id stay apart."""
    return F.concat_ws(":", F.xxhash64(*columns), F.hash(*columns))


def replace_spans(text: str, spans: str, mask: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced by ``mask(kind)``; overlapping spans merge into the first.

    Reaching a place in a text takes time in proportion to all that lies before it. Each chunk
    of spans is therefore replaced in its own piece of the text.
    """
    blank = F.array().cast("array<string>")

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(state["piece"], state["at"] - state["from"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        parts = F.when(fresh, F.concat(state["parts"], F.array(gap, mask(span["kind"])))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["from"].alias("from"),
                        state["piece"].alias("piece"), parts.alias("parts"))

    def walk(state: Column, chunk: Column) -> Column:
        length = F.array_max(F.transform(chunk, lambda s: s["end"])) - state["at"]
        piece = F.substring(F.col(text), state["at"] + 1, F.greatest(length, F.lit(0)))
        start = F.struct(state["at"].alias("at"), state["at"].alias("from"), piece.alias("piece"), blank.alias("parts"))
        done = F.aggregate(chunk, start, replace, lambda s: F.struct(s["at"].alias("at"), F.array_join(s["parts"], "").alias("text")))
        return F.aggregate(F.array(done), state, lambda s, d: F.struct(
            d["at"].alias("at"), F.concat(s["parts"], F.array(d["text"])).alias("parts")))

    def finish(state: Column) -> Column:
        rest = F.substring(F.col(text), state["at"] + 1, F.length(text))
        return F.array_join(F.concat(state["parts"], F.array(rest)), "")

    start = F.struct(F.lit(0).alias("at"), blank.alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(_cut([spans], lambda parts: parts[0]), start, walk, finish)).otherwise(F.col(text))


def occurrences(rows: DataFrame, base: str, extra: str) -> DataFrame:
    """One row per span (``key``, the span's fields, ``is_base``), without extras that touch a base span.

    Rows that repeat a key and its text count once. The windows cover the spans of
    one text only.
    """
    def exploded(column: str, is_base: bool) -> DataFrame:
        return rows.where(F.size(column) > 0).select("key", F.explode(column).alias("s"), F.lit(is_base).alias("is_base"))

    spans = exploded(base, True).unionByName(exploded(extra, False)).distinct().select("key", "s.*", "is_base")
    order = Window.partitionBy("key").orderBy("start", F.desc("is_base"), "end")
    before = F.max(F.when(F.col("is_base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("is_base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    touched = (F.coalesce(before, F.lit(0)) > F.col("start")) | (F.coalesce(after, F.col("end")) < F.col("end"))
    return spans.withColumn("touched", touched).where(F.col("is_base") | ~F.col("touched")).drop("touched")
