"""Aligning the tokens of two tokenizers, byte by byte.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text
falls into groups, and tokens of one group are linked. Tasks do this on Arrow tables: lists
of ids are flattened with their parents' indices, running sums give every token's end, a
hash join finds the ends that both share, and grouping counts the links. Spark then
merges the counts of all tasks and holds them against each document's links.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctstrata.sources.shared import new_folder

#: Bytes of text that are aligned at once; a longer document is aligned alone.
SLICE_BYTES = 2_000_000
#: Counts of up to so many id pairs are sent to every executor (about 64 bytes each).
BROADCAST_PAIRS = 1_000_000
#: How the byte-level vocabulary cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: So much white space in a row overflows the stack of the fast encoder's pattern.
LONG_BLANK = re.compile(r"\s{100000}")
ALIGNED = ("doc_id long, partial boolean, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a array<int>, b array<int>, links array<long>")


class Tokens:
    """A tokenizer's ids for texts, and the bytes that each id stands for."""

    def __init__(self, encode, spelled: list[bytes]):
        self.encode, self.spelled = encode, pa.array(spelled, pa.large_binary())
        self.sizes = pc.binary_length(self.spelled)

    def ids(self, texts: list[str]) -> pa.ListArray:
        """One list of ids per text; none where the ids do not spell a blank and the text."""
        found = self.encode(texts)
        offsets = np.cumsum([0, *map(len, found)])
        flat = pa.array(np.fromiter(chain.from_iterable(found), np.int32, offsets[-1]))
        spelled = self.spelled.take(flat)
        edges = np.frombuffer(spelled.buffers()[1], np.int64)[offsets] if len(flat) else offsets
        data = memoryview(spelled.buffers()[2] or b"")
        same = [data[low:high].tobytes() == b" " + text.encode() for text, low, high in zip(texts, edges, edges[1:])]
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), flat)
        return pc.if_else(pa.array(same, pa.bool_()), lists, pa.scalar(None, lists.type))


@lru_cache(maxsize=1)
def byte_tokens(path: str) -> Tokens:
    """Tokens of a byte-level vocabulary file whose ids rise in the order of its merges."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    spelled = [b""] * (max(spec["model"]["vocab"].values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    slower = Tokenizer.from_file(path)
    slower.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return slower.encode(" " + text, add_special_tokens=False).ids
        return encoding.encode_ordinary(" " + text)

    return Tokens(lambda texts: list(map(encode, texts)), spelled)


@lru_cache(maxsize=1)
def piece_tokens(path: str) -> Tokens:
    """Tokens of a sentence-piece model, which puts a blank in front of a text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in range(model.get_piece_size())]
    return Tokens(lambda texts: model.encode(texts, num_threads=1), spelled)


def _placed(lists: pa.LargeListArray, tokens: Tokens, name: str) -> tuple[pa.Array, pa.Table]:
    """The ids in a row, and for each its place and a key of its document and the byte at which it ends."""
    ids, document = lists.flatten(), pc.list_parent_indices(lists)
    running = pc.cumulative_sum(pc.cast(tokens.sizes.take(ids), pa.int64()))
    counts = pc.fill_null(pc.list_value_length(lists), 0)
    first = pc.subtract(pc.cumulative_sum(counts), counts)
    before = pa.concat_arrays([pa.array([0], pa.int64()), running]).take(first)
    end = pc.subtract(running, before.take(document))
    key = pc.bit_wise_or(pc.shift_left(pc.cast(document, pa.int64()), 40), end)
    return ids, pa.table({"end": key, name: pa.array(np.arange(len(ids)))})


@lru_cache(maxsize=1)
def _written_ids(count: int) -> pa.Array:
    """Every id three times, with what may follow it in the text of a group."""
    return pa.array([f"{i}{mark}" for i in range(count) for mark in ",|;"], pa.large_string())


def _digests(ids: list[np.ndarray], closing: list[np.ndarray], sizes: list[np.ndarray], per_text: np.ndarray, vocabulary: int) -> list[str]:
    """The hash of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    passed = [np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])]
    for side, (values, last) in enumerate(zip(ids, closing)):
        marked = 3 * values.astype(np.int64)
        marked[last] += side + 1
        codes[np.arange(len(values)) + np.repeat(passed[side], sizes[side])] = marked
    written = _written_ids(vocabulary).take(pa.array(codes))
    edges = np.frombuffer(written.buffers()[1], np.int64)[np.cumsum([0, *per_text])] if len(codes) else np.zeros(len(per_text) + 1, int)
    data = memoryview(written.buffers()[2] or b"")
    return [hashlib.sha256(data[low:high - 1]).hexdigest() if high > low else "" for low, high in zip(edges, edges[1:])]


def align(texts: list[str], a: Tokens, b: Tokens) -> tuple[pa.Table, pa.Table]:
    """Sizes and digest of every text's alignment, and how often each text (in order) links each pair of ids."""
    lists = [t.ids(texts) for t in (a, b)]
    sound = pc.and_(*map(pc.is_valid, lists))
    lists = [pc.if_else(sound, x, pa.scalar(None, x.type)) for x in lists]
    (ids_a, ends_a), (ids_b, ends_b) = (_placed(x, t, name) for x, t, name in zip(lists, (a, b), "ab"))
    shared = ends_a.join(ends_b, "end", join_type="inner", use_threads=False)
    ids = [ids_a.to_numpy(), ids_b.to_numpy()]
    closing = [np.sort(shared[name].to_numpy()) for name in "ab"]
    sizes = [np.diff(last, prepend=-1) for last in closing]
    owner = pc.list_parent_indices(lists[0]).to_numpy()[closing[0]]

    # Most groups hold one token of each side. In others, equal ids are counted before they are paired.
    single = (sizes[0] == 1) & (sizes[1] == 1)
    span, place = len(b.spelled), len(a.spelled) * len(b.spelled)
    plain = owner[single] * place + ids[0][closing[0][single]].astype(np.int64) * span + ids[1][closing[1][single]]
    counted = []
    for name, values, size in zip("ab", ids, sizes):
        group = np.repeat(np.arange(len(size)), size)
        wide = ~single[group]
        table = pa.table({"group": group[wide], name: values[wide].astype(np.int64)}).group_by(["group", name], use_threads=False)
        counted.append(table.aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"]))
    wide = counted[0].join(counted[1], "group", join_type="inner", use_threads=False)
    keys = owner[wide["group"].to_numpy()] * place + wide["a"].to_numpy() * span + wide["b"].to_numpy()
    links = np.concatenate((np.ones(len(plain), np.int64), wide["n_a"].to_numpy() * wide["n_b"].to_numpy()))
    pairs = pa.table({"key": np.concatenate((plain, keys)), "links": links}).group_by("key", use_threads=False).aggregate([("links", "sum")])
    pairs = pairs.sort_by("key")
    document, pair = np.divmod(pairs["key"].to_numpy(), place)
    pairs = pa.table({"document": document, "a": pair // span, "b": pair % span, "links": pairs["links_sum"]})

    tokens = [pc.fill_null(pc.list_value_length(x), 0).to_numpy() for x in lists]
    digests = _digests(ids, closing, sizes, tokens[0] + tokens[1], max(len(a.spelled), span))
    links = np.bincount(document, pairs["links"].to_numpy(), len(texts)).astype(np.int64)
    groups = np.bincount(owner, minlength=len(texts))
    return pa.table({"n_a": tokens[0], "n_b": tokens[1], "n_groups": groups, "n_links": links, "groups_sha256": digests}), pairs


def _slices(texts: list[str]) -> Iterator[slice]:
    begin, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield slice(begin, at)
            begin, size = at, 0
        size += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


def aligned_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's alignment with its linked pairs, and rows that count the documents of each pair.

    In the latter, ``partial`` is true and ``links`` counts the documents of one slice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_tokens(byte_vocabulary), piece_tokens(piece_model)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in _slices(texts):
                sizes, pairs = align(texts[part], a, b)
                ends = np.searchsorted(pairs["document"].to_numpy(), np.arange(sizes.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pairs[c].combine_chunks()) for c in ("a", "b", "links")]
                count = sizes.num_rows
                yield from _rows(batch["doc_id"][part.start:part.stop], pa.array([False] * count), sizes.columns, lists)
                totals = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
                ends = pa.array([0, totals.num_rows], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, totals[c].combine_chunks()) for c in ("a", "b", "count_all")]
                yield from _rows(pa.nulls(1, pa.int64()), pa.array([True]), [pa.nulls(1, t) for t in sizes.schema.types], lists)

    def _rows(ids, partial, sizes, lists) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        types = [pa.int64(), pa.bool_(), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        table = pa.table([c.cast(t) for c, t in zip([ids, partial, *sizes, *lists], types)], names)
        yield from table.combine_chunks().to_batches()

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, ALIGNED)


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How two tokenizers' ids line up in every document, and how usual its links are in all of them.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups that common ends cut them
    into, and ``n_links`` the pairs of tokens that share a group. A pair of ids counts the
    documents that link it: ``count_sum`` adds these counts over a document's links,
    and ``n_best`` counts the links whose pair is the most frequent one of its first id,
    ties included. ``groups_sha256`` is the hash of all groups, such as ``1,2|3;4|5,6``.

    Null and empty texts, and those that either tokenizer alters, have no tokens: their
    numbers are 0 and their hash is empty. Repeated rows count once each, other columns
    are ignored, and an empty table gives no row. A task holds the tokens of one slice of
    texts, or of one document, at a time.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "token-alignment")
    aligned_documents(docs, byte_vocabulary, piece_model, doc_id, text).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    pair = F.inline(F.arrays_zip("a", "b", "links"))
    counts = stored.where("partial").select(pair).groupBy("a", "b").agg(F.sum("links").alias("documents"))
    most = F.max("documents").over(Window.partitionBy("a"))
    counts = counts.withColumn("best", F.col("documents") == most)
    counts.write.parquet(f"{folder}-counts")
    counts = spark.read.parquet(f"{folder}-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    rows = stored.where("not partial").withColumn("row", F.monotonically_increasing_id())
    scores = rows.select("row", pair).join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
