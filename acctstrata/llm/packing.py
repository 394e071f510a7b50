"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence are first cut into full windows. What remains is
packed best-fit decreasing: the longest piece first, each into the open window with
the least room that still holds it. Pieces are dealt by hash into groups of a few
thousand, which pack as tightly as one large group would and run side by side.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctstrata.llm.storage import materialize

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Pieces packed together; parts of texts whose ids a task remembers (twice as many at most), and their greatest length.
GROUP_PIECES, REMEMBERED_PARTS, REMEMBERED_LENGTH = 4096, 400_000, 40
#: Parts of a text that only lower-casing changes before they are split.
PLAIN = re.compile("[ -~À-ÖØ-öø-ÿ]*")


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit integers.

    The vocabularies this serves drop white space and never join text across it, so a
    text's ids are those of its space-separated parts, of which most recur.
    """
    from tokenizers import Tokenizer

    tokenizer, words = Tokenizer.from_str(vocabulary), _word_encoder(vocabulary)
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        nonlocal known, older
        parts = text.replace("\n", " ").split(" ")
        new = {p for p in parts if p not in known}
        if new:
            if len(known) > REMEMBERED_PARTS:
                known, older, new = {}, known, set(parts)
            again = {p: older[p] for p in new if p in older}
            known.update(again)
            new.difference_update(again)
            whole = PLAIN.fullmatch(" ".join(new)) and "<|" not in text
            plain = [p for p in new if whole or PLAIN.fullmatch(p) and "<|" not in p] if words else []
            known.update(zip(plain, words(plain) if plain else []))
            rest = new.difference(plain) if len(plain) < len(new) else []
            known.update((p, np.array(found.ids, "<u4").tobytes())
                         for p, found in zip(rest, tokenizer.encode_batch(list(rest), add_special_tokens=False)))
        ids = b"".join(map(known.__getitem__, parts))
        for part in [p for p in new if len(p) > REMEMBERED_LENGTH]:
            del known[part]
        return ids

    return encode


def _word_encoder(vocabulary: str) -> Callable[[list[str]], list[bytes]] | None:
    """Encode many plain parts in one call, if the vocabulary marks the ends of words.

    Plain parts need no normalizing but lower case. They are split into words by the
    vocabulary's own pattern, and the words' tokens are told apart by their end marks.
    """
    from tokenizers import Tokenizer

    spec = json.loads(vocabulary)
    suffix = spec["model"].get("end_of_word_suffix")
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if not suffix or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    pattern = steps[0]["pattern"]["Regex"].replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")
    split = re.compile(pattern).findall
    spec |= {"normalizer": None, "added_tokens": []}
    spec["pre_tokenizer"]["pretokenizers"] = [{"type": "WhitespaceSplit"}, steps[1]]
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    ends = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
    ends[[i for token, i in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True

    def encode(parts: list[str]) -> list[bytes]:
        words = list(map(split, " ".join(parts).lower().split(" ")))
        joined = " ".join(chain.from_iterable(words))
        ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        stops = np.concatenate(([0], np.flatnonzero(ends[ids]) + 1)) * 4
        edges = stops[np.cumsum([0, *map(len, words)])].tolist()
        raw = ids.tobytes()
        return [raw[low:high] for low, high in zip(edges, edges[1:])]

    return encode


def token_pieces(docs: DataFrame, vocabulary_file: str, window: int, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens and ``end_id``, cut at multiples of ``window``; no ids are kept, only their checksum."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            rows = []
            for row, content in enumerate(batch["text"].to_pylist()):
                ids = encode(content) + end
                total = len(ids) // 4
                for at in range(0, total, window):
                    piece = ids[4 * at:4 * (at + window)]
                    rows.append((row, at, len(piece) // 4, zlib.crc32(piece), total))
            row, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, columns)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return chosen.mapInArrow(cut, PIECES)


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and offset of each length, given in decreasing order.

    A segment tree over remaining capacity counts the open windows below each node;
    the tightest fit is the first occupied leaf at or after the length.
    """
    leaves = 1 << window.bit_length()
    open_below = [0] * (2 * leaves)
    windows: list[list[int]] = [[] for _ in range(window + 1)]
    where, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def change(capacity: int, by: int) -> None:
        node = capacity + leaves
        while node:
            open_below[node] += by
            node >>= 1

    def tightest(length: int) -> int | None:
        node = length + leaves
        if open_below[node]:
            return length
        while node > 1:
            if not node & 1 and open_below[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if open_below[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return None

    for i, length in enumerate(map(int, lengths)):
        capacity = tightest(length)
        if capacity is None:
            chosen, capacity, opened = opened, window, opened + 1
        else:
            chosen = windows[capacity].pop()
            change(capacity, -1)
        where[i], offsets[i] = chosen, window - capacity
        if capacity > length:
            windows[capacity - length].append(chosen)
            change(capacity - length, 1)
    return where, offsets


def pack_documents(docs: DataFrame, vocabulary_file: str, window: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every token of every document, followed by ``end_id``, in sequences of at most ``window`` tokens.

    One row per piece: the document, where in it the piece starts, its length and
    checksum, and the sequence and offset it lies at. Null and empty texts give one
    piece with ``end_id`` alone; repeated rows are packed once each; other columns are
    ignored; an empty table gives no piece.
    """
    pieces = materialize(token_pieces(docs, vocabulary_file, window, end_id, doc_id, text))
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        where, offsets = best_fit_decreasing(group["length"].to_numpy(), window)
        sequence = (group["group"].to_numpy() << 32) + where
        placed = group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))
        return placed.drop_columns("group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, PIECES + ", sequence_id long, offset long")
