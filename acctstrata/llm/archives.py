"""Reading web archives (WARC files, compressed or not) into one row for each record.

Spark's text reader unpacks the files and cuts them where a record starts. A page may hold
such a start itself, so each record is then measured against its own length, and pieces
that belong together are joined again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

START = b"WARC/1."
SEPARATOR = b"\r\n\r\n" + START
FIELDS = ("record_type", "record_id", "target_uri", "date", "content_type", "source_headers", "payload")
NAMES = ("warc-type", "warc-record-id", "warc-target-uri", "warc-date", "content-type")
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line, which is none, is left out."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _decoded(body: bytes, content_type: str) -> str:
    charset = CHARSET.search(content_type)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def parse_record(record: bytes) -> tuple:
    """The values of ``FIELDS``; a captured HTTP message is parted into its headers and its decoded body."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    block = block[:int(length)] if length.isdecimal() else block
    kind, headers = fields.get("content-type", ""), None
    if kind.lower().startswith("application/http"):
        message, _, block = block.partition(b"\r\n\r\n")
        headers, kind = message.decode("utf-8", "replace"), _fields(message).get("content-type", "")
    return *(fields.get(name) for name in NAMES), headers, _decoded(block, kind)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archive files at ``path``, with the columns ``page_id`` and ``FIELDS``.

    ``page_id`` is a hash of the record's id. Payloads are decoded by the charset that their
    content type names, else as UTF-8; bytes that don't fit are replaced. A record that its
    file cuts short keeps what there is of it. Bodies stored in compressed or
    chunked form are not unpacked. Compressed files are read by one task each; an uncompressed one
    is split, and a page there that holds a record's start across such a border comes in two rows.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, parts, size = None, [], 0

        def ended() -> list[tuple]:
            record = SEPARATOR.join(parts)
            return [parse_record(record)] if record.strip() else []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] if rows else [pa.array([], pa.string())] * len(FIELDS), list(FIELDS))

        for batch in batches:
            rows = []
            for own, piece in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()):
                if parts and (own != file or size <= 0):
                    rows += ended()
                    parts = []
                if not parts:
                    piece = piece.removeprefix(START)
                    head, _, block = piece.partition(b"\r\n\r\n")
                    length = _fields(head).get("content-length", "")
                    size = (int(length) if length.isdecimal() else 0) - len(block)
                else:
                    size -= len(SEPARATOR) + len(piece)
                file = own
                parts.append(piece)
            yield table(rows)
        if parts:
            yield table(ended())

    pieces = spark.read.text(path, lineSep=SEPARATOR.decode()).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    records = pieces.mapInArrow(join, ", ".join(f"{name} string" for name in FIELDS))
    return records.select(F.xxhash64("record_id").alias("page_id"), *FIELDS)
