"""Metadata and plain-text records derived from captured web responses.

Every response yields a ``metadata`` record (title, description, language, links and
the response's own headers as JSON) and a ``conversion`` record with the page's text.
Both name the response in ``refers_to`` and carry its target uri, headers and payload
digest, so either record can be traced back without the response at hand.
"""

from __future__ import annotations

import base64
import hashlib
import html as entities
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = (
    "page_id long, record_type string, record_id string, refers_to string, target_uri string, content_type string, "
    "source_headers string, payload_digest string, block_digest string, content_length long, content string"
)
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")

#: A tag with its attributes, whose quoted values may hold any sign; or the start of a comment or declaration.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<(!--)|<[!?][^<>]*+>""")
ATTRIBUTE = r"""(?<![\w-]){}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
HREF, LANG = (re.compile(ATTRIBUTE.format(name), re.I) for name in ("href", "lang"))
#: Elements whose content is no text, those that start a new line, and cells, which a blank sets apart.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")}
BLOCKS = frozenset("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table article section header footer nav pre blockquote hr dt dd".split())
CELLS = frozenset(("td", "th", "option"))
TITLE_END = re.compile("</title|<", re.I)
BLANKS, LINES = re.compile(r"[^\S\n]+"), re.compile(r" ?\n\s*")


class Page:
    """A page's text, title, language and links, read in one pass from left to right.

    The text is what a reader sees: no markup, scripts or comments, and one line for each
    block. The head lasts to its end tag or, as that may be left out, to the body's start
    tag; a page with neither keeps its whole text.
    """

    def __init__(self, page: str):
        self.title, self.language, self.links = None, None, []
        parts, at, head = [], 0, None
        while tag := TAG.search(page, at):
            parts.append(page[at:tag.start()])
            at = tag.end()
            closing, name = tag[1], (tag[2] or "").lower()
            if tag[4]:
                at = page.find("-->", at) + 3
                parts.append(" ")
                if at < 3:
                    at = len(page)
            elif name in HIDDEN and not closing:
                end = HIDDEN[name].search(page, at)
                at = end.end() if end else len(page)
                parts.append(" ")
            elif name == "title" and not closing:
                end = TITLE_END.search(page, at)
                content = page[at:end.start() if end else len(page)]
                self.title = entities.unescape(content).strip() if self.title is None else self.title
                at += len(content)
                parts.append(" ")
            elif name == "head" and not closing:
                head = len(parts) if head is None else head
            elif head and (name == "head" or name == "body" and not closing):
                parts[head:] = " "
                head = 0
            elif name in BLOCKS:
                parts.append("\n")
            elif name in CELLS:
                parts.append(" ")
            elif name == "a" and not closing and (link := HREF.search(tag[3])):
                self.links.append(entities.unescape(link[1] or link[2] or link[3] or ""))
            elif name == "html" and self.language is None and (language := LANG.search(tag[3])):
                self.language = language[1] or language[2] or language[3]
        parts.append(page[at:])
        self.text = LINES.sub("\n", BLANKS.sub(" ", entities.unescape("".join(parts)))).strip()


def digest(content: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as archive records carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response_id(page_id: int | None, url: str | None, payload: str) -> str:
    """The record id of a response that comes without one, the same in every run."""
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{page_id} {url} {payload}')}>"


def _utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _records(page_id: int | None, url: str | None, page: str, headers: str | None, own_id: str | None) -> Iterator[tuple]:
    payload = digest(_utf8(page))
    source = own_id or response_id(page_id, url, payload)
    read = Page(page)
    envelope = {"title": read.title, "language": read.language, "payload_length": len(_utf8(page)), "links": read.links}
    contents = (("metadata", "application/json", json.dumps(envelope, ensure_ascii=False)),
                ("conversion", "text/plain", read.text))
    for kind, content_type, content in contents:
        block = _utf8(content)
        own = f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{source} {kind}')}>"
        yield page_id, kind, own, source, url, content_type, headers, payload, digest(block), len(block), content


def derive_records(responses: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   headers: str | None = None, record_id: str | None = None) -> DataFrame:
    """Two linked records for every row of ``responses``.

    ``headers`` and ``record_id`` name columns with the response's header text and own
    id, if it has them. A null or empty payload gives an empty text; a null url stays
    null; repeated rows give equal records; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [pa.int64() if field.endswith("long") else pa.string() for field in RECORD.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [r for row in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)) for r in _records(*row)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    blank = F.lit(None).cast("string")
    return responses.select(
        F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("page"),
        F.col(headers).alias("headers") if headers else blank.alias("headers"),
        F.col(record_id).alias("own") if record_id else blank.alias("own"),
    ).mapInArrow(run, RECORD)


def write_archive(records: DataFrame, path: str, date: str) -> None:
    """Write records as compressed archive files, one for each partition; ``date`` is their creation time.

    A record ends with two line ends, which the text writer puts between rows.
    """
    def line(name: str, value) -> F.Column:
        return F.when(F.col(value).isNotNull(), F.concat(F.lit(f"{name}: "), F.regexp_replace(F.col(value).cast("string"), r"[\r\n]+", " "), F.lit("\r\n"))).otherwise("")

    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", "record_type"), line("WARC-Record-ID", "record_id"),
        F.lit(f"WARC-Date: {date}\r\n"), line("WARC-Refers-To", "refers_to"), line("WARC-Target-URI", "target_uri"),
        line("WARC-Source-Payload-Digest", "payload_digest"), line("WARC-Source-Headers", "source_headers"),
        line("WARC-Block-Digest", "block_digest"), line("Content-Type", "content_type"), line("Content-Length", "content_length"),
    )
    record = records.select(F.concat(head, F.lit("\r\n"), F.col("content")).alias("value"))
    record.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
