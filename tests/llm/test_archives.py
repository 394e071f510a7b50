"""Reading archives whose records are made up for the test."""

import gzip
import os

from acctstrata.llm.archives import read_archive
from acctstrata.llm.warc import derive_records, write_archive


def record(number, body, kind="text/html", version=b"1.0"):
    message = b"HTTP/1.1 200 OK\r\nContent-Type: " + kind.encode() + b"\r\n\r\n" + body
    head = (f"WARC-Type: response\r\nWARC-Record-ID: <urn:test:{number}>\r\nwarc-target-uri: http://a.example/{number}\r\n"
            f"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(message)}\r\n\r\n")
    return b"WARC/" + version + b"\r\n" + head.encode() + message + b"\r\n\r\n"


def test_records_come_back_whole(spark, scratch):
    bodies = ["<p>Grüße 😀".encode(), "<p>Grüße".encode("latin-1"), b"", b"<pre>x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nWARC/1.1 y</pre>",
              b"\r\n\r\n", b"<p>" + b"word " * 100_000, bytes(range(256))]
    kinds = ["text/html", "text/html; charset=ISO-8859-1", "text/html", "text/html", "text/html; charset=none-such", "text/html", "image/x; charset=latin-1"]
    records = [record(i, b, k) for i, (b, k) in enumerate(zip(bodies, kinds))]
    with open(os.path.join(scratch, "one.warc.gz"), "wb") as file:
        file.writelines(map(gzip.compress, records))
    with open(os.path.join(scratch, "two.warc"), "wb") as file:
        file.write(record(8, b"first", version=b"1.1") + record(9, b"cut short" * 9)[:-20])
    with open(os.path.join(scratch, "zero.warc"), "wb"):
        pass
    rows = {r["target_uri"].rpartition("/")[2]: r for r in read_archive(spark, scratch).collect()}
    assert sorted(rows) == list("012345689")
    for i, (body, charset) in enumerate(zip(bodies, ("utf-8", "latin-1", "utf-8", "utf-8", "utf-8", "utf-8", "latin-1"))):
        assert rows[str(i)]["payload"] == body.decode(charset), i
    assert rows["8"]["payload"] == "first" and rows["9"]["payload"].startswith("cut short")
    assert rows["0"]["record_id"] == "<urn:test:0>" and rows["0"]["source_headers"].startswith("HTTP/1.1 200 OK")
    derived = derive_records(read_archive(spark, scratch), url="target_uri", payload="payload", headers="source_headers", record_id="record_id")
    texts = {r["refers_to"]: r["content"] for r in derived.where("record_type = 'conversion'").collect()}
    assert len(texts) == 9 and texts["<urn:test:1>"] == "Grüße"


def test_written_archives_can_be_read(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>One</p>\n\n<p>Two"), (2, None, None)], "page_id long, url string, html string")
    records = derive_records(pages)
    write_archive(records, f"{scratch}/out", "2024-01-01T00:00:00Z")
    found = read_archive(spark, f"{scratch}/out").select("record_type", "record_id", "target_uri", "payload").collect()
    assert sorted(map(str, found)) == sorted(map(str, records.selectExpr("record_type", "record_id", "target_uri", "content payload").collect()))
