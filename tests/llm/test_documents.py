"""Operators on whole documents against brute force, exact round trips and held-out accuracy."""

import gzip
import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from acctstrata.llm import jobs, languages, mixing, packing, simhash, warc

SCHEMA = "doc_id long, text string, lang string, source string, length int, node int, size string"


def documents(spark, texts, sources=("a",)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], 1, 2, "x") for i, t in enumerate(texts)], SCHEMA)


def test_packing_holds_every_token_once(spark):
    rnd = random.Random(3)
    texts = [None, "", "It's ÉTÉ x²½ 12 <|endoftext|> ΑΣ\ttab 😀!?", "a" * 3000] + [
        " ".join(rnd.choice(["Word,", "other", "naïve", "x1"]) for _ in range(rnd.randint(1, 300))) for _ in range(200)]
    docs = documents(spark, texts)
    tokenizer = Tokenizer.from_file(jobs.vocabulary_file())
    rows = packing.pack_documents(docs, jobs.vocabulary_file(), window=128).collect()
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(texts)}
    for r in rows:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["doc_tokens"] == len(ids[r["doc_id"]]) and r["ids_crc32"] == zlib.crc32(piece.tobytes())
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128
    assert sum(r["length"] for r in rows) > 0.97 * 128 * len(sequences)
    assert packing.pack_documents(docs.limit(0), jobs.vocabulary_file()).count() == 0


def test_best_fit_takes_the_tightest_window():
    lengths = np.array(sorted(np.random.default_rng(5).integers(1, 100, 400), reverse=True))
    where, offsets = packing.best_fit_decreasing(lengths, 100)
    room = []
    for length, window, offset in zip(lengths, where, offsets):
        fits = [r for r in room if r >= length]
        if fits:
            assert room[window] == min(fits)
        else:
            assert window == len(room)
            room.append(100)
        assert offset == 100 - room[window]
        room[window] -= length


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(4)
    texts = [None, ""] + ["w " * rnd.randint(1, 400) for _ in range(1500)]
    docs = documents(spark, texts, ["a"] * 12 + ["b", None, "c"])
    planned = mixing.plan_mix(docs, shards=4)
    rows = mixing.mix_report(planned).collect()
    assert len(rows) == len(texts) and all(r["taken"] <= 3 * r["size"] for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= max(5, 0.01 * target)
    assert sorted(map(tuple, mixing.mix_report(mixing.plan_mix(docs, shards=4)).collect())) == sorted(map(tuple, rows))
    mixed = mixing.mixed_documents(planned, 4)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["shards"]) for r in rows)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_targets_share_the_excess_again():
    targets = mixing.water_filled_targets(np.array([10, 100, 1000]), np.array([1.0, 2.0, 3.0]), 3)
    assert targets.tolist() == [30, 300, 780]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rnd = random.Random(6)
    base = [f"Wörd{i}" for i in range(300)]
    texts = [None, "", "One", "one TWO", "É a b", "same text here"] + ["same text here"] * 40
    for _ in range(120):
        words = list(base)
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(300)] = "changed"
        texts.append(" ".join(words))
    rows = sorted(simhash.near_duplicates(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    prints = [plain_fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in rows] == [format(p, "016x") for p in prints]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [min(roots[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [r["component_id"] for r in rows] == roots
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_archive_files_hold_the_derived_records(spark, scratch):
    page = ("<html lang='fr'><head><title>A &amp; B</title></head><body><script>x<1</script><p>Été<br>b &lt; c</p>"
            "<a href='/x?a=1&amp;b=2'>l</a>\r\n\r\nWARC/1.1<!-- no --></body></html>")
    pages = spark.createDataFrame([(1, "http://a.b/c", page, "x"), (2, None, None, None)], "page_id long, url string, html string, content string")
    records = warc.derive_records(pages)
    rows = {(r["page_id"], r["record_type"]): r for r in records.collect()}
    assert rows[1, "conversion"]["content"] == "Été\nb < c\nl\nWARC/1.1"
    assert '"title": "A & B"' in rows[1, "metadata"]["content"] and "/x?a=1&b=2" in rows[1, "metadata"]["content"]
    assert rows[2, "conversion"]["content"] == "" and len({r["refers_to"] for r in rows.values()}) == 2
    folder = os.path.join(scratch, "archive")
    warc.write_archive(records, folder, "2024-01-01T00:00:00Z")
    read = {}
    for file in Path(folder).glob("*.gz"):
        raw = gzip.decompress(file.read_bytes())
        while raw:
            head, _, rest = raw.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            length = int(fields["Content-Length"])
            assert rest[length:length + 4] == b"\r\n\r\n" and warc.digest(rest[:length]) == fields["WARC-Block-Digest"]
            read[fields["WARC-Record-ID"]] = rest[:length].decode()
            raw = rest[length + 4:]
    assert read == {r["record_id"]: r["content"] for r in rows.values()}


def test_text_of_pages_whose_head_has_no_end_tag():
    head = "<html><head><title>T</title><style>p {}</style><script>'<body>'</script>"
    for end in ("", "<body>", "</head>", "</head><body>"):
        assert warc.Page(f"{head}{end}<p>Hello world</p>").text == "Hello world"
    assert warc.Page("<!-- <head> --><title>T</title><header>Top</header><p>Hello").text == "Top\nHello"
    assert warc.Page("<head><title>T</title></head><body>Hello").text == "Hello"


def test_cells_stay_apart_and_quoted_values_are_no_text():
    table = warc.Page('<table><tr><th>Name<th>Age</tr><tr><td>Ann</td><td>7</td></tr></table><p title="a > b">Hello</p> 1 < 2')
    assert table.text == "Name Age\nAnn 7\nHello\n1 < 2"
    page = warc.Page("<html data-lang=x lang=de><a class='>' href='/a'>x</a><a data-href=no>y</a><a href=b>z</a><title>One</title><title>Two</title>")
    assert (page.language, page.links, page.title) == ("de", ["/a", "b"], "One")


@pytest.mark.parametrize("piece", ["<a ", "<title>", "<script>", "<!--", "<a href='", '<a x="', "<", "<head>", "<p title='\"", "</"])
def test_a_megabyte_of_unclosed_tags_takes_no_time(piece):
    begun = time.process_time()
    warc.Page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - begun < 3


def test_languages_are_told_apart_on_held_out_documents(spark, data_dir):
    judged = jobs.document_languages(spark, f"{data_dir}/sf0.01")
    rows = judged.join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = rows.where("held_out and lang is not null").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("hit"))
    assert held.agg(F.avg("hit")).first()[0] > 0.97
    odd = documents(spark, [None, "", "123 !?", "The " * 100000])
    found = {r["doc_id"]: r for r in languages.identify_languages(odd, odd).collect()}
    assert [found[i]["_language"] for i in range(4)] == ["und", "und", "und", "en"] and not found[2]["_accepted"]
    unlabelled = languages.identify_languages(odd, odd.limit(0)).collect()
    assert {r["_language"] for r in unlabelled} == {"und"} and [r["doc_id"] for r in unlabelled if r["_accepted"]] == [3]
    clash = odd.selectExpr("*", "1 as count", "2 as language", "3 as id")
    assert [r["_language"] for r in languages.identify_languages(clash, clash).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]


def test_every_language_is_learned(spark):
    letters = [chr(0x4E00 + i) for i in range(230)]
    rows = [(i * 8 + j, letter * (5 + j), f"l{i}") for i, letter in enumerate(letters) for j in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {language for _, language in languages.labelled_sample(docs, "text", "lang", "doc_id")} == {r[2] for r in rows}
