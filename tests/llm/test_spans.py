"""Personal data and secrets against plain regular expressions. All identifiers here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from acctstrata.llm.personal_data import find_personal_data, mask_personal_data, personal_data_report
from acctstrata.llm.secrets import find_secrets, secrets_report
from acctstrata.llm.spans import replace_spans

SCHEMA = "doc_id long, text string, source string, spans string, key int"
TEXTS = [
    None, "", "no data here", "write é.x a.b@c.org, or x@y, or 😀 z@q.r.st.",
    "1.2.3.4 and 256.1.1.1 and 1.2.3.4.5.6.7.8 and 007.0.0.0", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
    "+1 (555) 123-4567 +12 +1234567890123456", "a" * 20000 + "@", "1" * 20000, "a.b@c.org " * 300,
]


def expected(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_fixed_patterns_match_plain_expressions(spark):
    texts = [t for t in TEXTS if t is None or len(t) < 20000 or "@" not in t]
    docs = spark.createDataFrame([(i, t, "s", "x", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    rows = {r["doc_id"]: r for r in personal_data_report(find_personal_data(docs)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        if text in texts:
            assert rows[i]["spans"] == expected(text or ""), text
            assert rows[i]["base_sha256"] == hashlib.sha256(rows[i]["spans"].encode()).hexdigest()


def test_context_reveals_identifiers_that_no_pattern_knows(spark):
    seeds = [(i, f"please call me at +1 (555) 010-{1000 + i} soon", "s", "x", 1) for i in range(12)]
    docs = spark.createDataFrame([*seeds, (99, "please call me at 555-0199-22 soon", "s", "x", 1),
                                  (98, "order number is 555-0199-33 today", "s", "x", 1)], SCHEMA)
    found = find_personal_data(docs)
    rows = {r["doc_id"]: r["spans"] for r in personal_data_report(found).collect()}
    assert rows[99] == "phone:18:29" and rows[98] == ""
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs, found).collect()}
    assert masked[99] == "please call me at <phone> soon" and masked[0] == "please call me at <phone> soon"
    assert masked[98] == "order number is 555-0199-33 today"


def test_context_reveals_as_many_unknown_identifiers_as_known_ones(spark):
    texts = [f"please call me at +1 (555) 010-{1000 + i} soon" for i in range(12)]
    texts += [f"please call me at 555-01{10 + i}-22 soon" for i in range(12)]
    texts += [f"last changed on +1 (555) 020-{1000 + i} again" for i in range(6)]
    texts += [f"last changed on 2024-03-{10 + i} again" for i in range(6)] + ["last changed on 555-0177-22 again"]
    docs = spark.createDataFrame([(i, t, "s", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = {r["doc_id"]: r["spans"] for r in personal_data_report(find_personal_data(docs)).collect()}
    assert all(rows[i] == "phone:18:29" for i in range(12, 24))
    assert all(rows[i] == "" for i in range(30, 37))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a.b@c.org", "s", "x", 1)] * 3 + [(1, "other", "s", "x", 1), (None, "q@r.st", None, None, None)], SCHEMA)
    found = find_personal_data(docs)
    assert sorted(r["spans"] for r in personal_data_report(found).collect()) == ["", "email:0:6"] + ["email:0:9"] * 3
    assert mask_personal_data(docs, found).count() == 5
    assert find_personal_data(docs.limit(0)).count() == 0 and find_secrets(docs.limit(0)).count() == 0


def test_ownership_separates_examples_from_live_secrets(spark):
    token = "Zx9Kq2Lw8Rt5Yb3Nv7Mc1"
    copied = [(i, 'password = "example-1234"', f"owner{i}", "x", 1) for i in range(4)]
    docs = spark.createDataFrame([*copied, (10, f"use {token} now", "owner1", "x", 1), (11, 'API_KEY: "live.5678abc"', "owner2", "x", 1),
                                  (12, "AKIA" + "A1" * 8 + " " + "0af9" * 9, None, "x", 1), (13, None, None, None, None)], SCHEMA)
    rows = {r["doc_id"]: r for r in secrets_report(find_secrets(docs)).collect()}
    assert rows[0]["n_example"] == 1 and rows[0]["n_live"] == 0 and rows[0]["n_assign"] == 1
    assert rows[10]["spans"] == "token:4:25" and rows[10]["n_live"] == 1
    assert rows[11]["n_live"] == 1 and rows[12]["n_access"] == 1 and rows[12]["n_hex"] == 1 and rows[13]["spans"] == ""


def plain_secrets(text):
    """The fixed patterns of secrets as plain expressions, for texts made up for the test."""
    patterns = {
        "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
                   r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": ("(AKIA[A-Z0-9]+)", 16), "hex": ("([0-9a-f]+)", 32)}
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, size)) in enumerate(patterns.items())
             for m in re.finditer(pattern, text or "") if len(m[1]) >= size]
    return ",".join(span for _, _, span in sorted(found))


def test_fixed_secret_patterns_equal_plain_expressions(spark):
    chance = random.Random(8)
    parts = ["password", "PassWD", "api_key", "APIKEY", "token", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "x", "é", "hunter2-", "_", "\n"]
    texts = [None, "", *("".join(chance.choices(parts, k=chance.randint(1, 40))) for _ in range(600)), "AKIA" + "A1" * 8 + " " + "token=abcdefgh " * 1500]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = secrets_report(find_secrets(docs)).select("doc_id", "base_sha256").collect()
    assert {r.doc_id: r.base_sha256 for r in rows} == {i: hashlib.sha256(plain_secrets(t).encode()).hexdigest() for i, t in enumerate(texts)}


def test_replaced_spans_equal_plain_slicing_over_many_chunks(spark):
    chance = random.Random(5)
    texts = ["".join(chance.choice("aé😀 b") for _ in range(n)) for n in (0, 7, 900, 30_000)]
    rows = []
    for text in texts:
        starts = sorted(chance.randrange(len(text)) for _ in range(len(text) // 3))
        rows.append((text, [(at, min(len(text), at + chance.randrange(1, 9)), chance.choice("xy")) for at in starts]))
    docs = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int,kind:string>>")
    found = dict(docs.select("text", replace_spans("text", "spans", lambda kind: F.concat(F.lit("<"), kind, F.lit(">")))).collect())
    for text, spans in rows:
        parts, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                parts.append(f"{text[at:start]}<{kind}>")
            at = max(at, end)
        assert found[text] == "".join(parts) + text[at:]
