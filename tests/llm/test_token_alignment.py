"""Token alignment against a plain loop over tokens; the texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from acctstrata.llm import token_alignment
from acctstrata.llm.token_alignment import align_tokenizers, byte_tokens, piece_tokens

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = {**{chr(b): b for b in PLAIN}, **{chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PLAIN)}}


def groups_of(text, byte_level, pieces):
    """Groups of ids, found by walking along both token lists."""
    if not text:
        return []
    a, b = byte_level.encode(" " + text, add_special_tokens=False), pieces.encode(text)
    spelled_a = [bytes(LETTERS[c] for c in t) for t in a.tokens]
    names = map(pieces.id_to_piece, b)
    spelled_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if {b"".join(spelled_a), b"".join(spelled_b)} != {(" " + text).encode()}:
        return []
    found, i, j = [], 0, 0
    while i < len(a.ids):
        ends, left, right = [0, 0], [], []
        while not left or ends[0] != ends[1]:
            if ends[0] <= ends[1]:
                ends[0] += len(spelled_a[i])
                left.append(a.ids[i])
                i += 1
            else:
                ends[1] += len(spelled_b[j])
                right.append(b[j])
                j += 1
        found.append((left, right))
    return found


def expected(texts):
    byte_level, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    groups = [groups_of(t, byte_level, pieces) for t in texts]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for g in groups]
    documents = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), count in documents.items():
        most[x] = max(most[x], count)
    for i, (g, found) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in g)
        yield (i, sum(len(left) for left, _ in g), sum(len(right) for _, right in g), len(g), sum(found.values()),
               sum(n for pair, n in found.items() if documents[pair] == most[pair[0]]), sum(n * documents[pair] for pair, n in found.items()),
               hashlib.sha256(written.encode()).hexdigest() if g else "")


@pytest.fixture()
def texts():
    chance = random.Random(3)
    parts = ["the", " the", "  ", "\n\n", "Wörter", "===", "========", "12345", "'s", "中文", "🙂", "é", "<|endoftext|>", "<s>", ".", ", ", "aaaa", "\t", "été"]
    odd = [None, "", " ", "a▁b", "  two  blanks ", "<0x41>", "x" * 3000, "\x00", "the the the"]
    return odd + ["".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(150)]


@pytest.mark.parametrize("pairs", [1_000_000, 0])
def test_alignment_equals_a_plain_walk(spark, texts, monkeypatch, pairs):
    """Also with counts that are too many to broadcast."""
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", pairs)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as a", "2 as links", "3 as row")
    found = sorted(tuple(r) for r in align_tokenizers(docs.repartition(3), BYTES, PIECES).collect())
    assert found == list(expected(texts))


def test_repeated_rows_and_an_empty_table(spark):
    twice = spark.createDataFrame([(1, "one two"), (1, "one two")], "doc_id long, text string")
    rows = align_tokenizers(twice, BYTES, PIECES).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
    assert align_tokenizers(twice.limit(0), BYTES, PIECES).count() == 0


def test_very_long_runs_are_encoded_whole():
    a, b = byte_tokens(BYTES), piece_tokens(PIECES)
    sizes, _ = token_alignment.align([" " * 300_000 + "x", "y" * 300_000], a, b)
    assert sizes["n_a"].to_pylist()[0] == 300_001 and min(sizes["n_links"].to_pylist()) > 0
