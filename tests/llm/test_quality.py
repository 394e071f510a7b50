"""The quality classifier on held-out labels, and its word vectors against a plain sum."""

import numpy as np
import pytest

from acctstrata.llm.jobs import document_quality
from acctstrata.llm.quality import DIMENSIONS, ONES, WINDOW, WORDS, score_quality, word_reader, word_vectors

SCHEMA = "doc_id long, text string"


def test_held_out_documents_are_told_apart(spark, data_dir):
    scored = document_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("quality is not null")
    judged = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    right = judged.predicted == judged.quality
    assert len(judged) > 500 and right.mean() > 0.97
    assert min(right[judged.quality == q].mean() for q in (0, 1)) > 0.95
    # Calibrated: a score of so much is right about so often.
    assert abs(judged.score.mean() - judged.quality.mean()) < 0.02
    assert scored.count() == spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").count()


def test_word_vectors_equal_a_plain_sum(spark):
    texts = ["a b c a", "b!! c c", None, ""]
    read, places = word_reader(), np.random.default_rng(0).integers(0, DIMENSIONS, (WORDS, ONES))
    expected = np.zeros((WORDS, DIMENSIONS))
    for rows in map(read, texts):
        for i, word in enumerate(rows):
            for j in range(max(0, i - WINDOW), min(len(rows), i + WINDOW + 1)):
                if i != j:
                    for one in range(ONES):
                        expected[word, places[rows[j], one]] += 1 if one % 2 else -1
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1e-9)
    found = word_vectors(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], SCHEMA).repartition(3))
    assert np.allclose(found, expected, atol=1e-6)


@pytest.fixture()
def docs(spark):
    good, bad = "the cat sat on the mat and slept", "BUY!! NOW!! CHEAP!! "
    rows = [(i, (good if i % 2 else bad) * (1 + i % 3)) for i in range(200)]
    odd = [(200, None), (201, ""), (202, "BUY!! NOW!! " * 200_000), (1, good), (None, good)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_odd_rows_and_clashing_columns(spark, docs):
    labels = docs.where("doc_id < 150").selectExpr("doc_id", "if(doc_id % 2 = 1, 1, 0) as quality", "5 as label", "6 as vector")
    labels = labels.unionByName(spark.createDataFrame([(160, None, 1, 1), (None, 1, 1, 1)], "doc_id long, quality int, label int, vector int"))
    found = score_quality(docs.selectExpr("*", "1 as label", "2 as score", "3 as count"), labels).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 205 and all(0 <= s <= 1 for s in scores.values())
    assert scores[199] > 0.7 > 0.3 > scores[198] and scores[202] < 0.3 and scores[200] == scores[201]


def test_no_labels_and_no_documents(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(docs.limit(0), none).count() == 0
