"""Every stage of the corpus pipeline on small and odd documents, all made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count int, language string, component_id long"


def documents(spark, texts, lang="en"):
    rows = [(i, t, lang, f"src{(i or 0) % 3}", len(t or ""), 1, "x", 2) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def docs(spark):
    words = "amber birch cedar delta ember fjord grove heron inlet jetty knoll lemon maple north ocean pearl quartz river stone tulip".split()
    texts = [(i, " ".join(random.Random(i).choices(words, k=40))) for i in range(30)]
    return documents(spark, [*texts, (30, None), (31, ""), (32, texts[3][1]), (4, "quite another text that shares its id with a neighbour " * 4),
                             texts[5], (None, "a text that has no id but words of its own " * 3), (33, "mail ann@example.org " + texts[9][1][::-1])])


def test_stages_keep_their_columns_on_odd_and_empty_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").schema.names == docs.schema.names
        assert stage(spark, docs.limit(0), "").count() == 0
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() >= docs.count()
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_near_duplicates_are_told_by_id_and_text(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    texts = [r.text for r in kept]
    assert sum(r.doc_id == 4 for r in kept) == 2 and sum(r.doc_id is None for r in kept) == 1
    assert len(texts) == len(set(texts)) and sum(r.doc_id == 5 for r in kept) == 1 and sum(r.doc_id in (3, 32) for r in kept) == 1


def test_an_unlabelled_corpus_is_kept(spark, docs):
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars", "count", "language", "component_id")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == docs.count() - 2


def test_personal_data_is_masked_in_place(spark, docs):
    masked = {r.doc_id: r for r in corpus_pipeline.mask_private_data(spark, docs.where("doc_id in (30, 33)"), "").collect()}
    assert masked[30].text is None and "ann@example.org" not in masked[33].text and masked[33].n_chars == len(masked[33].text)
