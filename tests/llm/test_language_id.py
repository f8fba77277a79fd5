"""Language identification: held-out accuracy and odd texts."""

import math

import pytest

from reflexa.llm import language_id


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf001).join(labels, "doc_id").collect()
    assert len(rows) == labels.count()
    tested = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == r.lang for r in tested) / len(tested) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.rejected for r in rows) <= 0.002 * len(rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [("the cat and the dog are in the house", "en"), ("where is the other one of them", "en"), ("le chat et le chien sont dans la maison", "fr"),
            ("où est donc l'autre de ces deux", "fr"), (None, "de"), ("nobody knows", None)]
    return language_id.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_odd_texts(spark, model):
    texts = ["the dog is there", "le chien est là", None, "", "123 -- !", "é", "١٢٣", "THE HOUSE" * 50_000, "the dog is there"]
    documents = spark.createDataFrame([(i, t, 9.5, "x") for i, t in enumerate(texts)], "doc_id long, text string, score double, `odd name` string")
    got = {r.doc_id: r for r in language_id.identify(documents, model).collect()}
    assert len(got) == len(texts)
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 6, 7, 8)] == ["en", "fr", "und", "und", "und", "und", "en", "en"]
    assert got[5].lang_pred in ("en", "fr")
    assert got[2].score == 0 and got[2].rejected and not got[0].rejected


def test_sample_is_bounded_when_texts_have_many_copies(spark):
    rows = [(300 * t + k, f"text number {'abcdefghij'[t] * 3} and more", "en") for t in range(10) for k in range(300)]
    for columns in (["doc_id", "text", "lang"], ["text", "lang"]):
        model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string").select(columns), 150)
        # a feature that no text has weighs log(1 + texts) + 0.1
        assert 100 < math.exp(model.weights.max() - 0.1) - 1 < 200


def test_empty_tables(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.identify(empty, model).count() == 0
    untrained = language_id.fit(empty)
    assert language_id.identify(spark.createDataFrame([(1, "word")], "doc_id long, text string"), untrained).first().lang_pred == "und"
