"""The language model: held-out accuracy, code-switched text, odd rows."""

import os

import pytest

from courtside.llm import language, queries


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def field(spark, data_dir):
    return language.fit_field(language.training_passages(spark.read.parquet(f"{data_dir}/documents.parquet")))


def test_held_out_accuracy(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    rows = queries.language_labels(spark, data_dir).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_words_of_a_code_switched_text(spark, data_dir, field):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("length(text) > 400")
    parts = [(lang, docs.where(f"lang = '{lang}'").orderBy("doc_id").first().text[:250].rsplit(" ", 1)[0]) for lang in ("en", "fr", "de")]
    found = language.label_words(" ".join(text for _, text in parts), field)
    truth = [lang for lang, text in parts for _ in language.label_words(text, field)]
    assert sum(a == b for (_, a), b in zip(found, truth)) >= 0.9 * len(truth)


def test_odd_texts(spark, field):
    rows = [(1, None), (2, ""), (3, "12 + 34 ... — ²"), (4, "x"), (5, "漢字"), (6, "the " * 50_000)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), field).collect()}
    assert [got[i].language for i in (1, 2, 3)] == ["und"] * 3 and all(got[i].score == 0 for i in (1, 2, 3))
    assert got[4].language in field.languages and got[5].language in field.languages and got[6].language == "en"


def test_no_labelled_rows(spark):
    none = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    field = language.fit_field(language.training_passages(none))
    assert language.identify(none, field).first().language == "und"
