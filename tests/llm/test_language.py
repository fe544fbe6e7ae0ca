"""Language identification: held-out accuracy and texts without letters."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pricelens.llm.language import (fit_language_model, identify_languages, language_job, learned_languages,
                                    sampled_rows, with_known_language)


def test_held_out_accuracy(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    truth = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang")
    row = (language_job(spark, folder).filter("held_out").join(truth, "doc_id")
           .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first())
    assert row[0] > 0.97 and 0 <= row[1] <= row[2] <= 1


def test_odd_texts(spark, no_documents):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "12 %", None),
            (5, "", "fr"), (6, "the dog", None), (6, "le chien", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(docs, epochs=50)
    got = sorted((r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect())
    assert got == [(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "fr")]
    assert sorted(r.doc_id for r in with_known_language(docs, model).collect()) == [1, 2, 6, 6]
    none = learned_languages(no_documents)
    assert {r.lang_pred for r in identify_languages(docs, none).collect()} == {"und"}
    assert identify_languages(no_documents, model).count() == 0


def test_texts_in_other_languages_are_left_out(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/documents.parquet")
    whole = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    for other in ("de", "es"):
        model = learned_languages(docs.filter(F.col("lang") != other))
        kept = {r.lang: r["count"] for r in with_known_language(docs, model).groupBy("lang").count().collect()}
        assert kept.pop(other, 0) < 0.05 * whole[other]
        assert all(n > 0.999 * whole[lang] for lang, n in kept.items()) and len(kept) == 3


def test_the_sample_is_bounded_and_without_copies(spark):
    rows = [(f"text {chr(97 + i) * 3} number", "en") for i in range(26)] * 20
    sample = sampled_rows(spark.createDataFrame(rows, "text string, lang string"), 15).collect()
    assert 5 < len(sample) <= 15 and len({bytes(r.codes) for r in sample}) == len(sample)


def test_emoji_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "\U0001F600 \U0001F680", None), (3, "\U00010330", None)],
                                 "doc_id bigint, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit_language_model(docs)).collect()}
    assert got == {1: "en", 2: "und", 3: "en"}
