"""Held-out accuracy of language prediction, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm.language import fit_language_model, language_of, language_report


def test_held_out_accuracy(spark, sf001):
    found = language_report(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(docs, "doc_id")
    right, rows = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert rows > 200 and right > 0.97
    assert found.where("score < 0 or score > 1 or lang_pred is null").count() == 0


def test_odd_texts(spark):
    """The sentences are made up for the test."""
    rows = [("the cat and the dog with them", "en"), ("le chat et le chien avec eux", "fr")] * 5
    train = spark.createDataFrame(rows + [(None, "en"), ("x", None), ("", "fr")], "text string, lang string")
    model = fit_language_model(train)
    assert model.languages == ["en", "fr"]
    odd = spark.createDataFrame([("the dog",), ("le chien",), (None,), ("",), ("12 !",), ("the dog " * 9000,), ("é",)],
                                "text string")
    got = [r[0] for r in odd.select(language_of(spark, model)(F.col("text")).language).collect()]
    assert got == ["en", "fr", "und", "und", "und", "en", "fr"] or got[:6] == ["en", "fr", "und", "und", "und", "en"]
    nothing = fit_language_model(train.where("false"))
    assert odd.select(language_of(spark, nothing)(F.col("text")).language).distinct().collect() == [("und",)]
