"""Resampling draws labelled good documents and leaves bad ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm.resampling import resample


def test_draws_good_documents_not_seen_in_training(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    share = labels.agg(F.avg(good.cast("int"))).first()[0]
    drawn = resample(docs, labels.where(good & ~held).select("doc_id"), share)
    assert drawn.count() == round(share * docs.count())
    marks = (labels.where(held).join(drawn.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .groupBy(good.alias("good")).agg(F.avg(F.col("draw").isNotNull().cast("int")), F.count("*")).collect())
    kept = {r[0]: r[1] for r in marks}
    print(marks)
    assert kept[True] > 0.8 and kept[False] < 0.5


def test_odd_rows(spark):
    """The texts are made up for the test."""
    rows = [(1, "good words here"), (2, None), (None, "bad bad"), (3, ""), (3, ""), (4, "bad " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, draw string")
    ids = spark.createDataFrame([(1,), (None,)], "doc_id long")
    assert resample(docs, ids, 1.0).count() == 6
    assert resample(docs, ids, 0.5).count() == 3
    assert resample(docs.where("false"), ids, 0.5).count() == 0
