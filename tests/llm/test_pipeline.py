"""The stages in order: columns, decisions that take effect, odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_known_languages


def test_stages_on_odd_rows(spark, sf0001, tmp_path):
    """The rows are made up for the test: copies, junk, a benchmark passage, nulls."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first().text
    first = docs.where("length(text) > 2000").orderBy("doc_id").first()
    odd = [(900, first.text, "en", "x", 1), (901, None, None, None, None), (902, "12 34", "en", "x", 5),
           (903, item, "en", "x", 1), (None, None, "en", None, None), (904, "", "fr", "x", 0),
           (905, first.text + " one more word", "en", "x", 1)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    columns = docs.columns
    kept = []
    for i, (_, stage) in enumerate(STAGES):
        path = str(tmp_path / str(i))
        stage(spark, docs, sf0001).write.parquet(path)
        docs = spark.read.parquet(path)
        if i < len(STAGES) - 1:
            assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert {900, 903, 905} <= kept[0] and not {901, 902, 904, None} & kept[0]
    assert 900 not in kept[2]
    assert 903 not in kept[3]
    assert kept[4] == kept[3] and len(kept[4]) > 100
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in STAGES:
        assert stage(spark, empty, sf0001).count() == 0


def test_only_unknown_languages_go(spark, sf001):
    """Spanish is made an unknown language for the test; the short texts are made up."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known = docs.where("lang <> 'es'")
    short = spark.createDataFrame([(-1, "No", None, "x", 2), (-2, "a", None, "x", 1), (-3, "Of an", None, "x", 5)], docs.schema)
    unknown = docs.where("lang = 'es' and length(text) > 500").withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(spark, known.unionByName(short).unionByName(unknown), sf001).select("doc_id")
    assert known.unionByName(short).join(kept, "doc_id", "left_anti").count() == 0
    assert unknown.count() > 50 and unknown.join(kept, "doc_id").count() == 0
