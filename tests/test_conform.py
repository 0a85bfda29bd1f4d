"""Conformed staging records: against SQL on the tables, and case by case on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sqlcheck import assert_same_rows
from tillroll import catalog, jobs
from tillroll.plans import conform
from tillroll.schema import staging_schema
from tillroll.sources.staging import read_staging


def _records(spark, rows):
    """Made-up staging rows; columns that a row doesn't name are NULL."""
    names = staging_schema().fieldNames()
    base = {"source_file": "a.csv", "received_at": dt.datetime(2024, 1, 1)}
    return spark.createDataFrame([tuple((base | {"id": i} | row).get(n) for n in names)
                                  for i, row in enumerate(rows)], staging_schema())


def test_conformed_staging_matches_sql(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_same_rows(catalog.job_conform_staging(spark, folder), conform.CONFORMED_STAGING_SQL, folder)


def test_rows_and_revenue_stay(spark, sf0001):
    totals = [F.count(F.lit(1)), F.sum("sale_total_price")]
    assert (catalog.job_conform_staging(spark, sf0001).agg(*totals).first()
            == catalog.staging_latest_records(spark, sf0001).agg(*totals).first())


def test_every_known_date_form_is_read(spark):
    known = {"5/14/2021": dt.date(2021, 5, 14), "5/14/21": dt.date(2021, 5, 14), "05/04/2021": dt.date(2021, 5, 4),
             "2021-5-14": dt.date(2021, 5, 14), "14.5.2021": dt.date(2021, 5, 14), " 5/14/2021\n": dt.date(2021, 5, 14),
             "2/30/2021": None, "2021-02-29": None, "14/5/2021": None, "14.5.21": None, "n/a": None, " ": None,
             "5/14/2021 10:00": None, None: None}
    out = conform.tidy_records(_records(spark, [{"sale_date": text} for text in known]))
    assert [r.sale_date for r in out.orderBy("id").collect()] == list(known.values())


def test_spelling_of_most_rows_wins_in_each_column(spark, tmp_path):
    rows = [{"customer_country": c, "store_country": s} for c, s in [
        ("France", "FRANCE"), (" France ", "FRANCE"), ("FRANCE", "France"),
        ("peru", "　"), ("Peru", None), ("Åland", "peru"), ("åland\t", None)]]
    out = jobs.conform_staging(_records(spark, rows), str(tmp_path / "out")).orderBy("id").collect()
    assert [r.customer_country for r in out] == ["France"] * 3 + ["Peru"] * 2 + ["Åland"] * 2
    assert [r.store_country for r in out] == ["FRANCE"] * 3 + [None, None, "peru", None]


def test_no_records_give_an_empty_table(spark, odd, tmp_path):
    out = jobs.conform_staging(read_staging(spark, odd).limit(0), str(tmp_path / "out"))
    assert out.count() == 0 and len(out.columns) == 52
