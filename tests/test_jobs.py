"""Jobs: replaced output, a verified star, and a refresh from landed files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows
from tillroll import catalog, jobs
from tillroll.functions.dates import parse_mdy
from tillroll.plans import history, publish, reconcile, verify
from tillroll.plans.star import Star
from tillroll.sinks import targets
from tillroll.sinks.versions import current_version, replace_version, superseded_versions
from tillroll.sources.staging import star_scan


def _rows(df):
    plain = lambda v: round(v, 6) if isinstance(v, float) else v
    return Counter(tuple(map(plain, row)) for row in df.collect())


def test_a_new_version_replaces_the_last_complete_one(spark, tmp_path):
    place = str(tmp_path / "numbers")
    assert current_version(spark, place) is None
    for n in (1, 2):
        replace_version(spark, place, lambda root: spark.range(n).write.parquet(root))
        assert spark.read.parquet(current_version(spark, place)).count() == n
    second = current_version(spark, place)

    def fails(root):
        spark.range(3).write.parquet(root)
        raise OSError("stopped halfway")

    with pytest.raises(OSError):
        replace_version(spark, place, fails)
    assert current_version(spark, place) == second
    old = [r["path"] for r in superseded_versions(spark, place).collect()]
    assert len(old) == 1 and spark.read.parquet(old[0]).count() == 1


def test_published_tables_hold_the_rows_of_their_reports(spark, odd):
    first, again = catalog.job_publish_columnar(spark, odd), catalog.job_publish_columnar(spark, odd)
    assert _rows(first) == _rows(again)
    place = catalog.job_place(spark, odd, "published_tables")
    stored = jobs.Targets.files_under(current_version(spark, place)).columnar
    fresh = Star.from_staging(catalog.staging(spark, odd))
    for table in publish.COLUMNAR:
        assert _rows(targets.read_back(spark, stored, table.name)) == _rows(table.build(fresh)), table.name


def test_verified_star_matches_sql(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_same_rows(catalog.job_verify_star(spark, folder), verify.VERIFIED_STAR_SQL, folder)


def test_a_broken_star_fails(spark, odd, tmp_path):
    catalog.job_build_star(spark, odd)
    tables = star_scan(spark, current_version(spark, catalog.job_place(spark, odd, "star")))
    verify.verify_star(tables)
    renamed = tables["dim_stores"].withColumn("store_phone", F.when(F.col("store_id") > 1, F.col("store_phone")))
    missing = tables["dim_products"].where(F.col("product_id") % 5 != 0)
    for name, broken in (("dim_stores", renamed), ("dim_products", missing)):
        with pytest.raises(verify.BrokenStarError, match=name):
            verify.verify_star({**tables, name: broken})


def test_refresh_lists_the_months_that_changed(spark, odd):
    staged, lines = catalog.staging(spark, odd), catalog.landing_lines(spark, odd)
    changed = catalog.job_refresh_from_landing(spark, odd)
    root = current_version(spark, catalog.job_place(spark, odd, "landing_refresh"))
    merged = spark.read.parquet(f"{root}/sale_records.parquet")
    assert merged.columns == staged.columns
    landed = {r[0] for r in lines.select("file_name").distinct().collect()}
    kept = staged.where(~F.col("source_file").isin(*landed))
    assert merged.count() == kept.count() + catalog.csv_scan_typed(spark, odd).count()

    months = {}
    for side, table in ((0, staged), (1, merged)):
        for r in table.select(F.trunc(parse_mdy("sale_date"), "month"), "sale_total_price").collect():
            found = months.setdefault(r[0], [0, 0, None, None])
            found[side] += 1
            if r[1] is not None:
                found[2 + side] = (found[2 + side] or 0) + r[1]
    want = {(m, *v, (v[3] or 0) - (v[2] or 0)) for m, v in months.items() if v[0] != v[1] or v[2] != v[3]}
    assert want and {tuple(r) for r in changed.collect()} == want
    assert star_scan(spark, f"{root}/star")["fact_sales"].count() == merged.count()
    rejected = spark.read.parquet(f"{root}/landed/quarantine")
    assert _rows(rejected) == _rows(catalog.ingest_quarantine(spark, odd))


def test_sales_know_only_versions_that_had_arrived(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_same_rows(catalog.job_build_history_star(spark, folder), history.LINKED_SALES_SQL, folder)
    root = current_version(spark, catalog.job_place(spark, odd, "history_star"))
    versions = spark.read.parquet(f"{root}/product_versions.parquet")
    assert versions.where("known_until <= known_at").isEmpty()
    assert versions.count() == versions.select("product_id", "known_at").distinct().count()


def test_published_revenue_adds_up(spark, odd):
    got = catalog.job_reconcile_reports(spark, odd)
    assert_same_rows(got.select("target", "published_name", "left_out_revenue"), reconcile.LEFT_OUT_SQL, odd)
    staged = catalog.staging(spark, odd)
    total = staged.agg(F.sum("sale_total_price")).first()[0]
    assert {r["stored_revenue"] + r["left_out_revenue"] for r in got.collect()} == {total}
    root = current_version(spark, catalog.job_place(spark, odd, "full_refresh"))
    stored = jobs.Targets.files_under(f"{root}/published")
    # The published reports no longer fit once a sale is gone.
    with pytest.raises(reconcile.UnexplainedRevenueError, match="StorePerformance"):
        jobs.reconcile_reports(staged.where(F.col("sale_total_price") != staged.select(F.max("sale_total_price")).scalar()), stored)
