"""Plans of steps over the staging records: full rows stay in their task where few rows need company."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import catalog, jobs
from tillroll.plans import audits
from tillroll.plans.star import Star
from tillroll.schema import staging_schema
from tillroll.sources.staging import parse_dates


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _records(spark, rows):
    """Staging rows made up for the test; columns not given are NULL."""
    schema = staging_schema()
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_merging_landed_files_does_not_shuffle_staged_rows(spark, odd):
    staging = catalog.staging(spark, odd)
    name = staging.first()["source_file"]
    # Spark takes a table made from rows for a very large one.
    lines = spark.createDataFrame([(name, 1, "id"), (name, 2, "1")], "file_name string, line_no bigint, line string")
    typed = parse_dates(staging).drop("received_at").where("false")
    merged = jobs.merge_redelivered(staging, typed, lines, catalog.landing_files(spark, odd))
    assert "SortMergeJoin" not in _plan(merged)
    assert merged.count() == staging.where(staging.source_file != name).count() > 0


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_only_repeated_identities_are_compared(spark, limit):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [{"id": n, "source_file": file, "received_at": at, "store_name": store} for n, file, at, store in [
        (1, "a", early, "single"), (1, "b", early, "other file"),
        (2, "a", late, "resent"), (2, "a", early, "old"), (2, "a", late, "tie"),
        (3, "a", early, "copy"), (3, "a", early, "copy"),
        (None, "a", early, "x"), (None, "a", early, "x"), (None, "a", early, "y")]]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        latest = audits.staging_latest_records(_records(spark, rows))
        kept = sorted((r["id"] or 0, r["source_file"], r["store_name"]) for r in latest.collect())
        assert ("LeftAnti" in _plan(latest)) == (limit != "-1")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == [(0, "a", "x"), (0, "a", "y"), (1, "a", "single"), (1, "b", "other file"),
                    (2, "a", "resent"), (3, "a", "copy")]


def test_stores_and_suppliers_are_looked_up_without_their_text(spark, odd):
    joins = [line for line in _plan(Star.from_staging(catalog.staging(spark, odd)).fact_sales).splitlines() if "Join" in line]
    assert len(joins) >= 2
    assert not any("store_name" in line or "supplier_name" in line for line in joins)


def test_settling_records_reads_them_twice(spark, odd):
    assert _plan(audits.staging_latest_records(catalog.staging(spark, odd))).count("FileScan") == 2
