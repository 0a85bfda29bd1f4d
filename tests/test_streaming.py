"""Streams and the resumable ingest: final results, restarts and replayed batches."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from tillroll import catalog, jobs
from tillroll.sinks.databases import kv_encode
from tillroll.streaming import landing as landing_stream

KEY = ("source_file", "id", "received_at", "customer_email", "sale_date", "product_price")


def _expected_ingest(spark, folder):
    typed = catalog.csv_scan_typed(spark, folder)
    arrival = catalog.landing_files(spark, folder).select(
        F.col("file_name").alias("source_file"), F.col("landed_at").alias("received_at"))
    return typed.join(arrival, "source_file")


def _rows(df, cols=KEY):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _split_manifest(spark, folder, target, parts):
    """Write the manifest as ``parts`` files, in landing order, into ``target``."""
    names = [r[0] for r in catalog.landing_files(spark, folder)
             .orderBy("landed_at", "file_name").select("file_name").collect()]
    size = -(-len(names) // parts)
    groups = [names[i:i + size] for i in range(0, len(names), size)]
    manifest = catalog.landing_files(spark, folder)
    for i, g in enumerate(groups):
        manifest.where(F.col("file_name").isin(g)).coalesce(1).write.parquet(
            os.path.join(target, f"part{i}"))
    return len(groups)


def test_stream_ingest_equals_typed_scan(spark, odd):
    got = catalog.stream_ingest_landing(spark, odd)
    assert got.columns[-2:] == ["source_file", "received_at"]
    assert _rows(got) == _rows(_expected_ingest(spark, odd))


def test_stream_ingest_survives_restarts_and_replays(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    landed, sink, ckpt = (os.path.join(root, p) for p in ("landed", "sink", "ckpt"))
    os.makedirs(landed)
    lines = catalog.landing_lines(spark, sf001)
    staging_dir = os.path.join(root, "parts")
    n = _split_manifest(spark, sf001, staging_dir, 3)

    def run():
        stream = landing_stream.manifest_stream(spark, landed + "/*", files_per_trigger=1)
        landing_stream.start_landing_ingest(stream, lambda: lines, sink, ckpt).awaitTermination()

    # files land in two steps, with a stop in between
    for i in range(n - 1):
        os.rename(os.path.join(staging_dir, f"part{i}"), os.path.join(landed, f"part{i}"))
    run()
    os.rename(os.path.join(staging_dir, f"part{n - 1}"), os.path.join(landed, f"part{n - 1}"))
    run()
    # a stop after the sink write but before the batch was marked done: it is replayed
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    got = landing_stream.read_ingested(spark, sink)
    assert _rows(got) == _rows(_expected_ingest(spark, sf001))


def test_resumed_ingest_equals_one_uninterrupted_run(spark, sf001):
    manifest = catalog.landing_files(spark, sf001)
    lines = catalog.landing_lines(spark, sf001)
    whole = tempfile.mkdtemp(prefix="ingest-whole-")
    expected = jobs.ingest_in_order(spark, manifest, lines, whole, files_per_commit=1)

    stopped = tempfile.mkdtemp(prefix="ingest-stopped-")
    jobs.ingest_in_order(spark, manifest, lines, stopped, files_per_commit=1, max_commits=1)
    # a stopped run left a half-written load with no commit; it must stay invisible
    half = os.path.join(stopped, "staging", "load_no=2")
    spark.createDataFrame([("ghost.csv",)], "source_file string").write.parquet(half)
    visible = jobs.committed_staging(spark, stopped)
    assert "ghost.csv" not in {r[0] for r in visible.select("source_file").collect()}
    jobs.ingest_in_order(spark, manifest, lines, stopped, files_per_commit=1, max_commits=1)
    resumed = jobs.ingest_in_order(spark, manifest, lines, stopped, files_per_commit=1)

    cols = ("file_name", "landed_at", "loaded_rows")
    assert _rows(resumed, cols) == _rows(expected, cols)
    assert _rows(jobs.committed_staging(spark, stopped)) == \
        _rows(_expected_ingest(spark, sf001))
    per_file = Counter(r[0] for r in jobs.committed_files(spark, stopped)
                       .select("file_name").collect())
    assert set(per_file.values()) == {1}


def test_kv_encode_keys_and_json_values(spark, odd):
    # made-up report rows for the test, with a NULL name and non-Latin text
    df = spark.createDataFrame(
        [(1, "Pfoten & Co", "12.50"), (2, None, "0.10"), (30, "ねこ屋", None)],
        "store_id int, store_name string, total_revenue string").withColumn(
        "total_revenue", F.col("total_revenue").cast("decimal(20,2)"))
    got = {r["key"]: json.loads(r["value"]) for r in kv_encode(df, "store_performance",
                                                               ["store_id"]).collect()}
    assert got == {
        "store_performance:1": {"store_id": 1, "store_name": "Pfoten & Co",
                                "total_revenue": 12.5},
        "store_performance:2": {"store_id": 2, "store_name": None, "total_revenue": 0.1},
        "store_performance:30": {"store_id": 30, "store_name": "ねこ屋",
                                 "total_revenue": None},
    }
    encoded = catalog.kv_encode(spark, odd)
    keys = [r["key"] for r in encoded.collect()]
    assert len(keys) == len(set(keys)) == catalog.kv_store_performance(spark, odd).count()


def test_listed_files_wait_until_their_lines_arrive(spark, odd, tmp_path):
    """The manifest lists all files from the start; one file's lines come later."""
    lines, manifest = catalog.landing_lines(spark, odd), catalog.landing_files(spark, odd)
    landed = manifest.join(lines.select("file_name").distinct(), "file_name").orderBy("landed_at", "file_name")
    late = landed.first()["file_name"]
    early = lines.where(F.col("file_name") != late)
    whole = landed.count()

    root = str(tmp_path / "ordered")
    assert jobs.ingest_in_order(spark, manifest, early, root).count() == whole - 1
    assert jobs.ingest_in_order(spark, manifest, lines, root).count() == whole

    source, sink, ckpt = (str(tmp_path / p) for p in ("manifest", "sink", "ckpt"))
    manifest.coalesce(1).write.parquet(source)

    def run(available):
        stream = landing_stream.manifest_stream(spark, source)
        landing_stream.start_landing_ingest(stream, lambda: available, sink, ckpt).awaitTermination()

    run(early)
    assert landing_stream.read_ingested(spark, sink).where(F.col("source_file") == late).isEmpty()
    run(lines)  # the manifest has no new row
    assert _rows(landing_stream.read_ingested(spark, sink)) == _rows(_expected_ingest(spark, odd))
    # The first batch runs again, as after a stop before it was marked done.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    for _ in range(2):
        run(lines)
        assert _rows(landing_stream.read_ingested(spark, sink)) == _rows(_expected_ingest(spark, odd))
