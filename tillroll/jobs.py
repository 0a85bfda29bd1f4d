"""End-to-end jobs: ingest landed CSV, build the star, publish the report sets.

Each job writes with overwrite semantics and returns a small summary DataFrame.  The
summaries of file targets are read back from what was written, so they prove the
write; database targets report the rows counted while writing.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.functions.measures import money_sum
from tillroll.operators.joins import join_sized, measure
from tillroll.operators.numbering import number_rows
from tillroll.plans import conform, history, reconcile
from tillroll.plans.audits import staging_latest_records
from tillroll.plans.publish import (COLUMNAR, DOCUMENTS, GRAPH_NODES, KEY_VALUE, REPORTS,
                                    WIDE_COLUMN, Publication, distinct_report_queries)
from tillroll.plans.star import SALES_VIEWS, Star
from tillroll.session import ensure_checkpoint_dir
from tillroll.sinks.databases import (document_sink, duplicate_key_rows, graph_node_sink,
                                      kv_records)
from tillroll.sinks.targets import Target, file_target, read_back, write
from tillroll.sinks.versions import read_or_empty
from tillroll.sources import landing
from tillroll.sources.staging import STAR_TABLES, read_table, table_path
from tillroll.streaming.landing import landed_batch

logger = logging.getLogger(__name__)


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _counted_write(df: DataFrame, target: Target, name: str,
                   extra: dict[str, str] | None = None) -> int:
    """Write ``df`` to ``name`` and return the number of rows written."""
    obs = Observation(f"rows_{name}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")), target, name, extra)
    return int(obs.get["rows"])


def _read_back_counts(spark: SparkSession, target: Target, names: Sequence[str],
                      label: str, count_col: str) -> DataFrame:
    """(label, count) per published name, counted from the files written."""
    parts = [read_back(spark, target, n).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
             .select(F.lit(n).alias(label), count_col) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- ingest
@dataclass(frozen=True)
class IngestResult:
    staging_path: str
    quarantine_path: str
    per_file: DataFrame
    total_loaded: int


def ingest_landed(spark: SparkSession, lines: DataFrame, root: str) -> IngestResult:
    """Load every landed CSV export into typed staging records, replacing the staging table.

    Rejected records go to a quarantine table with their file and first line.  The
    classified records are checkpointed to the output folder once, so splitting them
    into the two tables parses the lines only once.
    """
    classified_path = posixpath.join(root, "classified_records")
    landing.classified_records(lines).write.mode("overwrite").parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    staging_path = posixpath.join(root, "staging")
    quarantine_path = posixpath.join(root, "quarantine")
    landing.bind_fields(classified).write.mode("overwrite").parquet(staging_path)
    landing.quarantine(classified).write.mode("overwrite").parquet(quarantine_path)
    staged = spark.read.parquet(staging_path)
    rejected = spark.read.parquet(quarantine_path)
    loaded = staged.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loaded_rows"))
    bad = rejected.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows"))
    per_file = (lines.select("file_name").distinct().join(loaded, "file_name", "left")
                .join(bad, "file_name", "left").select(
                    "file_name", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
                    F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows")))
    total = staged.count()
    logger.info("loaded %d records into %s", total, staging_path)
    return IngestResult(staging_path, quarantine_path, per_file, total)


def conform_staging(staging: DataFrame, root: str) -> DataFrame:
    """Write the current staging records in one form for reporting under ``root``; returns them reread.

    Spellings are counted over all settled records before any can be changed.  That first pass reads
    few columns of most records, which costs less than storing all of them in between.
    """
    spark = staging.sparkSession
    tidied = conform.tidy_records(staging_latest_records(staging))
    ensure_checkpoint_dir(spark)
    changes = conform.spelling_changes(tidied, conform.SPELLED_COLUMNS).checkpoint()
    conform.unify_spelling(tidied, changes).write.parquet(table_path(root, "sale_records"))
    return read_table(spark, root, "sale_records")


# ---------------------------------------------------------------- star
def build_star(staging: DataFrame, root: str, link: str = "exact") -> tuple[Star, DataFrame]:
    """Write the seven star tables under ``root`` (replacing them) and reopen them.

    Returns the persisted star, which later reports share, and (table_name,
    row_count) counted from the written tables.  Store and supplier numbers depend
    only on their attributes, so a rerun on unchanged input writes identical tables.
    """
    spark = staging.sparkSession
    star = Star.from_staging(staging, link=link)
    for name, df in star.tables().items():
        df.write.mode("overwrite").parquet(table_path(root, name))
    stored = {name: spark.read.parquet(table_path(root, name)) for name in STAR_TABLES}
    counts = _read_back_counts(spark, file_target(root), [f"{n}.parquet" for n in STAR_TABLES],
                               "table_name", "row_count").withColumn(
        "table_name", F.regexp_replace("table_name", r"\.parquet$", ""))
    return Star.from_tables(stored, link=link), counts


def store_sales_views(star: Star, root: str) -> Star:
    """Join a stored star's sales to products and customers once, for all reports made from it.

    The joined rows are written to ``root/sales_views``.  Rows of one product or customer version end up
    together when both sides are large, so each report sums them up before it shuffles anything.
    """
    paths = {name: table_path(posixpath.join(root, "sales_views"), name) for name in SALES_VIEWS}
    for name, path in paths.items():
        getattr(star, name)().write.mode("overwrite").parquet(path)
    return star.with_views({name: _spark_of(star).read.parquet(path) for name, path in paths.items()})


def build_history_star(staging: DataFrame, root: str) -> DataFrame:
    """Write dated product and customer versions and the sales linked to them; returns the sales."""
    spark = staging.sparkSession
    stored = {}
    for name, versions in (("product_versions", history.product_versions(staging)),
                           ("customer_versions", history.customer_versions(staging))):
        versions.write.mode("overwrite").parquet(table_path(root, name))
        stored[name] = spark.read.parquet(table_path(root, name))
    sales = history.linked_sales(history.sales_of(staging), stored["product_versions"], stored["customer_versions"])
    sales.write.mode("overwrite").parquet(table_path(root, "sales"))
    return spark.read.parquet(table_path(root, "sales"))


# ---------------------------------------------------------------- report sets
def publish_plain(star: Star, pubs: Sequence[Publication], target: Target,
                  label: str, count_col: str, sink=None) -> DataFrame:
    """Replace each publication's output with its report rows; count what was written."""
    spark = _spark_of(star)
    counts = []
    for p in pubs:
        df = p.build(star)
        if sink is not None:
            obs = Observation(f"rows_{p.name}")
            sink(df.observe(obs, F.count(F.lit(1)).alias("rows")), target, p.name)
            counts.append((p.name, int(obs.get["rows"])))
        else:
            counts.append((p.name, _counted_write(df, target, p.name)))
    if target.is_files():
        return _read_back_counts(spark, target, [p.name for p in pubs], label, count_col)
    return _summary(spark, counts, f"{label} string, {count_col} bigint")


def publish_columnar(star: Star, target: Target) -> DataFrame:
    """The nineteen detailed reports, one table each: (published_name, row_count)."""
    return publish_plain(star, COLUMNAR, target, "published_name", "row_count")


def publish_documents(star: Star, target: Target) -> DataFrame:
    """The six data marts as collections, one document per row: (collection, document_count)."""
    return publish_plain(star, DOCUMENTS, target, "collection", "document_count",
                         sink=document_sink)


def publish_graph_nodes(star: Star, target: Target) -> DataFrame:
    """Six node sets under their labels, one node per row: (label, node_count)."""
    return publish_plain(star, GRAPH_NODES, target, "label", "node_count", sink=graph_node_sink)


def publish_wide_column(star: Star, target: Target) -> DataFrame:
    """Six keyed tables; a table whose declared key repeats or is NULL is not written.

    Returns (table_name, row_count, duplicate_key_rows, written).
    """
    spark = _spark_of(star)
    rows = []
    for p in WIDE_COLUMN:
        df = p.build(star)
        stats = duplicate_key_rows(df, p.keys).collect()[0]
        n, bad = int(stats["rows"]), int(stats["duplicate_key_rows"])
        if bad == 0:
            write(df, target, p.name)
        rows.append((p.name, n, bad, bad == 0))
    return _summary(spark, rows,
                    "table_name string, row_count bigint, duplicate_key_rows bigint, "
                    "written boolean")


def publish_key_value(star: Star, target: Target) -> DataFrame:
    """Seven reports as key-value records: (key_prefix, row_count, distinct_keys)."""
    spark = _spark_of(star)
    rows = []
    for p in KEY_VALUE:
        df = p.build(star)
        n = Observation(f"kv_rows_{p.name}")
        records = kv_records(df.observe(n, F.count(F.lit(1)).alias("rows")), p.name, p.keys)
        stored = _counted_write(records, target, p.name)
        rows.append((p.name, int(n.get["rows"]), stored))
    if target.is_files():
        stored_counts = _read_back_counts(spark, target, [p.name for p in KEY_VALUE],
                                          "key_prefix", "distinct_keys")
        queried = _summary(spark, [(r[0], r[1]) for r in rows],
                           "key_prefix string, row_count bigint")
        return queried.join(stored_counts, "key_prefix")
    return _summary(spark, rows, "key_prefix string, row_count bigint, distinct_keys bigint")


def _spark_of(star: Star) -> SparkSession:
    return star.fact_sales.sparkSession


@dataclass(frozen=True)
class Targets:
    """Where each report set goes."""

    columnar: Target
    wide_column: Target
    document: Target
    graph: Target
    key_value: Target

    @classmethod
    def files_under(cls, root: str) -> Targets:
        return cls(columnar=file_target(posixpath.join(root, "columnar")),
                   wide_column=file_target(posixpath.join(root, "wide_column")),
                   document=file_target(posixpath.join(root, "document"), "json"),
                   graph=file_target(posixpath.join(root, "graph")),
                   key_value=file_target(posixpath.join(root, "key_value")))


def full_refresh(staging: DataFrame, star_root: str, targets: Targets) -> DataFrame:
    """Star, then all five report sets on that one star: (target, published_name, row_count).

    The stages run in order and an exception in one stops the later ones.  Row
    counts are those of the queries behind each output, also for a wide-column table
    refused for repeated keys.
    """
    star, star_counts = build_star(staging, star_root)
    star = store_sales_views(star, star_root)
    parts = [star_counts.select(F.lit("star").alias("target"),
                                F.col("table_name").alias("published_name"), "row_count")]
    col = publish_columnar(star, targets.columnar)
    parts.append(col.select(F.lit("columnar").alias("target"), "published_name", "row_count"))
    wide = publish_wide_column(star, targets.wide_column)
    parts.append(wide.select(F.lit("wide_column").alias("target"),
                             F.col("table_name").alias("published_name"), "row_count"))
    docs = publish_documents(star, targets.document)
    parts.append(docs.select(F.lit("document").alias("target"),
                             F.col("collection").alias("published_name"),
                             F.col("document_count").alias("row_count")))
    nodes = publish_graph_nodes(star, targets.graph)
    parts.append(nodes.select(F.lit("graph").alias("target"),
                              F.col("label").alias("published_name"),
                              F.col("node_count").alias("row_count")))
    kv = publish_key_value(star, targets.key_value)
    parts.append(kv.select(F.lit("key_value").alias("target"),
                           F.col("key_prefix").alias("published_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_reports(staging: DataFrame, targets: Targets) -> DataFrame:
    """Read the complete reports back from all five targets and compare their revenue with the sales."""
    spark = staging.sparkSession
    # Amounts in JSON documents are exact decimals, not floating-point numbers.
    documents = replace(targets.document, options={**targets.document.options, "prefersDecimal": "true"})
    targets = replace(targets, document=documents)
    return reconcile.reconcile(staging, {(report.target, report.name): read_back(
        spark, getattr(targets, report.target), report.name) for report in reconcile.COMPLETE_REPORTS})


def export_report_files(star: Star, folder: str) -> DataFrame:
    """Every distinct published report written to ``folder/<query>`` as Parquet.

    Parquet keeps the column types, decimals included.  Returns (report_name,
    rows_read_back) counted from the files.
    """
    target = file_target(folder)
    names = distinct_report_queries()
    for name in names:
        write(REPORTS[name](star), target, name)
    return _read_back_counts(_spark_of(star), target, names, "report_name", "rows_read_back")


# ---------------------------------------------------------------- staging merge
def landed_with_arrival(typed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Typed landed records with ``received_at`` = their file's landing time."""
    arrival = manifest.select(F.col("file_name").alias("source_file"),
                              F.col("landed_at").alias("received_at"))
    return typed.join(arrival, "source_file", "left")


def merge_redelivered(staging: DataFrame, typed: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Staging rows of files not landed again, plus every landed record (``typed``).

    A landed file replaces all staged rows of the same file name; new files are
    appended.  Landed dates are written back as M/d/yyyy text so that the merged table
    keeps the staging schema.

    The names of the landed files are measured, so that staged rows are only shuffled when the
    names are too many to be broadcast.
    """
    landed_files = measure(lines.select(F.col("file_name").alias("source_file")).distinct())
    kept = join_sized(staging, landed_files, ["source_file"], null_safe=False, how="left_anti").select(*staging.columns)
    landed = landed_with_arrival(typed, manifest)
    as_text = {c: F.date_format(c, "M/d/yyyy") for c in
               ("sale_date", "product_release_date", "product_expiry_date")}
    landed = landed.withColumns(as_text).select(*staging.columns)
    return kept.withColumn("__from_landing", F.lit(False)).unionByName(
        landed.withColumn("__from_landing", F.lit(True)))


def merge_summary(merged: DataFrame) -> DataFrame:
    return merged.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total_revenue"),
        F.max("__from_landing").alias("from_landing"))


def replace_redelivered(spark: SparkSession, staging: DataFrame, lines: DataFrame,
                        manifest: DataFrame, target_path: str) -> DataFrame:
    """Write the merged staging table to ``target_path`` and summarize it per source file."""
    merged = merge_redelivered(staging, landing.csv_scan_typed(lines), lines, manifest)
    merged.write.mode("overwrite").parquet(target_path)
    return merge_summary(spark.read.parquet(target_path))


def _by_month(staging: DataFrame, side: str) -> DataFrame:
    month = F.trunc(parse_mdy("sale_date"), "month").alias("period_start")
    return staging.groupBy(month).agg(F.count(F.lit(1)).alias(f"rows_{side}"),
                                      money_sum("sale_total_price").alias(f"revenue_{side}"))


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose number of sales or revenue differs between two states of the staging table.

    Sales without a valid date form one group with a NULL ``period_start``.
    """
    sides = _by_month(before, "before").unionByName(_by_month(after, "after"), allowMissingColumns=True)
    months = sides.groupBy("period_start").agg(
        F.coalesce(F.max("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.max("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
        F.max("revenue_before").alias("revenue_before"), F.max("revenue_after").alias("revenue_after"))
    changed = (F.col("rows_before") != F.col("rows_after")) | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    change = F.coalesce("revenue_after", F.lit(0)) - F.coalesce("revenue_before", F.lit(0))
    return months.where(changed).withColumn("revenue_change", change.cast("decimal(20,2)"))


def refresh_from_landing(spark: SparkSession, staging: DataFrame, lines: DataFrame, manifest: DataFrame,
                         root: str) -> DataFrame:
    """Take newly landed exports all the way into the reports; returns the months that changed.

    Under ``root``: the landed records and the rejected ones (``landed``), the merged staging
    table (``sale_records.parquet``), the star built from it and the five report sets.  The
    landed text is parsed once.
    """
    landed = ingest_landed(spark, lines, posixpath.join(root, "landed"))
    merged_path = table_path(root, "sale_records")
    merge_redelivered(staging, spark.read.parquet(landed.staging_path), lines, manifest).drop(
        "__from_landing").write.mode("overwrite").parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    full_refresh(merged, posixpath.join(root, "star"), Targets.files_under(posixpath.join(root, "published")))
    return changed_months(staging, merged)


# ---------------------------------------------------------------- resumable ingest
LOG_SCHEMA = ("file_name string, landed_at timestamp, loaded_rows bigint, "
              "commit_no int")


def committed_files(spark: SparkSession, root: str) -> DataFrame:
    """The durable record of committed files: one row per file, with its commit number."""
    return read_or_empty(spark, posixpath.join(root, "committed_files"), LOG_SCHEMA)


def committed_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows of committed loads only; a load folder without a commit is not read."""
    done = committed_files(spark, root).select(F.col("commit_no").alias("load_no")).distinct()
    if done.isEmpty():
        return spark.createDataFrame([], "source_file string")
    data = spark.read.parquet(posixpath.join(root, "staging"))
    return data.join(done, "load_no", "left_semi").drop("load_no")


def ingest_in_order(spark: SparkSession, manifest: DataFrame, lines: DataFrame, root: str,
                    files_per_commit: int = 64, max_commits: int | None = None) -> DataFrame:
    """Load landed files in (landed_at, file_name) order, a group of files per commit.

    Each commit writes the group's typed records to ``staging/load_no=<n>`` and then,
    last, the group's entries to ``committed_files/commit_no=<n>``.  A run that stops
    between the two leaves a load folder no commit names: readers skip it, and the
    next run, which starts with the first file not yet committed, rewrites that same
    folder.  Files are never loaded twice or skipped; a listed file waits until it has
    lines.  The files to load are listed and numbered once a run.  Only one group's file
    names (at most ``files_per_commit``) reach the driver at a time; their lines are selected
    with a filter the Parquet scan can push down.  ``max_commits`` stops a run early.

    Returns the committed files: (file_name, landed_at, loaded_rows).
    """
    log = committed_files(spark, root)
    last = log.agg(F.coalesce(F.max("commit_no"), F.lit(0))).first()[0]
    waiting = (manifest.select("file_name", "landed_at")
               .join(lines.select("file_name").distinct(), "file_name", "left_semi")
               .join(log.select("file_name"), "file_name", "left_anti"))
    waiting, count, _ = number_rows(waiting, ["landed_at", "file_name"], "place")
    commits = -(-count // files_per_commit)
    for done in range(commits if max_commits is None else min(commits, max_commits)):
        commit_no = last + done + 1
        group = waiting.where(F.ceil(F.col("place") / files_per_commit) == done + 1).collect()
        names = [r["file_name"] for r in group]
        files = spark.createDataFrame([(r["file_name"], r["landed_at"]) for r in group],
                                      "file_name string, landed_at timestamp")
        group_lines = lines.where(F.col("file_name").isin(names))
        load_path = posixpath.join(root, "staging", f"load_no={commit_no}")
        landed_batch(files, group_lines).write.mode("overwrite").parquet(load_path)
        loaded = spark.read.parquet(load_path).groupBy(
            F.col("source_file").alias("file_name")).agg(
            F.count(F.lit(1)).cast("bigint").alias("loaded_rows"))
        entries = (files.join(loaded, "file_name", "left")
                   .select("file_name", "landed_at",
                           F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows")))
        entries.coalesce(1).write.mode("overwrite").parquet(
            posixpath.join(root, "committed_files", f"commit_no={commit_no}"))
    return committed_files(spark, root).select("file_name", "landed_at", "loaded_rows")
