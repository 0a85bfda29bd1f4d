"""Every query of the library as a function of (spark, folder).

``folder`` holds the input tables as ``<name>.parquet`` (``sale_records``,
``landing_lines``, ``landing_files``).  Each function returns a lazy DataFrame; jobs
that publish tables write them first and return a summary read back from storage.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll import jobs
from tillroll.plans import (audits, calendar, customers, explore, products, returns, stores,
                            subtotals, suppliers, verify)
from tillroll.plans.star import Star
from tillroll.schema import FACT_COLUMNS
from tillroll.session import output_root
from tillroll.sinks.databases import kv_encode as kv_encode_rows
from tillroll.sinks.versions import current_version, replace_version
from tillroll.sources import landing
from tillroll.sources import staging as staging_source
from tillroll.streaming import landing as landing_stream
from tillroll.streaming import revenue as revenue_stream


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return staging_source.read_staging(spark, folder)


def star(spark: SparkSession, folder: str, link: str = "exact") -> Star:
    return Star.from_staging(staging(spark, folder), link=link)


# ---------------------------------------------------------------- star tables
def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_customers.drop("customer_version")


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_sellers.drop("seller_version")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_products.drop("product_version")


def dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_stores


def dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_suppliers


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_time


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).contract_fact()


def fact_sales_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder, link="as_written").fact_sales.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- products
def report_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products(star(spark, folder))


def report_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.revenue_by_category(star(spark, folder))


def report_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_ratings(star(spark, folder))


def report_highest_rated(spark: SparkSession, folder: str) -> DataFrame:
    return products.highest_rated(star(spark, folder))


def report_lowest_rated(spark: SparkSession, folder: str) -> DataFrame:
    return products.lowest_rated(star(spark, folder))


def report_most_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    return products.most_reviewed(star(spark, folder))


def report_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return products.rating_vs_units(star(spark, folder))


def rating_sales_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    return products.rating_sales_coefficient(star(spark, folder))


def mart_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.mart_product(star(spark, folder))


def mart_quality(spark: SparkSession, folder: str) -> DataFrame:
    return products.mart_quality(star(spark, folder))


def node_top_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_revenue(star(spark, folder))


def kv_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.ranked_top_products(star(spark, folder))


def product_companions(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_companions(staging(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_history(staging(spark, folder))


def rating_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    return products.rating_band_sales(star(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return products.order_value_quantiles(staging(spark, folder))


# ---------------------------------------------------------------- customers
def report_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers(star(spark, folder))


def report_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_by_country(star(spark, folder))


def report_customer_avg_order(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_avg_order(star(spark, folder))


def wide_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_spenders(star(spark, folder))


def kv_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.ranked_top_spenders(star(spark, folder))


def mart_customer(spark: SparkSession, folder: str) -> DataFrame:
    return customers.mart_customer(star(spark, folder))


def node_customer_relation(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_relation(star(spark, folder))


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.approx_customers_by_country(star(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(staging(spark, folder))


def edge_customer_product(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_product_edges(staging(spark, folder))


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segments(staging(spark, folder))


def customer_segments_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segments(staging(spark, folder))


def customer_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return returns.customer_return_forecast(staging(spark, folder))


# ---------------------------------------------------------------- time
def report_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.monthly_trends(star(spark, folder))


def report_yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.yearly_trends(star(spark, folder))


def report_avg_order_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.avg_order_by_month(star(spark, folder))


def wide_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.monthly_sales(star(spark, folder))


def kv_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.labelled_monthly_sales(star(spark, folder))


def mart_time(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.mart_time(star(spark, folder))


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return subtotals.revenue_subtotals(staging(spark, folder))


def revenue_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.revenue_period_comparison(star(spark, folder), "month")


def revenue_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.revenue_period_comparison(star(spark, folder), "year")


def sales_forecast_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.sales_forecast(star(spark, folder))


# ---------------------------------------------------------------- stores
def report_top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return stores.top_stores(star(spark, folder))


def report_sales_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return stores.sales_by_location(star(spark, folder))


def report_store_avg_order(spark: SparkSession, folder: str) -> DataFrame:
    return stores.store_avg_order(star(spark, folder))


def wide_top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return stores.top_stores_by_id(star(spark, folder))


def mart_store(spark: SparkSession, folder: str) -> DataFrame:
    return stores.mart_store(star(spark, folder))


def likely_same_stores(spark: SparkSession, folder: str) -> DataFrame:
    return stores.likely_same_stores(star(spark, folder))


def node_store_performance(spark: SparkSession, folder: str) -> DataFrame:
    return stores.store_performance(star(spark, folder))


def kv_store_performance(spark: SparkSession, folder: str) -> DataFrame:
    return stores.store_revenue(star(spark, folder))


# ---------------------------------------------------------------- suppliers
def report_top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers.top_suppliers(star(spark, folder))


def report_supplier_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers.supplier_avg_price(star(spark, folder))


def report_supplier_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers.supplier_by_country(star(spark, folder))


def wide_top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers.top_suppliers_by_id(star(spark, folder))


def mart_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers.mart_supplier(star(spark, folder))


def node_supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers.supplier_performance(star(spark, folder))


def kv_supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers.supplier_revenue_price(star(spark, folder))


# ---------------------------------------------------------------- summary and audits
def kv_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.summary_stats(star(spark, folder))


def dimension_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dimension_version_audit(staging(spark, folder))


def shared_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.shared_name_audit(staging(spark, folder))


def record_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.record_duplicate_audit(staging(spark, folder))


def staging_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    return audits.staging_latest_records(staging(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staging_source.dataset_profile(staging(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return staging_source.parsed_dates_report(staging(spark, folder))


# ---------------------------------------------------------------- exploratory
def explore_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return explore.sales_by_category(staging(spark, folder))


def explore_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_products_by_name(staging(spark, folder))


def explore_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return explore.customers_by_country(staging(spark, folder))


def explore_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return explore.monthly_sales(staging(spark, folder))


def explore_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_rated(staging(spark, folder))


def explore_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return explore.rating_stats(staging(spark, folder))


# ---------------------------------------------------------------- landed CSV exports
def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return staging_source.read_table(spark, folder, "landing_lines")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return staging_source.read_table(spark, folder, "landing_files")


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_scan_typed(landing_lines(spark, folder))


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_scan_inferred(landing_lines(spark, folder))


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quarantine(landing.classified_records(landing_lines(spark, folder)))


def landing_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    return landing.manifest_check(landing_files(spark, folder), landing_lines(spark, folder))


# ---------------------------------------------------------------- jobs
def job_place(spark: SparkSession, folder: str, job: str) -> str:
    """Where a job keeps its output for the tables of ``folder``; the same for every run.

    The full input path is part of the name: inputs in folders of equal name stay apart.
    """
    path = posixpath.normpath(folder)
    tag = f"{posixpath.basename(path) or 'data'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    return posixpath.join(output_root(spark), tag, job)


def _job_folder(spark: SparkSession, folder: str, job: str, run: str | None) -> str:
    """Folder of one run of a job that appends; naming the same ``run`` again resumes it."""
    return posixpath.join(job_place(spark, folder, job), run or uuid.uuid4().hex)


def job_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    return replace_version(spark, job_place(spark, folder, "ingest"), lambda root: jobs.ingest_landed(
        spark, landing_lines(spark, folder), root).per_file)


def job_conform_staging(spark: SparkSession, folder: str) -> DataFrame:
    return replace_version(spark, job_place(spark, folder, "conformed_staging"),
                           lambda root: jobs.conform_staging(staging(spark, folder), root))


def job_build_star(spark: SparkSession, folder: str) -> DataFrame:
    return replace_version(spark, job_place(spark, folder, "star"),
                           lambda root: jobs.build_star(staging(spark, folder), root)[1])


def _persisted_star(spark: SparkSession, folder: str) -> Star:
    return replace_version(spark, job_place(spark, folder, "star"),
                           lambda root: jobs.store_sales_views(jobs.build_star(staging(spark, folder), root)[0], root))


def job_verify_star(spark: SparkSession, folder: str) -> DataFrame:
    job_build_star(spark, folder)
    return verify.verify_star(staging_source.star_scan(spark, current_version(spark, job_place(spark, folder, "star"))))


def job_build_history_star(spark: SparkSession, folder: str) -> DataFrame:
    return replace_version(spark, job_place(spark, folder, "history_star"),
                           lambda root: jobs.build_history_star(staging(spark, folder), root))


def job_publish_columnar(spark: SparkSession, folder: str) -> DataFrame:
    built = _persisted_star(spark, folder)
    return replace_version(spark, job_place(spark, folder, "published_tables"), lambda root: jobs.publish_columnar(
        built, jobs.Targets.files_under(root).columnar))


def job_publish_wide_column(spark: SparkSession, folder: str) -> DataFrame:
    built = _persisted_star(spark, folder)
    return replace_version(spark, job_place(spark, folder, "published_keyed"), lambda root: jobs.publish_wide_column(
        built, jobs.Targets.files_under(root).wide_column))


def job_publish_documents(spark: SparkSession, folder: str) -> DataFrame:
    built = _persisted_star(spark, folder)
    return replace_version(spark, job_place(spark, folder, "published_documents"), lambda root: jobs.publish_documents(
        built, jobs.Targets.files_under(root).document))


def job_publish_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    built = _persisted_star(spark, folder)
    return replace_version(spark, job_place(spark, folder, "published_nodes"), lambda root: jobs.publish_graph_nodes(
        built, jobs.Targets.files_under(root).graph))


def job_publish_key_value(spark: SparkSession, folder: str) -> DataFrame:
    built = _persisted_star(spark, folder)
    return replace_version(spark, job_place(spark, folder, "published_records"), lambda root: jobs.publish_key_value(
        built, jobs.Targets.files_under(root).key_value))


def job_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return replace_version(spark, job_place(spark, folder, "full_refresh"), lambda root: jobs.full_refresh(
        staging(spark, folder), posixpath.join(root, "star"),
        jobs.Targets.files_under(posixpath.join(root, "published"))))


def job_reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    job_full_refresh(spark, folder)
    root = current_version(spark, job_place(spark, folder, "full_refresh"))
    return jobs.reconcile_reports(staging(spark, folder), jobs.Targets.files_under(posixpath.join(root, "published")))


def job_refresh_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    return replace_version(spark, job_place(spark, folder, "landing_refresh"), lambda root: jobs.refresh_from_landing(
        spark, staging(spark, folder), landing_lines(spark, folder), landing_files(spark, folder), root))


def report_file_export(spark: SparkSession, folder: str) -> DataFrame:
    built = _persisted_star(spark, folder)
    return replace_version(spark, job_place(spark, folder, "report_files"),
                           lambda root: jobs.export_report_files(built, root))


def staging_replace_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    return replace_version(spark, job_place(spark, folder, "merged_staging"), lambda root: jobs.replace_redelivered(
        spark, staging(spark, folder), landing_lines(spark, folder), landing_files(spark, folder),
        staging_source.table_path(root, "sale_records")))


def ingest_resume_after_stop(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    return jobs.ingest_in_order(spark, landing_files(spark, folder), landing_lines(spark, folder),
                                _job_folder(spark, folder, "ordered_ingest", run))


# ---------------------------------------------------------------- streams
def _stream_source(folder: str, name: str) -> str:
    """A glob naming exactly the table ``<name>.parquet``: file stream sources take
    folders or globs, and a one-item glob also matches a table kept as a folder."""
    return posixpath.join(folder, "{" + f"{name}.parquet" + "}")


def stream_ingest_landing(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    root = _job_folder(spark, folder, "stream_ingest", run)
    sink = posixpath.join(root, "staging")
    query = landing_stream.start_landing_ingest(
        landing_stream.manifest_stream(spark, _stream_source(folder, "landing_files")),
        lambda: landing_lines(spark, folder), sink, posixpath.join(root, "checkpoint"))
    query.awaitTermination()
    return landing_stream.read_ingested(spark, sink)


def stream_monthly_revenue(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    root = _job_folder(spark, folder, "stream_monthly_revenue", run)
    sink = posixpath.join(root, "updates")
    schema = staging_source.read_table(spark, folder, "sale_records").schema
    records = revenue_stream.records_stream(spark, _stream_source(folder, "sale_records"), schema)
    query = revenue_stream.start_monthly_revenue(records, sink, posixpath.join(root, "checkpoint"))
    query.awaitTermination()
    return revenue_stream.read_monthly_revenue(spark, sink)


# ---------------------------------------------------------------- record encoding
def kv_encode(spark: SparkSession, folder: str) -> DataFrame:
    return kv_encode_rows(stores.store_revenue(star(spark, folder)), "store_performance",
                          ["store_id"])
