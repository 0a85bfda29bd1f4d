"""Readers for the staging records and the star tables kept as Parquet."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.schema import DATE_COLUMNS, STAGING_COLUMNS

STAR_TABLES = ["dim_customers", "dim_sellers", "dim_products", "dim_stores",
               "dim_suppliers", "dim_time", "fact_sales"]


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging records (``sale_records``) with dates still as text."""
    return read_table(spark, root, "sale_records").select(*STAGING_COLUMNS)


def parse_dates(staging: DataFrame) -> DataFrame:
    """Replace the three date text columns with dates (NULL where not exact M/d/yyyy)."""
    return staging.withColumns({c: parse_mdy(c) for c in DATE_COLUMNS})


def parsed_dates_report(staging: DataFrame) -> DataFrame:
    """Record identity, arrival time and the three parsed dates of every staging row."""
    return staging.select("source_file", "id", "received_at",
                          *[parse_mdy(c).alias(c) for c in DATE_COLUMNS])


def star_scan(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Open all seven star tables written under ``root``."""
    return {name: read_table(spark, root, name) for name in STAR_TABLES}


def dataset_profile(df: DataFrame) -> DataFrame:
    """Per column: its Spark type, the table's row count and the column's NULL count.

    One aggregation pass over the whole table (partial counts per task), then the
    single result row is turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', '{t}', `__nn_{i}`" for i, (c, t) in enumerate(df.dtypes))
    return counts.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) as (column_name, data_type, non_null)",
        "__rows as row_count",
    ).select("column_name", "data_type", F.col("row_count").cast("bigint"),
             (F.col("row_count") - F.col("non_null")).cast("bigint").alias("null_count"))
