"""Targets and readers for the report databases, plus key checks and record encoding.

Connector formats are Spark's data source names for each store; their jars are
supplied by the cluster.  The record shaping (keys, JSON values, key checks) is plain
Spark and is the same for every target, files included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.records import json_value, record_key
from tillroll.sinks.targets import Target, write

CLICKHOUSE_DRIVER = "com.clickhouse.jdbc.ClickHouseDriver"
POSTGRES_DRIVER = "org.postgresql.Driver"


# ---------------------------------------------------------------- relational (JDBC)
def jdbc_target(url: str, user: str | None = None, password: str | None = None,
                driver: str | None = POSTGRES_DRIVER, **options: str) -> Target:
    opts = {"url": url, **options}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver:
        opts["driver"] = driver
    return Target(format="jdbc", options=opts, name_option="dbtable")


def jdbc_sink(df: DataFrame, target: Target, table: str) -> None:
    """Replace a relational staging or star table with the rows of ``df``."""
    write(df, target, table)


def jdbc_scan(spark: SparkSession, target: Target, table: str, *,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a whole table; with a numeric ``partition_column`` it is read in parallel ranges.

    Without bounds the reader issues one query and yields one partition, which does
    not scale; give the column and its range to split the scan over tasks.
    """
    reader = (spark.read.format("jdbc").options(**target.options)
              .option("dbtable", table).option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned scan needs lower_bound, upper_bound and "
                             "num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def columnar_target(url: str, create_table_options: str | None = None,
                    **options: str) -> Target:
    """A columnar analytics database over JDBC; table-creation options pass through."""
    opts = dict(options)
    if create_table_options:
        opts["createTableOptions"] = create_table_options
    return jdbc_target(url, driver=CLICKHOUSE_DRIVER, **opts)


def columnar_sink(df: DataFrame, target: Target, table: str) -> None:
    write(df, target, table)


# ---------------------------------------------------------------- wide-column
def wide_column_target(keyspace: str, **options: str) -> Target:
    opts = {"keyspace": keyspace, "confirm.truncate": "true", **options}
    return Target(format="org.apache.spark.sql.cassandra", options=opts, name_option="table")


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` in ``df`` and ``duplicate_key_rows``, the rows whose key occurs
    more than once or has a NULL part; counted per key first, so no key's rows meet."""
    any_null = None
    for k in keys:
        part = F.col(k).isNull()
        any_null = part if any_null is None else any_null | part
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when((F.col("n") > 1) | any_null, F.col("n")).otherwise(F.lit(0))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("duplicate_key_rows"))


def wide_column_sink(df: DataFrame, target: Target, table: str, keys: Sequence[str]) -> int:
    """Replace a keyed table's rows unless its declared key repeats; returns the bad rows.

    A table whose key repeats or is NULL is left unchanged, so rows cannot silently
    overwrite each other under one key.
    """
    bad = int(duplicate_key_rows(df, keys).collect()[0]["duplicate_key_rows"])
    if bad == 0:
        write(df, target, table)
    return bad


# ---------------------------------------------------------------- documents and nodes
def document_target(database: str, **options: str) -> Target:
    return Target(format="mongodb", options={"database": database, **options},
                  name_option="collection")


def document_sink(df: DataFrame, target: Target, collection: str) -> None:
    """One flat document per row; NULL fields are kept and decimals stay numbers."""
    extra = {"ignoreNullFields": "false"} if target.is_files() and target.format == "json" \
        else None
    write(df, target, collection, extra)


def graph_target(**options: str) -> Target:
    return Target(format="org.neo4j.spark.DataSource", options=options,
                  name_option="labels", name_template=":{name}")


def graph_node_sink(df: DataFrame, target: Target, label: str) -> None:
    """Every row becomes one node with ``label``; no keys, no relationships."""
    write(df, target, label)


# ---------------------------------------------------------------- key-value
def kv_target(**options: str) -> Target:
    return Target(format="org.apache.spark.sql.redis",
                  options={"key.column": "key", **options}, name_option="table")


def kv_encode(df: DataFrame, prefix: str, key_cols: Sequence[str] | None = None) -> DataFrame:
    """(key, value) records: key ``prefix:<key values>``, value the row as a JSON object.

    The key defaults to the first column.  NULL fields are written as JSON null and
    decimals as JSON numbers.
    """
    keys = list(key_cols) if key_cols else [df.columns[0]]
    return df.select(record_key(prefix, keys).alias("key"),
                     json_value(df.columns).alias("value"))


def kv_records(df: DataFrame, prefix: str, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Encoded records ready to store: NULL keys rejected, one record per key.

    When several rows share a key, the record with the least JSON text remains, so
    the stored content does not depend on write order.
    """
    encoded = kv_encode(df, prefix, key_cols).where(F.col("key").isNotNull())
    return encoded.groupBy("key").agg(F.min("value").alias("value"))


def kv_sink(df: DataFrame, target: Target, prefix: str,
            key_cols: Sequence[str] | None = None) -> None:
    write(kv_records(df, prefix, key_cols), target, prefix)
