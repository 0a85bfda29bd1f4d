"""Data-quality audits of the staging records and the summary figures over all sales.

* attribute versions per customer, seller and product id;
* store and supplier names shared by several tuples (what name-only linking inflates);
* repeated record identities, and the latest version of each identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import mean
from tillroll.operators.joins import join_sized, measure
from tillroll.plans.common import sql_date, sql_mean
from tillroll.plans.star import Star, product_attrs_parsed
from tillroll.schema import (CUSTOMER_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS, STAGING_COLUMNS,
                             STORE_ATTRS, SUPPLIER_ATTRS)
from tillroll.session import ensure_checkpoint_dir


def _versions(staging: DataFrame, entity: str, id_src: str, attrs: list[Column],
              names: list[str]) -> DataFrame:
    per_version = staging.where(F.col(id_src).isNotNull()).select(
        F.col(id_src).alias("entity_id"), *attrs).groupBy("entity_id", *names).agg(
        F.count(F.lit(1)).alias("rows"))
    return per_version.groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.sum("rows").cast("bigint").alias("sale_rows"),
    ).where(F.col("versions") >= 2).select(F.lit(entity).alias("entity"), "entity_id",
                                           "versions", "sale_rows")


def dimension_version_audit(staging: DataFrame) -> DataFrame:
    """Customer, seller and product ids with two or more attribute versions.

    Two aggregations per entity: rows per (id, version), then versions and rows per id;
    both combine partially in every task.
    """
    return (_versions(staging, "customer", "sale_customer_id",
                      [F.col(c) for c in CUSTOMER_ATTRS], CUSTOMER_ATTRS)
            .unionByName(_versions(staging, "seller", "sale_seller_id",
                                   [F.col(c) for c in SELLER_ATTRS], SELLER_ATTRS))
            .unionByName(_versions(staging, "product", "sale_product_id",
                                   product_attrs_parsed(), PRODUCT_ATTRS)))


def _shared(staging: DataFrame, entity: str, attrs: list[str]) -> DataFrame:
    name = attrs[0]
    tuples = staging.groupBy(*attrs).agg(F.count(F.lit(1)).alias("rows"))
    return tuples.where(F.col(name).isNotNull()).groupBy(name).agg(
        F.count(F.lit(1)).cast("bigint").alias("tuple_count"),
        F.sum("rows").cast("bigint").alias("sale_rows"),
    ).where(F.col("tuple_count") >= 2).select(
        F.lit(entity).alias("entity"), F.col(name).alias("name"), "tuple_count", "sale_rows")


def shared_name_audit(staging: DataFrame) -> DataFrame:
    """Store and supplier names carried by two or more distinct tuples."""
    return _shared(staging, "store", STORE_ATTRS).unionByName(
        _shared(staging, "supplier", SUPPLIER_ATTRS))


def row_fingerprint(columns: list[str], salt: str) -> Column:
    """64-bit hash of every column with its NULL flag; ``salt`` picks an independent hash."""
    parts: list[Column] = [F.lit(salt)]
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def record_duplicate_audit(staging: DataFrame) -> DataFrame:
    """Record identities (source_file, id) seen on two or more rows.

    Distinct versions are told apart by a 128-bit fingerprint of all 52 columns (two
    independent 64-bit hashes), so only identity and fingerprint cross the shuffle,
    not the full rows, and exact repeats collapse inside each task.
    """
    cols = staging.columns
    per_version = staging.select(
        "source_file", "id", "received_at",
        row_fingerprint(cols, "a").alias("h1"), row_fingerprint(cols, "b").alias("h2"),
    ).groupBy("source_file", "id", "h1", "h2").agg(
        F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("latest"))
    return per_version.groupBy("source_file", "id").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        F.max("latest").alias("latest_received_at"),
    ).where(F.col("row_count") >= 2).select(
        "source_file", "id", "row_count", "distinct_versions",
        (F.col("row_count") - F.col("distinct_versions")).alias("exact_repeats"),
        "latest_received_at")


def _latest_of(records: DataFrame, cols: list[str]) -> DataFrame:
    """The latest received row of each identity, least on ties; without an id, each distinct row.

    One aggregate, the minimum of (negated arrival time, all columns in table order) per
    identity: structs compare field by field with NULL first and strings in binary order.
    The minimum combines partially in every task, so an identity repeated on a third of all
    rows still spreads over all tasks.
    """
    order_key = F.struct(
        (-F.unix_micros("received_at")).alias("__neg_received"),
        *[F.col(c) for c in cols])
    own_row = F.when(F.col("id").isNull(), F.struct(*[F.col(c) for c in cols])).alias("__row")
    best = records.groupBy("source_file", "id", own_row).agg(F.min(order_key).alias("__best"))
    return best.select(*[F.col("__best")[c].alias(c) for c in cols])


def staging_latest_records(staging: DataFrame) -> DataFrame:
    """One current row per record identity: the latest received, least on ties.

    Most identities have a single row, which is current as it is.  Hashes of the identities are
    counted first, and only rows whose hash repeats are sorted and compared; two identities that
    share a hash are still compared apart.  When the repeated hashes are too many to be broadcast,
    all rows are compared.  Rows without an id are kept once per distinct row.
    """
    cols = [c for c in STAGING_COLUMNS if c in staging.columns]
    hashed = staging.withColumn("__identity", F.xxhash64("source_file", "id"))
    ensure_checkpoint_dir(staging.sparkSession)
    repeated = measure(hashed.groupBy("__identity").agg(F.count(F.lit(1)).alias("__rows")).where(
        "__rows > 1").select("__identity").checkpoint())
    if not repeated.fits_broadcast():
        return _latest_of(staging, cols)
    single = join_sized(hashed, repeated, ["__identity"], null_safe=False, how="left_anti").select(*cols)
    several = join_sized(hashed, repeated, ["__identity"], null_safe=False, how="left_semi")
    return single.unionByName(_latest_of(several, cols))


def summary_stats(star: Star) -> DataFrame:
    """Five headline figures over all sales, as (metric, double value) rows.

    Distinct customers and products count a NULL id as one value.  All five come from
    one aggregation; on empty input sums and means are NULL and counts are 0.
    """
    s = star.sale_measures()

    def distinct_with_null(c: str) -> Column:
        return (F.count_distinct(c)
                + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0)))

    agg = s.agg(
        F.sum("sale_total_price").cast("double").alias("total_sales"),
        F.count(F.lit(1)).cast("double").alias("total_orders"),
        mean("sale_total_price").alias("avg_order_value"),
        distinct_with_null("customer_id").cast("double").alias("unique_customers"),
        distinct_with_null("product_id").cast("double").alias("unique_products"))
    return agg.selectExpr(
        "stack(5, 'total_sales', total_sales, 'total_orders', total_orders, "
        "'avg_order_value', avg_order_value, 'unique_customers', unique_customers, "
        "'unique_products', unique_products) as (metric, value)")


# ---------------------------------------------------------------- check SQL (DuckDB)
def _version_sql(entity: str, id_col: str, attrs: str) -> str:
    return f"""
SELECT '{entity}' AS entity, entity_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(sum(n) AS BIGINT) AS sale_rows
FROM (SELECT {id_col} AS entity_id, {attrs}, count(*) AS n FROM sale_records
      WHERE {id_col} IS NOT NULL GROUP BY ALL)
GROUP BY entity_id HAVING count(*) >= 2
"""


DIMENSION_VERSION_AUDIT_SQL = (
    _version_sql("customer", "sale_customer_id", ", ".join(CUSTOMER_ATTRS))
    + " UNION ALL " + _version_sql("seller", "sale_seller_id", ", ".join(SELLER_ATTRS))
    + " UNION ALL " + _version_sql(
        "product", "sale_product_id",
        ", ".join(sql_date(c) + f" AS {c}" if c.endswith("_date") else c
                  for c in PRODUCT_ATTRS)))


def _shared_sql(entity: str, attrs: list[str]) -> str:
    cols = ", ".join(attrs)
    return f"""
SELECT '{entity}' AS entity, {attrs[0]} AS name, CAST(count(*) AS BIGINT) AS tuple_count,
       CAST(sum(n) AS BIGINT) AS sale_rows
FROM (SELECT {cols}, count(*) AS n FROM sale_records GROUP BY ALL)
WHERE {attrs[0]} IS NOT NULL GROUP BY {attrs[0]} HAVING count(*) >= 2
"""


SHARED_NAME_AUDIT_SQL = (_shared_sql("store", STORE_ATTRS) + " UNION ALL "
                         + _shared_sql("supplier", SUPPLIER_ATTRS))

_ALL_COLS_SQL = ", ".join(STAGING_COLUMNS)

RECORD_DUPLICATE_AUDIT_SQL = f"""
SELECT source_file, id, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_versions,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats, max(r) AS latest_received_at
FROM (SELECT {_ALL_COLS_SQL}, count(*) AS n, max(received_at) AS r
      FROM sale_records GROUP BY ALL)
GROUP BY source_file, id HAVING sum(n) >= 2
"""

STAGING_LATEST_RECORDS_SQL = f"""
SELECT {_ALL_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, id ORDER BY received_at DESC,
         {", ".join(c + " ASC NULLS FIRST" for c in STAGING_COLUMNS)}) AS rn
  FROM sale_records WHERE id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT {_ALL_COLS_SQL} FROM sale_records WHERE id IS NULL
"""

SUMMARY_STATS_SQL = f"""
WITH s AS (SELECT CAST(sum(sale_total_price) AS DOUBLE) ts, CAST(count(*) AS DOUBLE) tor,
                  {sql_mean('sale_total_price')} av,
                  CAST(count(DISTINCT sale_customer_id)
                       + max(CASE WHEN sale_customer_id IS NULL THEN 1 ELSE 0 END) AS DOUBLE) uc,
                  CAST(count(DISTINCT sale_product_id)
                       + max(CASE WHEN sale_product_id IS NULL THEN 1 ELSE 0 END) AS DOUBLE) up
           FROM sale_records)
SELECT 'total_sales' AS metric, ts AS value FROM s UNION ALL
SELECT 'total_orders', tor FROM s UNION ALL SELECT 'avg_order_value', av FROM s UNION ALL
SELECT 'unique_customers', uc FROM s UNION ALL SELECT 'unique_products', up FROM s
"""
