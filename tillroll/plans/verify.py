"""Proof that every sale of a stored star still finds the dimension rows built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import money_sum
from tillroll.plans.common import sql_date
from tillroll.plans.star import calendar_parts, version_key
from tillroll.schema import CUSTOMER_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS, STORE_ATTRS, SUPPLIER_ATTRS

RESULT = ("dimension string, linked_rows bigint, linked_revenue decimal(20,2), unlinked_rows bigint, "
          "key_pairs bigint, key_pair_revenue decimal(20,2)")


class BrokenStarError(ValueError):
    """A stored star in which sales have lost their dimension rows."""


def _links() -> dict[str, tuple[str, Column, Column]]:
    """For each dimension: its key, what a sale says its row holds, and what the row does hold."""
    parts = version_key(calendar_parts("sale_date"))
    return {
        "dim_customers": ("customer_id", F.col("customer_version"), version_key(CUSTOMER_ATTRS)),
        "dim_sellers": ("seller_id", F.col("seller_version"), version_key(SELLER_ATTRS)),
        "dim_products": ("product_id", F.col("product_version"), version_key(PRODUCT_ATTRS)),
        "dim_stores": ("store_id", F.col("store_version"), version_key(STORE_ATTRS)),
        "dim_suppliers": ("supplier_id", F.col("supplier_version"), version_key(SUPPLIER_ATTRS)),
        "dim_time": ("sale_date", parts, version_key(["year", "month", "day", "quarter", "week"])),
    }


def _checked(fact: DataFrame, dimension: DataFrame, key: str, claimed: Column, held: Column) -> DataFrame:
    """Linked sales of one dimension, and the size of the join by key alone.

    That join is never made: with the number of sales and of dimension rows for a key, its
    size is their product.
    """
    sales = fact.groupBy(F.col(key).alias("key"), claimed.alias("content")).agg(
        F.count(F.lit(1)).alias("n"), money_sum("sale_total_price").alias("revenue"))
    rows = (dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"), held.alias("content"))
            .agg(F.count(F.lit(1)).alias("found")))
    versions = rows.groupBy("key").agg(F.sum("found").alias("versions"))
    met = sales.join(rows, ["key", "content"], "left").join(versions, "key", "left")
    linked = F.col("found").isNotNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return met.agg(
        total(F.when(linked, F.col("n"))).alias("linked_rows"),
        money_sum(F.when(linked, F.col("revenue"))).alias("linked_revenue"),
        total(F.when(~linked, F.col("n"))).alias("unlinked_rows"),
        total(F.col("n") * F.col("versions")).alias("key_pairs"),
        money_sum(F.col("revenue") * F.col("versions").cast("decimal(18,0)")).alias("key_pair_revenue"),
        total(F.when(~linked & F.col("key").isNotNull(), F.col("n"))).alias("lost"))


def verify_star(tables: dict[str, DataFrame]) -> DataFrame:
    """Check the seven stored tables of a star against each other, one row for each dimension.

    A sale is linked if its key is not NULL and the stored dimension holds the very values that
    the sale was recorded with.  ``key_pairs`` and ``key_pair_revenue`` tell how far joining by
    key alone would inflate the sales, since an id may have several versions.

    Raises ``BrokenStarError`` if a sale with a key is not linked.
    """
    fact = tables["fact_sales"]
    found = None
    for name, (key, claimed, held) in _links().items():
        row = _checked(fact, tables[name], key, claimed, held).select(F.lit(name).alias("dimension"), "*")
        found = row if found is None else found.unionByName(row)
    rows = found.collect()  # one row for each dimension
    lost = [f"{r['dimension']} ({r['lost']} sales)" for r in rows if r["lost"]]
    if lost:
        raise BrokenStarError(f"sales without their dimension row: {', '.join(lost)}")
    return fact.sparkSession.createDataFrame([tuple(r)[:-1] for r in rows], RESULT)


# ---------------------------------------------------------------- check SQL (DuckDB)
def _link_sql(name: str, key: str, attributes: str) -> str:
    versions = f"SELECT DISTINCT {key} AS k{', ' + attributes if attributes else ''} FROM sale_records"
    paid = "CAST(sum({}) AS DECIMAL(20,2))"
    return f"""
SELECT '{name}' AS dimension, count(k) AS linked_rows,
       {paid.format('CASE WHEN k IS NOT NULL THEN p END')} AS linked_revenue,
       count(*) - count(k) AS unlinked_rows, CAST(coalesce(sum(v), 0) AS BIGINT) AS key_pairs,
       {paid.format('p * v')} AS key_pair_revenue
FROM (SELECT {key} AS k, sale_total_price AS p FROM sale_records)
LEFT JOIN (SELECT k, count(*) AS v FROM ({versions}) WHERE k IS NOT NULL GROUP BY k) USING (k)
"""


def _numbered_sql(name: str) -> str:
    """Stores and suppliers: every sale has exactly one number."""
    return f"""
SELECT '{name}' AS dimension, count(*) AS linked_rows, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS linked_revenue,
       0 AS unlinked_rows, count(*) AS key_pairs, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS key_pair_revenue
FROM sale_records
"""


def _product_attributes_sql() -> str:
    return ", ".join(f"{sql_date(c)} AS {c}" if c.endswith("_date") else c for c in PRODUCT_ATTRS)


VERIFIED_STAR_SQL = " UNION ALL ".join([
    _link_sql("dim_customers", "sale_customer_id", ", ".join(CUSTOMER_ATTRS)),
    _link_sql("dim_sellers", "sale_seller_id", ", ".join(SELLER_ATTRS)),
    _link_sql("dim_products", "sale_product_id", _product_attributes_sql()),
    _numbered_sql("dim_stores"), _numbered_sql("dim_suppliers"),
    _link_sql("dim_time", sql_date("sale_date"), "")])
