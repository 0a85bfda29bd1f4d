"""Supplier reports: best suppliers, row-weighted list price and supplier countries.

Most supplier reports read product-linked sales (sales with a product id), as the
original reports joined suppliers through products; :func:`supplier_performance`
reads every sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import mean, money_sum
from tillroll.plans.common import SQL_LINKED_SALES, desc_then_keys, sql_mean, sql_money, top_k
from tillroll.plans.star import Star


def top_suppliers(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue suppliers on product-linked sales, with country."""
    out = star.supplier_product_sales().groupBy(
        "supplier_id", "supplier_name", "supplier_country").agg(
        money_sum("sale_total_price").alias("total_revenue"))
    return top_k(out, desc_then_keys("total_revenue", ["supplier_id"]), k)


def top_suppliers_by_id(star: Star, k: int = 5) -> DataFrame:
    out = star.supplier_product_sales().groupBy("supplier_id", "supplier_name").agg(
        money_sum("sale_total_price").alias("total_revenue"))
    return top_k(out, desc_then_keys("total_revenue", ["supplier_id"]), k)


def supplier_avg_price(star: Star) -> DataFrame:
    """Mean list price per supplier, weighted by sale rows."""
    out = star.supplier_product_sales().groupBy("supplier_id", "supplier_name").agg(
        mean("product_price").alias("avg_product_price"))
    return out.orderBy(*desc_then_keys("avg_product_price", ["supplier_id"]))


def supplier_by_country(star: Star) -> DataFrame:
    out = star.supplier_product_sales().groupBy("supplier_country").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        F.count_distinct("supplier_id").cast("bigint").alias("supplier_count"))
    return out.orderBy(*desc_then_keys("total_revenue", ["supplier_country"]))


def mart_supplier(star: Star) -> DataFrame:
    """Per supplier: revenue, row-weighted mean list price and number of sale rows."""
    return star.supplier_product_sales().groupBy(
        "supplier_id", "supplier_name", "supplier_country").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        mean("product_price").alias("avg_product_price"),
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
    ).withColumn("report_type", F.lit("supplier_analysis"))


def supplier_performance(star: Star) -> DataFrame:
    """Revenue of every supplier over all sales, without the product link."""
    out = star.supplier_sales().groupBy("supplier_id", "supplier_name").agg(
        money_sum("sale_total_price").alias("total_revenue"))
    return out.orderBy(*desc_then_keys("total_revenue", ["supplier_id"]))


def supplier_revenue_price(star: Star) -> DataFrame:
    """Revenue and row-weighted mean list price of every supplier, highest revenue first."""
    out = star.supplier_product_sales().groupBy("supplier_id", "supplier_name").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        mean("product_price").alias("avg_price"))
    return out.orderBy(*desc_then_keys("total_revenue", ["supplier_id"]))


# ---------------------------------------------------------------- check SQL (DuckDB)
def _supplier_sql(select: str, group: str, tail: str = "", product_linked: bool = True) -> str:
    where = "WHERE sale_product_id IS NOT NULL" if product_linked else ""
    return f"{SQL_LINKED_SALES} SELECT {select} FROM linked {where} GROUP BY {group} {tail}"


TOP_SUPPLIERS_SQL = _supplier_sql(
    f"supplier_id, supplier_name, supplier_country, "
    f"{sql_money('sale_total_price')} AS total_revenue",
    "1, 2, 3", "ORDER BY total_revenue DESC NULLS LAST, supplier_id LIMIT 5")

TOP_SUPPLIERS_BY_ID_SQL = _supplier_sql(
    f"supplier_id, supplier_name, {sql_money('sale_total_price')} AS total_revenue",
    "1, 2", "ORDER BY total_revenue DESC NULLS LAST, supplier_id LIMIT 5")

SUPPLIER_AVG_PRICE_SQL = _supplier_sql(
    f"supplier_id, supplier_name, {sql_mean('product_price')} AS avg_product_price", "1, 2")

SUPPLIER_BY_COUNTRY_SQL = _supplier_sql(
    f"supplier_country, {sql_money('sale_total_price')} AS total_revenue, "
    f"CAST(count(DISTINCT supplier_id) AS BIGINT) AS supplier_count", "1")

MART_SUPPLIER_SQL = _supplier_sql(
    f"supplier_id, supplier_name, supplier_country, "
    f"{sql_money('sale_total_price')} AS total_revenue, "
    f"{sql_mean('product_price')} AS avg_product_price, "
    f"CAST(count(*) AS BIGINT) AS product_count, 'supplier_analysis' AS report_type",
    "1, 2, 3")

SUPPLIER_PERFORMANCE_SQL = _supplier_sql(
    f"supplier_id, supplier_name, {sql_money('sale_total_price')} AS total_revenue", "1, 2",
    product_linked=False)

SUPPLIER_REVENUE_PRICE_SQL = _supplier_sql(
    f"supplier_id, supplier_name, {sql_money('sale_total_price')} AS total_revenue, "
    f"{sql_mean('product_price')} AS avg_price", "1, 2")
