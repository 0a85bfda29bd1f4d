"""Exploratory analyses of the flat sale records, with no star and no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.functions.measures import mean, money_sum, unit_sum
from tillroll.plans.common import asc_keys, desc_then_keys, sql_date, sql_mean, sql_money, top_k


def sales_by_category(flat: DataFrame) -> DataFrame:
    """Revenue, number of sales and mean sale per product category."""
    out = flat.groupBy("product_category").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        mean("sale_total_price").alias("avg_order_value"))
    return out.orderBy(*desc_then_keys("total_revenue", ["product_category"]))


def top_products_by_name(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best sellers by units, grouped by name and category instead of id."""
    keys = ["product_name", "product_category"]
    out = flat.groupBy(*keys).agg(unit_sum("sale_quantity").alias("total_quantity"),
                                  money_sum("sale_total_price").alias("total_revenue"))
    return top_k(out, desc_then_keys("total_quantity", keys), k)


def customers_by_country(flat: DataFrame) -> DataFrame:
    """Distinct customer ids and revenue per customer country, highest revenue first."""
    out = flat.groupBy("customer_country").agg(
        F.count_distinct("sale_customer_id").cast("bigint").alias("unique_customers"),
        money_sum("sale_total_price").alias("total_revenue"))
    return out.orderBy(*desc_then_keys("total_revenue", ["customer_country"]))


def monthly_sales(flat: DataFrame) -> DataFrame:
    """Revenue per month of the parsed sale date; undated rows form one NULL group."""
    dated = flat.select(parse_mdy("sale_date").alias("d"), "sale_total_price")
    out = dated.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        money_sum("sale_total_price").alias("monthly_revenue"))
    return out.orderBy(*asc_keys(["year", "month"]))


def top_rated(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best distinct (name, rating, review count) triples."""
    triples = flat.select("product_name", "product_rating", "product_reviews").distinct()
    return top_k(triples, desc_then_keys("product_rating", ["product_name", "product_reviews"]),
                 k)


def rating_stats(flat: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of rating over sale rows.

    One aggregation pass; the five figures are returned as rows of doubles.
    """
    r = F.col("product_rating")
    stats = flat.agg(
        F.count(r).cast("double").alias("count"),
        mean(r).alias("mean"),
        F.stddev_samp(r.cast("double")).alias("stddev"),
        F.min(r).cast("double").alias("min"),
        F.max(r).cast("double").alias("max"))
    return stats.selectExpr(
        "stack(5, 'count', `count`, 'mean', `mean`, 'stddev', `stddev`, 'min', `min`, "
        "'max', `max`) as (summary, product_rating)")


# ---------------------------------------------------------------- check SQL (DuckDB)
SALES_BY_CATEGORY_SQL = f"""
SELECT product_category, {sql_money('sale_total_price')} AS total_revenue,
       CAST(count(*) AS BIGINT) AS order_count, {sql_mean('sale_total_price')} AS avg_order_value
FROM sale_records GROUP BY 1
"""

TOP_PRODUCTS_BY_NAME_SQL = f"""
SELECT product_name, product_category, CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
       {sql_money('sale_total_price')} AS total_revenue
FROM sale_records GROUP BY 1, 2
ORDER BY total_quantity DESC NULLS LAST, product_name ASC NULLS FIRST,
         product_category ASC NULLS FIRST
LIMIT 10
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT customer_country, CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS unique_customers,
       {sql_money('sale_total_price')} AS total_revenue
FROM sale_records GROUP BY 1
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       {sql_money('sale_total_price')} AS monthly_revenue
FROM (SELECT {sql_date('sale_date')} AS d, sale_total_price FROM sale_records)
GROUP BY 1, 2
"""

TOP_RATED_SQL = """
SELECT DISTINCT product_name, product_rating, product_reviews FROM sale_records
ORDER BY product_rating DESC NULLS LAST, product_name ASC NULLS FIRST,
         product_reviews ASC NULLS FIRST
LIMIT 10
"""

RATING_STATS_SQL = f"""
WITH s AS (SELECT CAST(count(product_rating) AS DOUBLE) c, {sql_mean('product_rating')} m,
                  stddev_samp(CAST(product_rating AS DOUBLE)) sd,
                  CAST(min(product_rating) AS DOUBLE) lo, CAST(max(product_rating) AS DOUBLE) hi
           FROM sale_records)
SELECT 'count' AS summary, c AS product_rating FROM s UNION ALL
SELECT 'mean', m FROM s UNION ALL SELECT 'stddev', sd FROM s UNION ALL
SELECT 'min', lo FROM s UNION ALL SELECT 'max', hi FROM s
"""
