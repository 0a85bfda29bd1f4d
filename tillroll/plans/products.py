"""Product reports: best sellers, category revenue, ratings, quality bands.

Every report reads the star's product view: sales with a product id, each with its
own product values, so a product whose name, category or rating changed appears once
per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import mean, money_sum, rating_band, unit_sum
from tillroll.operators.companions import top_companions
from tillroll.operators.runs import equal_runs
from tillroll.plans.common import (asc_keys, desc_then_keys, sql_date, sql_mean, sql_money,
                                   top_k, with_rank)
from tillroll.plans.star import Star

PRODUCT_KEYS = ["product_id", "product_name", "product_category"]


def _units_and_revenue(star: Star) -> DataFrame:
    return star.product_sales().groupBy(*PRODUCT_KEYS).agg(
        unit_sum("sale_quantity").alias("total_quantity"),
        money_sum("sale_total_price").alias("total_revenue"))


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` best sellers by units, with their revenue."""
    return top_k(_units_and_revenue(star), desc_then_keys("total_quantity", PRODUCT_KEYS), k)


def ranked_top_products(star: Star, k: int = 10) -> DataFrame:
    """:func:`top_products` numbered 1..k in its order, for key-value publishing."""
    return with_rank(top_products(star, k), desc_then_keys("total_quantity", PRODUCT_KEYS))


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (not units)."""
    revenue = star.product_sales().groupBy(*PRODUCT_KEYS).agg(
        money_sum("sale_total_price").alias("total_revenue"))
    return top_k(revenue, desc_then_keys("total_revenue", PRODUCT_KEYS), k)


def revenue_by_category(star: Star) -> DataFrame:
    """Revenue per product category, highest first."""
    out = star.product_sales().groupBy("product_category").agg(
        money_sum("sale_total_price").alias("total_revenue"))
    return out.orderBy(*desc_then_keys("total_revenue", ["product_category"]))


def _rating_rows(star: Star) -> DataFrame:
    return star.dim_products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "product_rating", "product_reviews")


def product_ratings(star: Star) -> DataFrame:
    """Stored rating and review count of every product version, best rated first."""
    return _rating_rows(star).orderBy(
        *desc_then_keys("product_rating", ["product_id", "product_name", "product_reviews"]))


def highest_rated(star: Star, k: int = 10) -> DataFrame:
    return top_k(_rating_rows(star),
                 desc_then_keys("product_rating",
                                ["product_id", "product_name", "product_reviews"]), k)


def lowest_rated(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` worst-rated versions; unrated versions lead."""
    return top_k(_rating_rows(star),
                 asc_keys(["product_rating", "product_id", "product_name", "product_reviews"]),
                 k)


def most_reviewed(star: Star, k: int = 10) -> DataFrame:
    rows = _rating_rows(star).select("product_id", "product_name", "product_reviews")
    return top_k(rows, desc_then_keys("product_reviews", ["product_id", "product_name"]), k)


def _units_by_rating(star: Star) -> DataFrame:
    return star.product_sales().groupBy("product_id", "product_name", "product_rating").agg(
        unit_sum("sale_quantity").alias("total_sales"))


def rating_vs_units(star: Star) -> DataFrame:
    """Units sold per product and rating, as input to a rating-versus-sales comparison."""
    return _units_by_rating(star).orderBy(
        *desc_then_keys("product_rating", ["product_id", "product_name"]),
        F.col("total_sales").asc_nulls_first())


def rating_sales_coefficient(star: Star) -> DataFrame:
    """Pearson correlation of rating with units sold over complete (rating, units) pairs.

    NULL with fewer than two pairs or a constant side; never raises.
    """
    pairs = _units_by_rating(star).select(
        F.col("product_rating").cast("double").alias("x"),
        F.col("total_sales").cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cov"),
                      F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    denom = F.col("sx") * F.col("sy")
    corr = F.when((F.col("n") >= 2) & (denom > 0),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cov") / denom)))
    return stats.select(F.col("n").cast("bigint").alias("product_count"),
                        corr.cast("double").alias("correlation"))


def mart_product(star: Star) -> DataFrame:
    """Per product: units, revenue, row-weighted mean rating and largest review count."""
    return star.product_sales().groupBy(*PRODUCT_KEYS).agg(
        unit_sum("sale_quantity").alias("total_quantity"),
        money_sum("sale_total_price").alias("total_revenue"),
        mean("product_rating").alias("avg_rating"),
        F.max("product_reviews").alias("review_count"),
    ).withColumn("report_type", F.lit("product_sales"))


def mart_quality(star: Star) -> DataFrame:
    """Units sold and rating band for every sold product version."""
    return star.product_version_volumes().select(
        "product_id", "product_name", "product_rating", "product_reviews", "sales_volume",
        rating_band("product_rating").alias("rating_category"),
        F.lit("quality_analysis").alias("report_type"))


def rating_band_sales(star: Star) -> DataFrame:
    """Distinct products, units and revenue per rating band of the sale's own rating."""
    return star.product_sales().withColumn(
        "rating_category", rating_band("product_rating")).groupBy("rating_category").agg(
        F.count_distinct("product_id").cast("bigint").alias("products"),
        unit_sum("sale_quantity").alias("total_quantity"),
        money_sum("sale_total_price").alias("total_revenue"))


def order_value_quantiles(staging: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale value per product category.

    ``percentile_approx`` keeps a mergeable sketch per category, so a hot category is
    summarized by every task before the shuffle; the rank error is about 1/accuracy.
    """
    rows = staging.where(F.col("sale_total_price").isNotNull()).select(
        "product_category", F.col("sale_total_price").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), q.alias("q")).select(
        "product_category", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def product_companions(staging: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others that most of its buyers also bought.

    ``buyer_share`` is the share of the product's buyers who bought the companion too.  All
    customers count, however many products they bought.
    """
    found = top_companions(staging, "sale_customer_id", "sale_product_id", k)
    return found.select(
        F.col("item").alias("product_id"), "position", F.col("companion").alias("companion_id"),
        F.col("common").alias("common_customers"), (F.col("common") / F.col("baskets")).alias("buyer_share"))


def price_history(staging: DataFrame) -> DataFrame:
    """One row for each period in which the received records of a product keep one list price.

    A price that comes back after another one starts a new period.
    """
    priced = staging.select(F.col("sale_product_id").alias("product_id"), F.col("product_price").alias("price"),
                            "received_at").dropna()
    return equal_runs(priced, "product_id", "received_at", "price").select(
        "product_id", "price", F.col("first").alias("valid_from"), F.col("next_first").alias("valid_to"),
        F.col("before").alias("previous_price"), F.col("rows").alias("sale_rows"))


# ---------------------------------------------------------------- check SQL (DuckDB)
_PRODUCT_ROWS = "FROM sale_records WHERE sale_product_id IS NOT NULL"

TOP_PRODUCTS_SQL = f"""
SELECT sale_product_id AS product_id, product_name, product_category,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
       {sql_money('sale_total_price')} AS total_revenue
{_PRODUCT_ROWS}
GROUP BY 1, 2, 3
ORDER BY total_quantity DESC NULLS LAST, product_id ASC NULLS FIRST,
         product_name ASC NULLS FIRST, product_category ASC NULLS FIRST
LIMIT 10
"""

RANKED_TOP_PRODUCTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST,
       product_id ASC NULLS FIRST, product_name ASC NULLS FIRST,
       product_category ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({TOP_PRODUCTS_SQL})
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT sale_product_id AS product_id, product_name, product_category,
       {sql_money('sale_total_price')} AS total_revenue
{_PRODUCT_ROWS}
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST,
         product_name ASC NULLS FIRST, product_category ASC NULLS FIRST
LIMIT 10
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT product_category, {sql_money('sale_total_price')} AS total_revenue
{_PRODUCT_ROWS}
GROUP BY 1
"""

_DIM_PRODUCTS_SQL = f"""
SELECT DISTINCT sale_product_id AS product_id, product_name, product_category, product_price,
       product_weight, product_color, product_size, product_brand, product_material,
       product_description, product_rating, product_reviews,
       {sql_date('product_release_date')} AS product_release_date,
       {sql_date('product_expiry_date')} AS product_expiry_date
FROM sale_records
"""

DIM_PRODUCTS_SQL = _DIM_PRODUCTS_SQL

PRODUCT_RATINGS_SQL = f"""
SELECT product_id, product_name, product_rating, product_reviews
FROM ({_DIM_PRODUCTS_SQL}) WHERE product_id IS NOT NULL
"""

HIGHEST_RATED_SQL = f"""
{PRODUCT_RATINGS_SQL}
ORDER BY product_rating DESC NULLS LAST, product_id ASC NULLS FIRST,
         product_name ASC NULLS FIRST, product_reviews ASC NULLS FIRST
LIMIT 10
"""

LOWEST_RATED_SQL = f"""
{PRODUCT_RATINGS_SQL}
ORDER BY product_rating ASC NULLS FIRST, product_id ASC NULLS FIRST,
         product_name ASC NULLS FIRST, product_reviews ASC NULLS FIRST
LIMIT 10
"""

MOST_REVIEWED_SQL = f"""
SELECT product_id, product_name, product_reviews FROM ({PRODUCT_RATINGS_SQL})
ORDER BY product_reviews DESC NULLS LAST, product_id ASC NULLS FIRST,
         product_name ASC NULLS FIRST
LIMIT 10
"""

RATING_VS_UNITS_SQL = f"""
SELECT sale_product_id AS product_id, product_name, product_rating,
       CAST(sum(sale_quantity) AS BIGINT) AS total_sales
{_PRODUCT_ROWS}
GROUP BY 1, 2, 3
"""

RATING_SALES_COEFFICIENT_SQL = f"""
WITH p AS (SELECT CAST(product_rating AS DOUBLE) x, CAST(total_sales AS DOUBLE) y
           FROM ({RATING_VS_UNITS_SQL}) WHERE product_rating IS NOT NULL
           AND total_sales IS NOT NULL),
s AS (SELECT count(*) n, covar_samp(x, y) c, stddev_samp(x) sx, stddev_samp(y) sy FROM p)
SELECT CAST(n AS BIGINT) AS product_count,
       CASE WHEN n >= 2 AND sx * sy > 0 THEN greatest(-1.0, least(1.0, c / (sx * sy))) END
       AS correlation
FROM s
"""

MART_PRODUCT_SQL = f"""
SELECT sale_product_id AS product_id, product_name, product_category,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
       {sql_money('sale_total_price')} AS total_revenue,
       {sql_mean('product_rating')} AS avg_rating,
       max(product_reviews) AS review_count, 'product_sales' AS report_type
{_PRODUCT_ROWS}
GROUP BY 1, 2, 3
"""

_SQL_BAND = ("CASE WHEN product_rating >= 4.00 THEN 'High' "
             "WHEN product_rating >= 3.00 THEN 'Medium' ELSE 'Low' END")

MART_QUALITY_SQL = f"""
SELECT sale_product_id AS product_id, product_name, product_rating, product_reviews,
       CAST(sum(sale_quantity) AS BIGINT) AS sales_volume,
       {_SQL_BAND} AS rating_category, 'quality_analysis' AS report_type
{_PRODUCT_ROWS}
GROUP BY sale_product_id, product_name, product_category, product_price, product_weight,
         product_color, product_size, product_brand, product_material, product_description,
         product_rating, product_reviews, {sql_date('product_release_date')},
         {sql_date('product_expiry_date')}
"""

RATING_BAND_SALES_SQL = f"""
SELECT {_SQL_BAND} AS rating_category,
       CAST(count(DISTINCT sale_product_id) AS BIGINT) AS products,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
       {sql_money('sale_total_price')} AS total_revenue
{_PRODUCT_ROWS}
GROUP BY 1
"""

PRODUCT_COMPANIONS_SQL = """
WITH bought AS (SELECT DISTINCT sale_customer_id AS c, sale_product_id AS p FROM sale_records
                WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL),
buyers AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
pairs AS (SELECT a.p AS product_id, b.p AS companion_id, count(*) AS common_customers
          FROM bought a JOIN bought b ON a.c = b.c AND a.p <> b.p GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id
                        ORDER BY common_customers DESC, companion_id) AS INTEGER) AS position,
       companion_id, common_customers, common_customers / n AS buyer_share
FROM pairs JOIN buyers ON p = product_id QUALIFY position <= 10
"""

PRICE_HISTORY_SQL = """
WITH marked AS (
    SELECT sale_product_id AS product_id, product_price AS price, received_at,
           lag(product_price) OVER w IS DISTINCT FROM product_price AS new
    FROM sale_records WHERE sale_product_id IS NOT NULL AND product_price IS NOT NULL
    WINDOW w AS (PARTITION BY sale_product_id ORDER BY received_at, product_price)),
numbered AS (
    SELECT *, sum(new::INTEGER) OVER (PARTITION BY product_id ORDER BY received_at, price
                                      ROWS UNBOUNDED PRECEDING) AS period FROM marked),
periods AS (SELECT product_id, period, min(price) AS price, min(received_at) AS valid_from, count(*) AS sale_rows
            FROM numbered GROUP BY product_id, period)
SELECT product_id, price, valid_from, lead(valid_from) OVER w AS valid_to, lag(price) OVER w AS previous_price,
       sale_rows
FROM periods WINDOW w AS (PARTITION BY product_id ORDER BY period)
"""
