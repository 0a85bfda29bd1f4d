"""Customer reports: top spenders, countries, mean sale, RFM scores and learned segments.

Reports read the star's customer view: sales with a customer id, each with its own
customer values, so a customer whose name or country changed heads one group per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.functions.measures import mean, money_sum, unit_sum
from tillroll.operators.numbering import number_rows
from tillroll.plans.common import desc_then_keys, sql_date, sql_mean, sql_money, top_k, with_rank
from tillroll.plans.star import Star
from tillroll.session import ensure_checkpoint_dir

NAME_KEYS = ["customer_id", "customer_first_name", "customer_last_name"]
FULL_KEYS = NAME_KEYS + ["customer_country"]


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` highest spenders with country and number of purchases."""
    spend = star.customer_sales().groupBy(*FULL_KEYS).agg(
        money_sum("sale_total_price").alias("total_spent"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"))
    return top_k(spend, desc_then_keys("total_spent", FULL_KEYS), k)


def top_spenders(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` highest spenders by id and name only."""
    spend = star.customer_sales().groupBy(*NAME_KEYS).agg(
        money_sum("sale_total_price").alias("total_spent"))
    return top_k(spend, desc_then_keys("total_spent", NAME_KEYS), k)


def ranked_top_spenders(star: Star, k: int = 10) -> DataFrame:
    return with_rank(top_spenders(star, k), desc_then_keys("total_spent", NAME_KEYS))


def customers_by_country(star: Star) -> DataFrame:
    """Distinct buying customers and revenue per customer country, most customers first."""
    out = star.customer_sales().groupBy("customer_country").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customer_count"),
        money_sum("sale_total_price").alias("total_revenue"))
    return out.orderBy(*desc_then_keys("customer_count", ["customer_country"]))


def approx_customers_by_country(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per country (HyperLogLog++, ``rsd`` error).

    Each task keeps a fixed-size sketch per country and only sketches are shuffled, so
    a country holding a third of all rows costs no more than any other.
    """
    return star.customer_sales().groupBy("customer_country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def customer_avg_order(star: Star) -> DataFrame:
    out = star.customer_sales().groupBy(*NAME_KEYS).agg(
        mean("sale_total_price").alias("avg_order_value"))
    return out.orderBy(*desc_then_keys("avg_order_value", NAME_KEYS))


def mart_customer(star: Star) -> DataFrame:
    """Per customer: spend, number of purchases and mean sale."""
    return star.customer_sales().groupBy(*FULL_KEYS).agg(
        money_sum("sale_total_price").alias("total_spent"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        mean("sale_total_price").alias("avg_order_value"),
    ).withColumn("report_type", F.lit("customer_analysis"))


def customer_relation(star: Star) -> DataFrame:
    """One row per customer sale: id, country and amount, repeats kept."""
    return star.customer_sales().select("customer_id", "customer_country", "sale_total_price")


# ---------------------------------------------------------------- RFM scores
def _customer_features(staging: DataFrame) -> DataFrame:
    """Per customer id: last valid sale date, rows, spend, mean sale."""
    rows = staging.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_id"),
        parse_mdy("sale_date").alias("d"), "sale_total_price")
    return rows.groupBy("customer_id").agg(
        F.max("d").alias("last_sale_date"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        money_sum("sale_total_price").alias("monetary"),
        mean("sale_total_price").alias("avg_order_value"))


def rfm_segments(staging: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer; 5 is best.

    Each measure orders the customers (NULL first, ties by id) and position i of n gives
    ``1 + floor(5 (i-1) / n)``.  Positions come from the distributed numbering, so no
    single task holds all customers.  The per-customer features are checkpointed once,
    so the three numberings read that table rather than the sales again.
    """
    ensure_checkpoint_dir(staging.sparkSession)
    features = _customer_features(staging).checkpoint(eager=True)
    as_of = staging.select(F.max(parse_mdy("sale_date"))).scalar()
    scored = features.select(
        "customer_id", "last_sale_date",
        F.datediff(as_of, "last_sale_date").cast("int").alias("recency_days"),
        "frequency", "monetary")
    for measure, descending, out in (("recency_days", True, "r_score"),
                                     ("frequency", False, "f_score"),
                                     ("monetary", False, "m_score")):
        keyed = scored.select("customer_id",
                              F.col(measure).isNotNull().cast("int").alias("__nn"),
                              F.col(measure).alias("__m"))
        order = [F.col("__nn").asc(),
                 F.col("__m").desc() if descending else F.col("__m").asc(),
                 F.col("customer_id").asc_nulls_first()]
        positions, n, _ = number_rows(keyed, order, "__pos")
        score = F.lit(1) + F.floor(F.lit(5) * (F.col("__pos").cast("long") - 1) / F.lit(max(n, 1)))
        scored = scored.join(positions.select("customer_id", score.cast("int").alias(out)),
                             "customer_id")
    return scored.select("customer_id", "last_sale_date", "recency_days", "frequency",
                         "monetary", "r_score", "f_score", "m_score")


# ---------------------------------------------------------------- learned segments
SEGMENT_FEATURES = ["log_spend", "log_purchases", "avg_order_value", "recency_days"]


def customer_features(staging: DataFrame) -> DataFrame:
    """Per customer id: spend, purchases, mean sale, recency, and the model inputs.

    Spend and purchase counts are heavily skewed, so the model sees their logarithms.
    Recency is counted from the newest valid sale date in the data; a customer
    without any valid date, or without any amount, gets NULL features that the model
    fills with the column median.
    """
    features = _customer_features(staging)
    as_of = staging.select(F.max(parse_mdy("sale_date"))).scalar()
    return features.select(
        "customer_id", F.col("monetary").alias("total_spent"),
        F.col("frequency").alias("purchase_count"), "avg_order_value",
        F.datediff(F.lit(as_of), "last_sale_date").cast("double").alias("recency_days"),
        F.log1p(F.col("monetary").cast("double")).alias("log_spend"),
        F.log1p(F.col("frequency").cast("double")).alias("log_purchases"))


def customer_segments(staging: DataFrame, k: int = 4, seed: int = 7,
                      max_iter: int = 40) -> DataFrame:
    """Cluster customers into ``k`` segments with k-means on standardized features.

    Spark ML runs the whole fit distributed: median imputation, standard scaling and
    k-means (k-means|| initialisation, fixed ``seed``).  Returns one row per customer
    with its features, its ``segment`` (0..k-1) and the squared distance to the
    segment's centre in the scaled space.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    ensure_checkpoint_dir(staging.sparkSession)
    # The fit passes over the features several times (median, scaling, each k-means
    # iteration); a reliable checkpoint computes them once and survives executor loss.
    features = customer_features(staging).checkpoint(eager=True)
    filled = [f"__{c}" for c in SEGMENT_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=SEGMENT_FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
        KMeans(featuresCol="__x", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(features)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(features)
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    x = vector_to_array(F.col("__x"))
    diff = F.zip_with(x, F.element_at(centre, F.col("segment") + 1), lambda a, b: (a - b) * (a - b))
    return scored.select(
        "customer_id", "total_spent", "purchase_count", "avg_order_value", "recency_days",
        F.col("segment").cast("int"),
        F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v).alias("distance_sq"))


# ---------------------------------------------------------------- behaviour over time
def cohort_retention(staging: DataFrame) -> DataFrame:
    """How many customers buy again in each month after their first one, and what they spend.

    Customers whose first dated sale falls in the same month form a cohort.  Sales without a
    customer id or a valid date are left out.  Sales shrink to one row for each customer and
    month first, so no later step meets a single sale.
    """
    month = F.trunc(parse_mdy("sale_date"), "month")
    active = (staging.select(F.col("sale_customer_id").alias("customer"), month.alias("month"), "sale_total_price")
              .dropna(subset=["customer", "month"]).groupBy("customer", "month")
              .agg(money_sum("sale_total_price").alias("revenue")))
    cohort = F.min("month").over(Window.partitionBy("customer"))
    since = F.months_between("month", "cohort_month").cast("int")
    months = (active.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), money_sum("revenue").alias("revenue")))
    # Every customer is active in the first month, which thus tells the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return months.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def customer_product_edges(staging: DataFrame) -> DataFrame:
    """One purchase relationship for each customer and product, as an edge of the graph target.

    Sales without a valid date count, but do not move the first and last date.
    """
    day = parse_mdy("sale_date")
    return (staging.where("sale_customer_id is not null and sale_product_id is not null")
            .groupBy(F.col("sale_customer_id").alias("customer_id"), F.col("sale_product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("purchase_count"), unit_sum("sale_quantity").alias("total_quantity"),
                 money_sum("sale_total_price").alias("total_spent"), F.min(day).alias("first_sale_date"),
                 F.max(day).alias("last_sale_date")))


# ---------------------------------------------------------------- check SQL (DuckDB)
_CUSTOMER_ROWS = "FROM sale_records WHERE sale_customer_id IS NOT NULL"

TOP_CUSTOMERS_SQL = f"""
SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name,
       customer_country, {sql_money('sale_total_price')} AS total_spent,
       CAST(count(*) AS BIGINT) AS order_count
{_CUSTOMER_ROWS}
GROUP BY 1, 2, 3, 4
ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS FIRST,
         customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST,
         customer_country ASC NULLS FIRST
LIMIT 10
"""

TOP_SPENDERS_SQL = f"""
SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name,
       {sql_money('sale_total_price')} AS total_spent
{_CUSTOMER_ROWS}
GROUP BY 1, 2, 3
ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS FIRST,
         customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST
LIMIT 10
"""

RANKED_TOP_SPENDERS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST,
       customer_id ASC NULLS FIRST, customer_first_name ASC NULLS FIRST,
       customer_last_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({TOP_SPENDERS_SQL})
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT customer_country, CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS customer_count,
       {sql_money('sale_total_price')} AS total_revenue
{_CUSTOMER_ROWS}
GROUP BY 1
"""

CUSTOMER_AVG_ORDER_SQL = f"""
SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name,
       {sql_mean('sale_total_price')} AS avg_order_value
{_CUSTOMER_ROWS}
GROUP BY 1, 2, 3
"""

MART_CUSTOMER_SQL = f"""
SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name,
       customer_country, {sql_money('sale_total_price')} AS total_spent,
       CAST(count(*) AS BIGINT) AS order_count,
       {sql_mean('sale_total_price')} AS avg_order_value, 'customer_analysis' AS report_type
{_CUSTOMER_ROWS}
GROUP BY 1, 2, 3, 4
"""

CUSTOMER_RELATION_SQL = f"""
SELECT sale_customer_id AS customer_id, customer_country, sale_total_price
{_CUSTOMER_ROWS}
"""

RFM_SEGMENTS_SQL = f"""
WITH f AS (
  SELECT sale_customer_id AS customer_id, max({sql_date('sale_date')}) AS last_sale_date,
         CAST(count(*) AS BIGINT) AS frequency, {sql_money('sale_total_price')} AS monetary
  {_CUSTOMER_ROWS} GROUP BY 1),
a AS (SELECT max({sql_date('sale_date')}) AS as_of FROM sale_records),
b AS (SELECT f.*, CAST(date_diff('day', last_sale_date, as_of) AS INTEGER) AS recency_days,
             count(*) OVER () AS n FROM f, a)
SELECT customer_id, last_sale_date, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS FIRST,
       customer_id) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency ASC NULLS FIRST,
       customer_id) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary ASC NULLS FIRST,
       customer_id) - 1) / n) AS INTEGER) AS m_score
FROM b
"""

COHORT_RETENTION_SQL = f"""
WITH sales AS (SELECT sale_customer_id AS c, CAST(date_trunc('month', {sql_date('sale_date')}) AS DATE) AS m,
                      sale_total_price AS paid FROM sale_records
               WHERE sale_customer_id IS NOT NULL AND {sql_date('sale_date')} IS NOT NULL),
firsts AS (SELECT c, min(m) AS cohort_month FROM sales GROUP BY c),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT c) AS active_customers, count(DISTINCT c) / cohort_size AS retention,
       {sql_money('paid')} AS revenue
FROM sales JOIN firsts USING (c) JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_PRODUCT_EDGES_SQL = f"""
SELECT sale_customer_id AS customer_id, sale_product_id AS product_id, count(*) AS purchase_count,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity, {sql_money('sale_total_price')} AS total_spent,
       min({sql_date('sale_date')}) AS first_sale_date, max({sql_date('sale_date')}) AS last_sale_date
FROM sale_records WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL GROUP BY ALL
"""
