"""Sales linked to the product and customer versions that were known on the day of the sale.

A version is known once a record that carries it has arrived.  The question is asked for whole
days, so only the last record of a product that arrived on a day can ever be the answer.  The
records of the busiest product thus shrink to one row a day, before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.plans.common import sql_date
from tillroll.plans.star import product_attrs_parsed
from tillroll.schema import CUSTOMER_ATTRS, PRODUCT_ATTRS

MICROS_A_DAY = 86_400_000_000


def utc_day(moment: str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the time zone of the session."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / MICROS_A_DAY).cast("int"))


def daily_versions(staging: DataFrame, entity: str, attributes: list[Column]) -> DataFrame:
    """The last known version of each product or customer at the end of each day with records.

    Returns ``<entity>_id``, ``known_on`` (the day), ``known_at`` (arrival of the record), ``known_until``
    (that of the next row, NULL for the last) and the attributes.  Of versions that arrived in
    the same instant the first counts, by all attributes in order, NULL first.
    """
    key = f"{entity}_id"
    records = staging.where(F.col(f"sale_{key}").isNotNull()).select(
        F.col(f"sale_{key}").alias(key), utc_day("received_at").alias("known_on"),
        F.struct((-F.unix_micros("received_at")).alias("age"), F.struct(*attributes).alias("version")).alias("latest"))
    last = records.groupBy(key, "known_on").agg(F.min("latest").alias("latest"))
    known_at = F.timestamp_micros(-F.col("latest.age"))
    until = F.lead("known_at").over(Window.partitionBy(key).orderBy("known_on"))
    return (last.select(key, "known_on", known_at.alias("known_at"), "latest.version")
            .withColumn("known_until", until).select(key, "known_on", "known_at", "known_until", "version.*"))


def known_on_sale_day(sales: DataFrame, versions: DataFrame, entity: str, columns: dict[str, str]) -> DataFrame:
    """Add to each sale the version known at the end of its day: ``columns`` maps names to new ones.

    Sales without an id or date, or before the first record, get NULLs.
    """
    key = f"{entity}_id"
    version = F.struct(*[F.col(c).alias(name) for c, name in columns.items()])
    days = sales.select(key, F.col("sale_date").alias("known_on")).dropna().distinct()
    both = versions.select(key, "known_on", version.alias("version")).unionByName(days, allowMissingColumns=True)
    # Versions of a day come before the question for that day.  A product has two rows a day at most.
    order = Window.partitionBy(key).orderBy("known_on", F.col("version").isNull())
    answers = (both.select(key, F.col("known_on").alias("sale_date"), F.col("version").isNull().alias("asked"),
                           F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("v"))
               .where("asked").select(key, "sale_date", "v.*"))
    return sales.join(answers, [key, "sale_date"], "left")


def sales_of(staging: DataFrame) -> DataFrame:
    return staging.select("id", "source_file", "received_at", F.col("sale_customer_id").alias("customer_id"),
                          F.col("sale_product_id").alias("product_id"), parse_mdy("sale_date").alias("sale_date"),
                          "sale_total_price")


def product_versions(staging: DataFrame) -> DataFrame:
    return daily_versions(staging, "product", product_attrs_parsed())


def customer_versions(staging: DataFrame) -> DataFrame:
    return daily_versions(staging, "customer", [F.col(c) for c in CUSTOMER_ATTRS])


def linked_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale with the arrival time and main values of the versions known on its day."""
    linked = known_on_sale_day(sales, products, "product", {
        "known_at": "product_known_at", "product_category": "product_category", "product_price": "list_price"})
    linked = known_on_sale_day(linked, customers, "customer", {
        "known_at": "customer_known_at", "customer_country": "customer_country"})
    return linked.select(*sales.columns, "product_known_at", "product_category", "list_price", "customer_known_at",
                         "customer_country")


# ---------------------------------------------------------------- check SQL (DuckDB)
def _known_sql(entity: str, attributes: str, values: str) -> str:
    return f"""
SELECT row, received AS {entity}_known_at, {values} FROM (
    SELECT s.row, r.received_at AS received, {values}, row_number() OVER (
        PARTITION BY s.row ORDER BY r.received_at DESC, {attributes}) AS place
    FROM sales s JOIN sale_records r ON r.sale_{entity}_id = s.{entity}_id
     AND r.received_at < CAST(s.sale_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') WHERE place = 1
"""


_PRODUCT_ORDER = ", ".join(f"{f'({sql_date(f'r.{c}')})' if c.endswith('_date') else f'r.{c}'} NULLS FIRST" for c in PRODUCT_ATTRS)
_CUSTOMER_ORDER = ", ".join(f"r.{c} NULLS FIRST" for c in CUSTOMER_ATTRS)

LINKED_SALES_SQL = f"""
WITH sales AS (SELECT row_number() OVER () AS row, id, source_file, received_at, sale_customer_id AS customer_id,
                      sale_product_id AS product_id, {sql_date('sale_date')} AS sale_date, sale_total_price
               FROM sale_records),
p AS ({_known_sql('product', _PRODUCT_ORDER, 'product_category, product_price')}),
c AS ({_known_sql('customer', _CUSTOMER_ORDER, 'customer_country')})
SELECT id, source_file, received_at, customer_id, product_id, sale_date, sale_total_price, product_known_at,
       product_category, product_price AS list_price, customer_known_at, customer_country
FROM sales LEFT JOIN p USING (row) LEFT JOIN c USING (row)
"""
