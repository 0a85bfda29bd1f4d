"""Store reports: best stores, locations and mean sale per store.

A store is one distinct tuple of the seven store columns and carries its dimension
number; stores that share a name but differ elsewhere stay separate.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import mean, money_sum
from tillroll.operators.groups import linked_groups
from tillroll.plans.common import SQL_LINKED_SALES, desc_then_keys, sql_mean, sql_money, top_k
from tillroll.plans.star import Star
from tillroll.schema import STORE_ATTRS


def _revenue(star: Star, keys: list[str]) -> DataFrame:
    return star.store_sales().groupBy(*keys).agg(
        money_sum("sale_total_price").alias("total_revenue"))


def top_stores(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue stores with city and country."""
    keys = ["store_id", "store_name", "store_city", "store_country"]
    return top_k(_revenue(star, keys), desc_then_keys("total_revenue", ["store_id"]), k)


def top_stores_by_id(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue stores keyed by number, without location."""
    return top_k(_revenue(star, ["store_id", "store_name"]),
                 desc_then_keys("total_revenue", ["store_id"]), k)


def sales_by_location(star: Star) -> DataFrame:
    """Revenue and number of sales per store city and country; no subtotals."""
    keys = ["store_city", "store_country"]
    out = star.store_rows().groupBy(*keys).agg(
        money_sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"))
    return out.orderBy(*desc_then_keys("total_revenue", keys))


def store_avg_order(star: Star) -> DataFrame:
    out = star.store_sales().groupBy("store_id", "store_name").agg(
        mean("sale_total_price").alias("avg_order_value"))
    return out.orderBy(*desc_then_keys("avg_order_value", ["store_id"]))


def mart_store(star: Star) -> DataFrame:
    """Per store: revenue, number of sales and mean sale."""
    return star.store_sales().groupBy("store_id", "store_name", "store_city",
                                      "store_country").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        mean("sale_total_price").alias("avg_order_value"),
    ).withColumn("report_type", F.lit("store_performance"))


def store_performance(star: Star) -> DataFrame:
    """Revenue of every store with its city, highest first."""
    return _revenue(star, ["store_id", "store_name", "store_city"]).orderBy(
        *desc_then_keys("total_revenue", ["store_id"]))


def store_revenue(star: Star) -> DataFrame:
    """Revenue of every store keyed by number, highest first."""
    return _revenue(star, ["store_id", "store_name"]).orderBy(
        *desc_then_keys("total_revenue", ["store_id"]))


# ---------------------------------------------------------------- one store, several descriptions
# Values in which one wrong letter is allowed.
SPELLED = ["store_name", "store_location", "store_city"]
MATCHES = 4


def _plain(column: str) -> Column:
    """Lower case without surrounding white space; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(column), r"(?U)^\s+|\s+$", ""), F.lit(""))


def _keys(column: str) -> Column:
    """Texts of which values that may match have one in common.

    Values one letter apart share their first or their last half, counted on the shorter one.
    """
    value, size = F.col(column), F.length(column)
    if column not in SPELLED:
        return F.array(value)
    keys = []
    for shorter in (size - 1, size):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.concat_ws(" ", shorter, F.lit("first"), F.substring(value, F.lit(1), half)),
                 F.concat_ws(" ", shorter, F.lit("last"), F.substring(value, size - (shorter - half) + 1, shorter - half))]
    return F.array_distinct(F.array(*keys))


def alike_stores(stores: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between store ids that connect all stores with ``MATCHES`` matching values.

    Each choice of so many values is looked at for itself.  Stores that are equal in them are
    linked to the first of them, never pair by pair.  Only these first ones are compared with
    others that spell a name, street or city almost alike.
    """
    plain = stores.select("store_id", *[_plain(c).alias(c) for c in STORE_ATTRS])
    choices = [F.when(F.forall(F.array(*chosen), lambda value: value.isNotNull()),
                      F.struct(F.lit(number).alias("choice"), F.array(*chosen).alias("values"),
                               F.array(*map(_keys, chosen)).alias("keys")))
               for number, chosen in enumerate(combinations(STORE_ATTRS, MATCHES))]
    chosen = plain.select("store_id", F.explode(F.array_compact(F.array(*choices))).alias("c")).select("store_id", "c.*")
    first = chosen.groupBy("choice", "values").agg(F.min("store_id").alias("b"), F.first("keys").alias("keys"))
    equal = chosen.join(first, ["choice", "values"]).select(F.col("store_id").alias("a"), "b")

    places = range(MATCHES)
    for i in places:
        first = first.withColumn(f"key{i}", F.explode(F.col("keys")[i]))
    first = first.drop("keys")
    other = first.withColumnsRenamed({"b": "a", "values": "others"})
    near = first.join(other, ["choice", *[f"key{i}" for i in places]]).where("a > b")
    for i in places:
        near = near.where(F.levenshtein(F.col("values")[i], F.col("others")[i], 1) >= 0)
    return equal.unionByName(near.select("a", "b")).where("a <> b").distinct()


def likely_same_stores(star: Star) -> DataFrame:
    """Every store with the group of stores that it is probably one with, and the group's revenue.

    Two stores are alike if four of their seven values match: equal but for case and surrounding
    white space, or one letter apart in name, street or city.  NULL and blank values match
    nothing.  Groups also join stores that are alike only through others.
    """
    groups = linked_groups(alike_stores(star.dim_stores)).withColumnRenamed("node", "store_id")
    revenue = star.store_sales().groupBy("store_id").agg(money_sum("sale_total_price").alias("revenue"))
    stores = (star.dim_stores.select("store_id").join(revenue, "store_id", "left").join(groups, "store_id", "left")
              .select("store_id", F.coalesce("group", "store_id").alias("group_id"), "revenue"))
    totals = stores.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), money_sum("revenue").alias("group_revenue"))
    return stores.join(totals, "group_id").select("store_id", "group_id", "group_size", "group_revenue")


# ---------------------------------------------------------------- check SQL (DuckDB)
def _store_sql(select: str, group: str, tail: str = "") -> str:
    return f"{SQL_LINKED_SALES} SELECT {select} FROM linked GROUP BY {group} {tail}"


TOP_STORES_SQL = _store_sql(
    f"store_id, store_name, store_city, store_country, "
    f"{sql_money('sale_total_price')} AS total_revenue",
    "1, 2, 3, 4", "ORDER BY total_revenue DESC NULLS LAST, store_id LIMIT 5")

TOP_STORES_BY_ID_SQL = _store_sql(
    f"store_id, store_name, {sql_money('sale_total_price')} AS total_revenue",
    "1, 2", "ORDER BY total_revenue DESC NULLS LAST, store_id LIMIT 5")

SALES_BY_LOCATION_SQL = f"""
SELECT store_city, store_country, {sql_money('sale_total_price')} AS total_revenue,
       CAST(count(*) AS BIGINT) AS order_count
FROM sale_records GROUP BY 1, 2
"""

STORE_AVG_ORDER_SQL = _store_sql(
    f"store_id, store_name, {sql_mean('sale_total_price')} AS avg_order_value", "1, 2")

MART_STORE_SQL = _store_sql(
    f"store_id, store_name, store_city, store_country, "
    f"{sql_money('sale_total_price')} AS total_revenue, CAST(count(*) AS BIGINT) AS order_count, "
    f"{sql_mean('sale_total_price')} AS avg_order_value, 'store_performance' AS report_type",
    "1, 2, 3, 4")

STORE_PERFORMANCE_SQL = _store_sql(
    f"store_id, store_name, store_city, {sql_money('sale_total_price')} AS total_revenue",
    "1, 2, 3")

STORE_REVENUE_SQL = _store_sql(
    f"store_id, store_name, {sql_money('sale_total_price')} AS total_revenue", "1, 2")
