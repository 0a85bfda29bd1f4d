"""Star schema: six dimensions, the fact table, and the joined views reports read.

Two ways of linking a sale to its dimension rows are offered:

* ``exact`` (default): each sale links to the dimension rows built from its own
  values.  Stores and suppliers match on all seven columns with NULL equal to NULL,
  so every sale keeps exactly one store and supplier number.  Customers, sellers and
  products may carry several attribute versions per id; a version key (a 64-bit hash
  of the attributes and their NULL flags) links the fact row to its own version.
* ``as_written``: stores and suppliers are looked up by name only and customers and
  products by id only, as the original pipeline did.  A sale is repeated once per
  store, supplier or version sharing its name or id, and sales with a NULL name drop out.

When the star is built straight from staging records in exact mode, a sale's own
dimension values sit in its staging row, so product, customer and time views are
plain projections of those rows and need no join at all; only store and supplier
numbers are attached, through a broadcast of the measured dimension.  A star read back
from storage rebuilds the same views by joining on the version keys; when many reports
share it, the joined views can be stored beside its tables (``SALES_VIEWS``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.operators.joins import SizedTable, join_sized, measure
from tillroll.operators.numbering import number_rows
from tillroll.plans.common import (SQL_LINKED_SALES, STORE_COLS_SQL, SUPPLIER_COLS_SQL, sql_date,
                                   sql_numbered)
from tillroll.schema import (CUSTOMER_ATTRS, FACT_COLUMNS, PRODUCT_ATTRS, SELLER_ATTRS,
                             STORE_ATTRS, SUPPLIER_ATTRS)

LINKS = ("exact", "as_written")

# Version-key columns kept beside the contract columns in stored star tables.
VERSION_COLUMNS = {
    "customer": "customer_version",
    "seller": "seller_version",
    "product": "product_version",
}

# Views of sales with their dimension's attributes that a stored star can keep ready for reports.
SALES_VIEWS = ("product_sales", "customer_sales")


def version_key(attrs: list[str | Column]) -> Column:
    """64-bit hash of attribute values with their NULL flags.

    The NULL flags keep (NULL, 'a') apart from ('a', NULL).  It is compared together
    with the natural id, so only versions of one id could ever collide.
    """
    parts: list[Column] = []
    for attr in attrs:
        value = F.col(attr) if isinstance(attr, str) else attr
        parts += [value, value.isNull()]
    return F.xxhash64(*parts)


def product_attrs_parsed() -> list[Column]:
    """The 13 product attributes with the two product dates parsed."""
    out = []
    for c in PRODUCT_ATTRS:
        out.append(parse_mdy(c).alias(c) if c.endswith("_date") else F.col(c))
    return out


def _dim_customers(staging: DataFrame, with_links: bool) -> DataFrame:
    cols = [F.col("sale_customer_id").alias("customer_id"), *CUSTOMER_ATTRS]
    dim = staging.select(*cols).distinct()
    if with_links:
        dim = dim.withColumn("customer_version", version_key(CUSTOMER_ATTRS))
    return dim


def _dim_sellers(staging: DataFrame, with_links: bool) -> DataFrame:
    dim = staging.select(F.col("sale_seller_id").alias("seller_id"), *SELLER_ATTRS).distinct()
    if with_links:
        dim = dim.withColumn("seller_version", version_key(SELLER_ATTRS))
    return dim


def _dim_products(staging: DataFrame, with_links: bool) -> DataFrame:
    dim = staging.select(F.col("sale_product_id").alias("product_id"),
                         *product_attrs_parsed()).distinct()
    if with_links:
        dim = dim.withColumn("product_version", version_key(PRODUCT_ATTRS))
    return dim


def calendar_parts(date: str) -> list[Column]:
    """Year, month, day, quarter and ISO week of a date column."""
    d = F.col(date)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
            F.quarter(d).alias("quarter"), F.weekofyear(d).alias("week")]


def dim_time_of(dates: DataFrame) -> DataFrame:
    """Calendar parts of every distinct date in column ``sale_date``; ISO week beside year."""
    return dates.select("sale_date").distinct().select("sale_date", *calendar_parts("sale_date"))


def numbered_dimension(staging: DataFrame, attrs: list[str], id_col: str) -> SizedTable:
    """Distinct attribute tuples numbered 1..N in ascending order of all attributes."""
    distinct = staging.select(*attrs).distinct()
    numbered, rows, nbytes = number_rows(distinct, attrs, id_col)
    return SizedTable(numbered.select(*attrs, F.col(id_col).cast("int").alias(id_col)), rows, nbytes)


def _numbers_by_hash(dim: SizedTable, attrs: list[str], entity: str) -> SizedTable:
    """Numbers of a dimension by two independent 64-bit hashes of its attributes."""
    numbers = dim.df.select(*_number_hashes(attrs, entity), f"{entity}_id")
    return SizedTable(numbers, dim.rows, dim.rows * 8 * len(numbers.columns))


def _number_hashes(attrs: list[str], entity: str) -> list[Column]:
    return [version_key(attrs).alias(f"{entity}_version"), version_key([F.lit(entity), *attrs]).alias(f"__{entity}_check")]


class Star:
    """The star tables and the subject views the reports are written against."""

    def __init__(self, *, staging: DataFrame | None = None,
                 tables: dict[str, DataFrame] | None = None, link: str = "exact"):
        if link not in LINKS:
            raise ValueError(f"link must be one of {LINKS}, got {link!r}")
        if staging is None and tables is None:
            raise ValueError("a star needs staging records or stored tables")
        self.link = link
        self._staging = staging
        self._tables = dict(tables or {})

    # ------------------------------------------------------------------ building
    @classmethod
    def from_staging(cls, staging: DataFrame, link: str = "exact") -> Star:
        return cls(staging=staging, link=link)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], link: str = "exact") -> Star:
        return cls(tables=tables, link=link)

    @property
    def staging(self) -> DataFrame:
        if self._staging is None:
            raise ValueError("this star was read from storage and has no staging rows")
        return self._staging

    def _stored(self, name: str) -> DataFrame | None:
        return self._tables.get(name)

    def _stored_or(self, name: str, build) -> DataFrame:
        stored = self._tables.get(name)
        return stored if stored is not None else build()

    def _with_links(self) -> bool:
        return self.link == "exact"

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._stored_or("dim_customers",
                               lambda: _dim_customers(self.staging, self._with_links()))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self._stored_or("dim_sellers",
                               lambda: _dim_sellers(self.staging, self._with_links()))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._stored_or("dim_products",
                               lambda: _dim_products(self.staging, self._with_links()))

    @cached_property
    def stores(self) -> SizedTable:
        stored = self._stored("dim_stores")
        if stored is not None:
            return measure(stored)
        return numbered_dimension(self.staging, STORE_ATTRS, "store_id")

    @cached_property
    def suppliers(self) -> SizedTable:
        stored = self._stored("dim_suppliers")
        if stored is not None:
            return measure(stored)
        return numbered_dimension(self.staging, SUPPLIER_ATTRS, "supplier_id")

    @property
    def dim_stores(self) -> DataFrame:
        return self.stores.df

    @property
    def dim_suppliers(self) -> DataFrame:
        return self.suppliers.df

    @cached_property
    def dim_time(self) -> DataFrame:
        stored = self._stored("dim_time")
        if stored is not None:
            return stored
        return dim_time_of(self.staging.select(parse_mdy("sale_date").alias("sale_date")))

    @cached_property
    def fact_sales(self) -> DataFrame:
        """Fact rows; in exact mode with the five version keys after the contract columns."""
        stored = self._stored("fact_sales")
        if stored is not None:
            return stored
        sale = [F.col("id"), F.col("sale_customer_id").alias("customer_id"), F.col("sale_seller_id").alias("seller_id"),
                F.col("sale_product_id").alias("product_id"), parse_mdy("sale_date").alias("sale_date"),
                F.col("sale_quantity"), F.col("sale_total_price")]
        if self.link == "exact":
            # Attributes become hashes before the joins, so no text is looked up or shuffled.
            linked = self.staging.select(
                *sale, version_key(CUSTOMER_ATTRS).alias("customer_version"),
                version_key(SELLER_ATTRS).alias("seller_version"),
                version_key(product_attrs_parsed()).alias("product_version"),
                *_number_hashes(STORE_ATTRS, "store"), *_number_hashes(SUPPLIER_ATTRS, "supplier"))
            for entity, dim, attrs in (("store", self.stores, STORE_ATTRS), ("supplier", self.suppliers, SUPPLIER_ATTRS)):
                linked = join_sized(linked, _numbers_by_hash(dim, attrs, entity),
                                    [f"{entity}_version", f"__{entity}_check"], null_safe=False)
            extra = ["customer_version", "seller_version", "product_version", "store_version", "supplier_version"]
        else:
            linked = self.staging.select(*sale, "store_name", "supplier_name")
            linked = join_sized(linked, self._by_name(self.stores, "store"), ["store_name"], null_safe=False)
            linked = join_sized(linked, self._by_name(self.suppliers, "supplier"), ["supplier_name"], null_safe=False)
            extra = []
        return linked.select(*FACT_COLUMNS, *extra)

    @staticmethod
    def _by_name(dim: SizedTable, entity: str) -> SizedTable:
        """Names and numbers of a dimension; its measured size stays an upper bound."""
        return SizedTable(dim.df.select(f"{entity}_name", f"{entity}_id"), dim.rows, dim.bytes)

    def contract_fact(self) -> DataFrame:
        return self.fact_sales.select(*FACT_COLUMNS)

    def with_views(self, views: dict[str, DataFrame]) -> Star:
        """This stored star with some of its ``SALES_VIEWS`` read from storage instead of joined for each report."""
        return Star.from_tables({**self._tables, **views}, link=self.link)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_sellers": self.dim_sellers,
            "dim_products": self.dim_products,
            "dim_stores": self.dim_stores,
            "dim_suppliers": self.dim_suppliers,
            "dim_time": self.dim_time,
            "fact_sales": self.fact_sales,
        }

    # ------------------------------------------------------------------ views
    def _projected(self) -> bool:
        return self._staging is not None and self.link == "exact"

    def _fact_join(self, dim: DataFrame, entity: str, id_col: str) -> DataFrame:
        fact = self.fact_sales.where(F.col(id_col).isNotNull())
        keys = [id_col]
        if self.link == "exact":
            keys.append(VERSION_COLUMNS[entity])
        dim = dim.where(F.col(id_col).isNotNull())
        fact_cols = [c for c in fact.columns if c not in dim.columns or c in keys]
        return fact.select(*fact_cols).join(dim, keys)

    def product_sales(self) -> DataFrame:
        """Sales with a product id, each with its product's attributes (dates parsed)."""
        if self._projected():
            return self.staging.where(F.col("sale_product_id").isNotNull()).select(
                F.col("sale_product_id").alias("product_id"), *product_attrs_parsed(),
                "sale_quantity", "sale_total_price", *SUPPLIER_ATTRS)
        return self._stored_or("product_sales", lambda: self._fact_join(self.dim_products, "product", "product_id").select(
            "product_id", *PRODUCT_ATTRS, "supplier_id", "sale_quantity", "sale_total_price"))

    def customer_sales(self) -> DataFrame:
        """Sales with a customer id, each with its customer's attributes."""
        if self._projected():
            return self.staging.where(F.col("sale_customer_id").isNotNull()).select(
                F.col("sale_customer_id").alias("customer_id"), *CUSTOMER_ATTRS,
                "sale_quantity", "sale_total_price")
        return self._stored_or("customer_sales", lambda: self._fact_join(self.dim_customers, "customer", "customer_id").select(
            "customer_id", *CUSTOMER_ATTRS, "sale_quantity", "sale_total_price"))

    def time_sales(self) -> DataFrame:
        """Sales with a valid date, with its year and month (the calendar join, folded)."""
        if self._projected():
            dated = self.staging.select(parse_mdy("sale_date").alias("sale_date"),
                                        "sale_quantity", "sale_total_price")
        else:
            dated = self.fact_sales.select("sale_date", "sale_quantity", "sale_total_price")
        return dated.where(F.col("sale_date").isNotNull()).select(
            "sale_date", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
            "sale_quantity", "sale_total_price")

    def store_sales(self) -> DataFrame:
        """Every sale with its store number and that store's seven attributes."""
        if self._projected():
            return join_sized(self.staging.select(*STORE_ATTRS, "sale_total_price"),
                              self.stores, STORE_ATTRS, null_safe=True)
        fact = self.fact_sales.select("store_id", "sale_total_price")
        return self._join_numbered(fact, self.stores, "store_id")

    def store_rows(self) -> DataFrame:
        """Every sale with its store's seven attributes; no store number needed."""
        if self._projected():
            return self.staging.select(*STORE_ATTRS, "sale_total_price")
        return self.store_sales()

    def sale_measures(self) -> DataFrame:
        """Every sale's customer id, product id, quantity and amount (the whole fact table)."""
        if self._projected():
            return self.staging.select(
                F.col("sale_customer_id").alias("customer_id"),
                F.col("sale_product_id").alias("product_id"),
                "sale_quantity", "sale_total_price")
        return self.fact_sales.select("customer_id", "product_id", "sale_quantity",
                                      "sale_total_price")

    def supplier_sales(self) -> DataFrame:
        """Every sale with its supplier number and attributes, with or without a product."""
        if self._projected():
            return join_sized(
                self.staging.select(*SUPPLIER_ATTRS, "sale_product_id", "product_price",
                                    "sale_total_price"),
                self.suppliers, SUPPLIER_ATTRS, null_safe=True)
        fact = self.fact_sales.select("supplier_id", "product_id", "sale_total_price")
        return self._join_numbered(fact, self.suppliers, "supplier_id")

    def supplier_product_sales(self) -> DataFrame:
        """Product-linked sales with supplier number, supplier attributes and list price."""
        if self._projected():
            sales = self.supplier_sales().where(F.col("sale_product_id").isNotNull())
            return sales.withColumnRenamed("sale_product_id", "product_id")
        sales = self.product_sales().select("supplier_id", "product_id", "product_price", "sale_total_price")
        return self._join_numbered(sales, self.suppliers, "supplier_id")

    @staticmethod
    def _join_numbered(fact: DataFrame, dim: SizedTable, id_col: str) -> DataFrame:
        return join_sized(fact, dim, [id_col], null_safe=False)

    def product_version_volumes(self) -> DataFrame:
        """Units sold per product version (id plus 13 attributes), versions with a non-NULL id.

        Aggregates the sales first, so only one row per version meets the dimension.
        """
        if self._projected():
            sales = self.staging.where(F.col("sale_product_id").isNotNull()).select(
                F.col("sale_product_id").alias("product_id"), *product_attrs_parsed(),
                "sale_quantity")
            return sales.groupBy("product_id", *PRODUCT_ATTRS).agg(
                F.sum("sale_quantity").cast("bigint").alias("sales_volume"))
        keys = ["product_id"] + (["product_version"] if self.link == "exact" else [])
        volumes = (self.fact_sales.where(F.col("product_id").isNotNull())
                   .groupBy(*keys).agg(F.sum("sale_quantity").cast("bigint")
                                       .alias("sales_volume")))
        return self.dim_products.where(F.col("product_id").isNotNull()).join(volumes, keys)


# ---------------------------------------------------------------- check SQL (DuckDB)
DIM_CUSTOMERS_SQL = f"""
SELECT DISTINCT sale_customer_id AS customer_id, {', '.join(CUSTOMER_ATTRS)} FROM sale_records
"""

DIM_SELLERS_SQL = f"""
SELECT DISTINCT sale_seller_id AS seller_id, {', '.join(SELLER_ATTRS)} FROM sale_records
"""

DIM_STORES_SQL = sql_numbered(STORE_COLS_SQL, "store_id")
DIM_SUPPLIERS_SQL = sql_numbered(SUPPLIER_COLS_SQL, "supplier_id")

DIM_TIME_SQL = f"""
SELECT DISTINCT d AS sale_date, year(d) AS year, month(d) AS month, day(d) AS day,
       quarter(d) AS quarter, weekofyear(d) AS week
FROM (SELECT {sql_date('sale_date')} AS d FROM sale_records)
"""

_FACT_COLUMNS_SQL = f"""
id, sale_customer_id AS customer_id, sale_seller_id AS seller_id, sale_product_id AS product_id,
store_id, supplier_id, {sql_date('sale_date')} AS sale_date, sale_quantity, sale_total_price
"""

FACT_SALES_SQL = f"{SQL_LINKED_SALES} SELECT {_FACT_COLUMNS_SQL} FROM linked"

FACT_SALES_AS_WRITTEN_SQL = f"""
SELECT {_FACT_COLUMNS_SQL} FROM sale_records
JOIN (SELECT store_name, store_id FROM ({DIM_STORES_SQL})) USING (store_name)
JOIN (SELECT supplier_name, supplier_id FROM ({DIM_SUPPLIERS_SQL})) USING (supplier_name)
"""
