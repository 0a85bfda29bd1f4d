"""Ordering helpers and SQL fragments shared by the report modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_then_keys(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending with NULL last, then the keys ascending with NULL first.

    Appending the keys makes every top-k and numbering a total order, so the cut
    never depends on partitioning.
    """
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]


def asc_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``; planned as a per-task top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number an already cut top-k list 1..k in ``order``; ties get different numbers."""
    from pyspark.sql import Window
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# DuckDB fragments used by the check SQL of the reports.
SQL_PARSE_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)


def sql_date(c: str) -> str:
    return SQL_PARSE_DATE.format(c=c)


def sql_mean(c: str) -> str:
    return f"CAST(sum({c}) AS DOUBLE) / count({c})"


SQL_MONEY = "CAST(sum({c}) AS DECIMAL(20,2))"


def sql_money(c: str) -> str:
    return SQL_MONEY.format(c=c)


STORE_COLS_SQL = ("store_name, store_location, store_city, store_state, store_country, "
                  "store_phone, store_email")
SUPPLIER_COLS_SQL = ("supplier_name, supplier_contact, supplier_email, supplier_phone, "
                     "supplier_address, supplier_city, supplier_country")


def sql_numbered(cols: str, id_col: str) -> str:
    """Distinct tuples of ``cols`` numbered in ascending order, NULL first."""
    order = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))
    return (f"SELECT {cols}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS {id_col} "
            f"FROM (SELECT DISTINCT {cols} FROM sale_records)")


def sql_null_safe(cols: str, left: str, right: str) -> str:
    return " AND ".join(f"{left}.{c.strip()} IS NOT DISTINCT FROM {right}.{c.strip()}"
                        for c in cols.split(","))


# Each staging row with its store number and its supplier number.
SQL_LINKED_SALES = (
    "WITH st AS (" + sql_numbered(STORE_COLS_SQL, "store_id") + "), "
    "su AS (" + sql_numbered(SUPPLIER_COLS_SQL, "supplier_id") + "), "
    "linked AS (SELECT s.*, st.store_id, su.supplier_id FROM sale_records s "
    "JOIN st ON " + sql_null_safe(STORE_COLS_SQL, "s", "st") + " "
    "JOIN su ON " + sql_null_safe(SUPPLIER_COLS_SQL, "s", "su") + ") "
)
