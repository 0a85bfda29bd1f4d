"""Staging records made uniform for reporting.

Exports spell the same country in several ways, pad text with white space and write dates in
more than one form.  Here every text loses its outer white space, every known date form is read,
and spellings of one name that differ only in case become the most frequent one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.operators.joins import join_sized, measure
from tillroll.plans.audits import STAGING_LATEST_RECORDS_SQL
from tillroll.plans.common import sql_date
from tillroll.schema import DATE_COLUMNS, EXPORT_FIELDS, STAGING_COLUMNS

# Characters with the Unicode property White_Space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
               + "\u2028\u2029\u202f\u205f\u3000")
TEXT_COLUMNS = [name for name, kind in EXPORT_FIELDS if kind.simpleString() == "string"]
SPELLED_COLUMNS = ["customer_country", "seller_country", "store_country", "supplier_country",
                   "product_category", "pet_category"]


def trimmed_text(name: str) -> Column:
    """Text without leading and trailing white space; NULL if nothing is left."""
    return F.nullif(F.trim(F.col(name), F.lit(WHITE_SPACE)), F.lit(""))


def read_date(name: str) -> Column:
    """Date from ``M/d/yyyy``, ``M/d/yy`` (years 2000 to 2099), ``yyyy-M-d`` or ``d.M.yyyy`` text.

    Anything else, and a day that doesn't exist, gives NULL.
    """
    text = F.col(name)
    return F.coalesce(
        parse_mdy(text),
        F.when(text.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d")),
        F.when(text.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"), F.try_to_date(text, "d.M.yyyy")),
        F.when(text.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"), F.try_to_date(text, "M/d/yy")))


def tidy_records(records: DataFrame) -> DataFrame:
    """Trimmed text and dates read from every known form; numbers and origin stay as they are."""
    trimmed = records.withColumns({c: trimmed_text(c) for c in TEXT_COLUMNS})
    return trimmed.withColumns({c: read_date(c) for c in DATE_COLUMNS})


def spelling_changes(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values to replace, as (column_name, value, spelling).

    Of the values of a column that are equal in lower case, the one on most rows is the spelling
    of all; the first in binary order on ties.  Rows are counted in one pass and combined within each task,
    so a value on a third of all rows costs no more than a rare one.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in columns]))
    counts = records.select(pairs.alias("pair")).select("pair.*").where(
        F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    alike = Window.partitionBy("column_name", F.lower("value"))
    best = F.min(F.struct(-F.col("n"), F.col("value").alias("value"))).over(alike)["value"]
    return counts.select("column_name", "value", best.alias("spelling")).where(
        F.col("value") != F.col("spelling"))


def unify_spelling(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Records with the values listed in ``changes`` replaced, each column on its own."""
    names = records.columns
    for name in SPELLED_COLUMNS:
        own = changes.where(F.col("column_name") == name).select(
            F.col("value").alias(name), F.col("spelling").alias("__spelling"))
        records = join_sized(records, measure(own), [name], null_safe=False, how="left").withColumn(
            name, F.coalesce("__spelling", name)).drop("__spelling")
    return records.select(*names)


# ---------------------------------------------------------------- check SQL (DuckDB)
_WHITE_SPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def _tidy_sql(name: str) -> str:
    if name not in TEXT_COLUMNS:
        return name
    return f"nullif(trim({name}, {_WHITE_SPACE_SQL}), '') AS {name}"


def _any_date_sql(name: str) -> str:
    full_year = f"regexp_replace({name}, '^([0-9]+/[0-9]+/)([0-9][0-9])$', '\\1" + "20\\2')"
    return f"""coalesce({sql_date(full_year)},
       CASE WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN CAST(try_strptime({name}, '%Y-%m-%d') AS DATE) END,
       CASE WHEN regexp_full_match({name}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
            THEN CAST(try_strptime({name}, '%d.%m.%Y') AS DATE) END) AS {name}"""


def _conformed_sql(name: str) -> str:
    if name in DATE_COLUMNS:
        return _any_date_sql(name)
    if name in SPELLED_COLUMNS:
        return (f"(SELECT s.spelling FROM {name}_spelling s WHERE s.folded = lower(tidy.{name})) "
                f"AS {name}")
    return name


def _spelling_sql(name: str) -> str:
    return f"""{name}_spelling AS (
  SELECT lower({name}) AS folded, first({name} ORDER BY n DESC, {name}) AS spelling
  FROM (SELECT {name}, count(*) AS n FROM tidy WHERE {name} IS NOT NULL GROUP BY 1) GROUP BY 1)"""


CONFORMED_STAGING_SQL = f"""
WITH tidy AS (SELECT {", ".join(map(_tidy_sql, STAGING_COLUMNS))} FROM ({STAGING_LATEST_RECORDS_SQL})),
{", ".join(map(_spelling_sql, SPELLED_COLUMNS))}
SELECT {", ".join(map(_conformed_sql, STAGING_COLUMNS))} FROM tidy
"""
