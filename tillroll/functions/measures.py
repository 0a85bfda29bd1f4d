"""Aggregate measures with the semantics every report shares.

* Sums skip NULLs and are NULL when every value is NULL (Spark's ``sum``).
  Money sums stay exact as ``decimal(20,2)``; unit sums are ``bigint``.
* Means are the exact sum of the non-NULL values divided by their count, as a
  double, NULL when there is none.  Dividing an exact decimal sum once gives the
  same double on every engine, which a decimal ``avg`` does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str) -> Column:
    return F.sum(_col(c)).cast("decimal(20,2)")


def unit_sum(c: Column | str) -> Column:
    return F.sum(_col(c)).cast("bigint")


def mean(c: Column | str) -> Column:
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


# Rating bands: High from 4.00, Medium from 3.00, otherwise (NULL included) Low.
HIGH_RATING = 4.00
MEDIUM_RATING = 3.00


def rating_band(c: Column | str) -> Column:
    c = _col(c)
    return (F.when(c >= F.lit(HIGH_RATING), F.lit("High"))
            .when(c >= F.lit(MEDIUM_RATING), F.lit("Medium"))
            .otherwise(F.lit("Low")))
