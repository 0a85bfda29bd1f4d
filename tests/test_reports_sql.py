"""Every report, mart, dimension and audit with check SQL equals that SQL run by DuckDB.

The check SQL states each result directly over the raw staging records, without the
star schema, so it shares no plan with the Spark code.
"""

from __future__ import annotations

import pytest

from sqlcheck import assert_same_rows
from tillroll import catalog
from tillroll.plans import  star, stores, suppliers


def test_sales_linked_by_name_match_sql(spark, sf0001):
    # Names are shared by many stores, so larger tables give millions of rows.
    assert_same_rows(catalog.fact_sales_as_written(spark, sf0001), star.FACT_SALES_AS_WRITTEN_SQL, sf0001)
