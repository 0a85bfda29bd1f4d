"""Reports from the written star tables equal those from the staging records."""

from __future__ import annotations

from collections import Counter

from tillroll import catalog, jobs
from tillroll.plans.publish import COLUMNAR, DOCUMENTS, GRAPH_NODES, KEY_VALUE, WIDE_COLUMN
from tillroll.plans.star import SALES_VIEWS, Star


def _rounded(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_every_report_is_the_same_from_the_stored_star(spark, odd, tmp_path):
    staging = catalog.staging(spark, odd)
    stored, _ = jobs.build_star(staging, str(tmp_path))
    fresh = Star.from_staging(staging)
    for report in (*COLUMNAR, *DOCUMENTS, *GRAPH_NODES, *KEY_VALUE, *WIDE_COLUMN):
        assert _rounded(report.build(stored)) == _rounded(report.build(fresh)), report.name


def test_reports_share_one_join_of_sales_and_their_dimensions(spark, odd, tmp_path):
    stored, _ = jobs.build_star(catalog.staging(spark, odd), str(tmp_path))
    ready = jobs.store_sales_views(stored, str(tmp_path))
    for view in SALES_VIEWS:
        joined, read = getattr(stored, view)(), getattr(ready, view)()
        assert Counter(read.select(*joined.columns).collect()) == Counter(joined.collect())
        assert "Join" in joined._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in read._jdf.queryExecution().executedPlan().toString()


def test_a_summary_outlives_later_runs(spark, odd):
    first = catalog.job_build_star(spark, odd)
    catalog.job_publish_columnar(spark, odd)
    assert first.count() == 7
