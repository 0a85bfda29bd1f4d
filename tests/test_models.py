"""Learned customer segments and the monthly revenue forecast.

Neither has a fixed answer, so the tests check what must hold: segment features
against DuckDB, segments against well-separated groups built here, and the forecast
against a series it can recover exactly and against held-out months.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll.plans import calendar, customers
from tillroll.plans.star import Star
from tillroll.sources import staging as staging_source

SALES_SCHEMA = "sale_customer_id int, sale_date string, sale_total_price decimal(10,2)"


def _groups_rows():
    """Three made-up customer groups far apart in spend and recency, plus odd rows."""
    rows = []
    for c in range(1, 11):            # big, frequent, recent spenders
        rows += [(c, f"12/{d}/2023", Decimal("900.00")) for d in range(1, 21)]
    for c in range(11, 21):           # occasional mid spenders
        rows += [(c, "6/1/2023", Decimal("60.00")), (c, "6/2/2023", Decimal("60.00"))]
    for c in range(21, 31):           # one old small sale each
        rows.append((c, "1/5/2019", Decimal("5.00")))
    rows += [
        (31, "n/a", Decimal("10.00")),     # no valid date: recency imputed
        (32, "3/3/2021", None),            # no amount
        (None, "3/3/2021", Decimal("1.00")),  # no customer: not a segment row
        (1, "12/1/2023", Decimal("900.00")),  # exact repeat, counted again
    ]
    return rows


def test_segments_cover_each_customer_once(spark):
    sales = spark.createDataFrame(_groups_rows(), SALES_SCHEMA)
    out = customers.customer_segments(sales, k=3, seed=11)
    rows = out.collect()
    assert sorted(r.customer_id for r in rows) == list(range(1, 33))
    assert {r.segment for r in rows} <= {0, 1, 2}


def test_segments_separate_built_groups(spark):
    sales = spark.createDataFrame(_groups_rows(), SALES_SCHEMA)
    seg = {r.customer_id: r.segment
           for r in customers.customer_segments(sales, k=3, seed=11).collect()}
    groups = [range(1, 11), range(11, 21), range(21, 31)]
    labels = [{seg[c] for c in g} for g in groups]
    assert all(len(s) == 1 for s in labels)
    assert len(set.union(*labels)) == 3


def test_segment_features_match_sql(spark):
    sales = spark.createDataFrame(_groups_rows(), SALES_SCHEMA)
    got = {r.customer_id: (r.total_spent, r.purchase_count)
           for r in customers.customer_features(sales).collect()}
    con = duckdb.connect()
    con.register("sales", sales.toPandas())
    want = {int(c): (s, int(n)) for c, s, n in con.execute(
        "SELECT sale_customer_id, sum(sale_total_price), count(*) FROM sales "
        "WHERE sale_customer_id IS NOT NULL GROUP BY 1").fetchall()}
    assert set(got) == set(want)
    for c, (spent, n) in want.items():
        assert got[c][1] == n
        assert (got[c][0] is None) == (spent is None)
        if spent is not None:
            assert float(got[c][0]) == pytest.approx(float(spent))


def test_segments_on_tables_cover_every_customer(spark, sf0001):
    sales = staging_source.read_staging(spark, sf0001)
    pdf = customers.customer_segments(sales, k=4, seed=3).toPandas()
    assert pdf["customer_id"].is_unique
    assert (pdf["distance_sq"] >= 0).all()
    n_customers = sales.where(F.col("sale_customer_id").isNotNull()) \
        .select("sale_customer_id").distinct().count()
    assert len(pdf) == n_customers


def _series(start: dt.date, months: int, base: float, slope: float, bumps: dict[int, float]):
    rows = []
    for i in range(months):
        y, m = start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1
        rows.append((dt.date(y, m, 1), Decimal(f"{base + slope * i + bumps.get(m, 0.0):.2f}")))
    return rows


def test_forecast_recovers_trend_and_year_end_peak(spark):
    bumps = {11: 500.0, 12: 1200.0}
    history = spark.createDataFrame(_series(dt.date(2019, 1, 1), 48, 1000.0, 10.0, bumps),
                                    "period_start date, revenue decimal(20,2)")
    out = calendar.forecast_monthly_revenue(history, horizon=12).collect()
    want = _series(dt.date(2023, 1, 1), 60, 1000.0 + 480.0, 10.0, bumps)[:12]
    assert [r.period_start for r in out] == [d for d, _ in want]
    for r, (_, v) in zip(out, want):
        assert r.forecast_revenue == pytest.approx(float(v), abs=1e-3)
        assert r.forecast_revenue == pytest.approx(r.trend + r.seasonal, abs=1e-6)


def test_forecast_counts_missing_months_as_zero(spark):
    rows = _series(dt.date(2020, 1, 1), 36, 100.0, 0.0, {})
    gapped = [r for r in rows if r[0] != dt.date(2021, 6, 1)]
    history = spark.createDataFrame(gapped, "period_start date, revenue decimal(20,2)")
    out = calendar.forecast_monthly_revenue(history, horizon=12).collect()
    june = [r for r in out if r.month == 6][0]
    assert june.forecast_revenue < 100.0 - 1.0
    assert len(out) == 12 and out[0].period_start == dt.date(2023, 1, 1)


def test_forecast_beats_history_mean_on_held_out_year(spark):
    # Made-up revenue for the test: a trend, a year-end peak and seeded noise.
    noise = random.Random(5)
    series = [(d, v + Decimal(f"{noise.gauss(0, 60):.2f}"))
              for d, v in _series(dt.date(2018, 1, 1), 72, 1000.0, 8.0, {11: 500.0, 12: 900.0})]
    train, held_out = series[:-12], dict(series[-12:])
    history = spark.createDataFrame(train, "period_start date, revenue decimal(20,2)")
    forecast = {r.period_start: r.forecast_revenue
                for r in calendar.forecast_monthly_revenue(history, 12).collect()}
    assert set(forecast) == set(held_out)
    mean = sum(float(v) for _, v in train) / len(train)
    model_err = sum(abs(forecast[d] - float(v)) for d, v in held_out.items())
    assert model_err < 0.3 * sum(abs(mean - float(v)) for v in held_out.values())


def test_forecast_stays_near_history_mean_where_sales_have_no_season(spark, sf001):
    history = calendar.monthly_revenue_history(
        Star.from_staging(staging_source.read_staging(spark, sf001)))
    last = history.agg(F.max("period_start")).first()[0]
    cut = dt.date(last.year - 1, last.month, 1)
    train = history.where(F.col("period_start") <= F.lit(cut))
    test = {r.period_start: float(r.revenue)
            for r in history.where(F.col("period_start") > F.lit(cut)).collect()}
    forecast = {r.period_start: r.forecast_revenue
                for r in calendar.forecast_monthly_revenue(train, 12).collect()}
    mean = float(train.agg(F.avg("revenue")).first()[0])
    months = [d for d in test if d in forecast]
    assert months
    model_err = sum(abs(forecast[d] - test[d]) for d in months)
    mean_err = sum(abs(mean - test[d]) for d in months)
    assert model_err <= mean_err * 1.5
