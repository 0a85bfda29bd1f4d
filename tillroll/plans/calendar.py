"""Time reports: monthly and yearly trends, period comparisons and a revenue forecast.

Reports read the star's time view: sales whose date text is an exact M/d/yyyy day,
with the year and month of that date.  Months without sales are absent; nothing is
gap-filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import mean, money_sum
from tillroll.plans.common import asc_keys, sql_date, sql_mean, sql_money
from tillroll.plans.star import Star
from tillroll.session import ensure_checkpoint_dir

MONTH = ["year", "month"]


def monthly_trends(star: Star) -> DataFrame:
    """Revenue and number of sales per month, in calendar order."""
    return star.time_sales().groupBy(*MONTH).agg(
        money_sum("sale_total_price").alias("monthly_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("order_count")).orderBy(*asc_keys(MONTH))


def yearly_trends(star: Star) -> DataFrame:
    return star.time_sales().groupBy("year").agg(
        money_sum("sale_total_price").alias("yearly_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("order_count")).orderBy(*asc_keys(["year"]))


def avg_order_by_month(star: Star) -> DataFrame:
    return star.time_sales().groupBy(*MONTH).agg(
        mean("sale_total_price").alias("avg_order_value")).orderBy(*asc_keys(MONTH))


def monthly_sales(star: Star) -> DataFrame:
    """Revenue per month, keyed by (year, month)."""
    return star.time_sales().groupBy(*MONTH).agg(
        money_sum("sale_total_price").alias("monthly_revenue")).orderBy(*asc_keys(MONTH))


def labelled_monthly_sales(star: Star) -> DataFrame:
    """:func:`monthly_sales` with a ``period_id`` such as ``2021-3`` (no zero padding)."""
    return monthly_sales(star).withColumn(
        "period_id", F.concat(F.col("year").cast("string"), F.lit("-"),
                              F.col("month").cast("string")))


def mart_time(star: Star) -> DataFrame:
    """Per month: revenue, number of sales and mean sale amount."""
    return star.time_sales().groupBy(*MONTH).agg(
        money_sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        mean("sale_total_price").alias("avg_order_size"),
    ).withColumn("report_type", F.lit("time_trends"))


def revenue_period_comparison(star: Star, grain: str = "month", offset: int = 1) -> DataFrame:
    """Each period's revenue beside the period ``offset`` grains earlier.

    ``grain`` is ``month`` or ``year``.  The earlier period is found by date
    arithmetic and a join, not by the previous row, so a gap in the calendar gives a
    NULL comparison instead of bridging to an older period.
    """
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    unit = "MM" if grain == "month" else "year"
    months_back = offset if grain == "month" else 12 * offset
    periods = star.time_sales().groupBy(F.trunc("sale_date", unit).alias("period_start")).agg(
        money_sum("sale_total_price").alias("revenue"))
    earlier = periods.select(
        F.add_months("period_start", months_back).alias("period_start"),
        F.col("revenue").alias("previous_revenue"))
    joined = periods.join(earlier, "period_start", "left")
    change = (F.col("revenue") - F.col("previous_revenue")).cast("decimal(20,2)")
    ratio = F.try_divide(change.cast("double"), F.col("previous_revenue").cast("double"))
    return joined.select(
        "period_start", "revenue", "previous_revenue", change.alias("change"),
        F.when(F.col("previous_revenue") != 0, ratio).cast("double").alias("change_ratio"),
    ).orderBy("period_start")


# ---------------------------------------------------------------- forecast
def monthly_revenue_history(star: Star) -> DataFrame:
    """Revenue per calendar month (first day of the month), months with sales only."""
    return star.time_sales().groupBy(F.trunc("sale_date", "MM").alias("period_start")).agg(
        money_sum("sale_total_price").alias("revenue"))


def _season_features(period: Column, origin: Column) -> list[Column]:
    """Months since ``origin`` (the trend) and one 0/1 column per calendar month but
    January (the seasonal shape, November and December included)."""
    t = F.months_between(period, origin).cast("double").alias("__t")
    month = F.month(period)
    return [t, *[(month == m).cast("double").alias(f"__m{m}") for m in range(2, 13)]]


def forecast_monthly_revenue(history: DataFrame, horizon: int = 12) -> DataFrame:
    """Least-squares trend plus month-of-year seasonality, projected ``horizon`` months.

    ``history`` holds ``period_start`` (first day of a month) and ``revenue``.  The
    model is revenue = a + b t + s(month): a straight trend in months and one offset
    per calendar month, which is how the November and December peaks enter.  Spark ML
    fits it; the history has one row per month, so it is small whatever the data size.
    A month inside the history without a row counts as zero revenue.  The months to
    forecast follow the newest month of the history.  Returns
    ``period_start``, ``year``, ``month``, ``forecast_revenue``, ``trend`` and
    ``seasonal`` (the forecast is their sum).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    origin = history.select(F.min("period_start")).scalar()
    last = history.select(F.max("period_start")).scalar()
    names = ["__t", *[f"__m{m}" for m in range(2, 13)]]
    calendar = history.limit(1).select(F.explode(F.sequence(
        origin, last, F.expr("INTERVAL 1 MONTH"))).alias("period_start"))
    history = calendar.join(history, "period_start", "left").select(
        "period_start", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    train = history.select(*_season_features(F.col("period_start"), origin),
                           F.col("revenue").cast("double").alias("__y"))
    assembler = VectorAssembler(inputCols=names, outputCol="__x")
    model = LinearRegression(featuresCol="__x", labelCol="__y", regParam=0.0,
                             solver="normal").fit(assembler.transform(train))
    coef = [float(c) for c in model.coefficients]
    future = history.limit(1).select(
        F.explode(F.sequence(F.add_months(last, 1), F.add_months(last, horizon),
                             F.expr("INTERVAL 1 MONTH"))).alias("period_start"))
    feats = future.select("period_start", *_season_features(F.col("period_start"), origin))
    trend = F.lit(float(model.intercept)) + F.lit(coef[0]) * F.col("__t")
    seasonal = F.lit(0.0)
    for weight, name in zip(coef[1:], names[1:]):
        seasonal = seasonal + F.lit(weight) * F.col(name)
    return feats.select(
        "period_start", F.year("period_start").alias("year"),
        F.month("period_start").alias("month"),
        (trend + seasonal).alias("forecast_revenue"), trend.alias("trend"),
        seasonal.alias("seasonal")).orderBy("period_start")


def sales_forecast(star: Star, horizon: int = 12) -> DataFrame:
    """Forecast of monthly revenue for the ``horizon`` months after the last sale month."""
    history = monthly_revenue_history(star)
    # One row per month: kept once, so that neither the fit nor the forecast reads the sales again.
    ensure_checkpoint_dir(history.sparkSession)
    return forecast_monthly_revenue(history.checkpoint(eager=True), horizon)


# ---------------------------------------------------------------- check SQL (DuckDB)
_DATED = f"""
(SELECT {sql_date('sale_date')} AS d, sale_total_price FROM sale_records)
"""
_DATED_ROWS = f"FROM {_DATED} WHERE d IS NOT NULL"

MONTHLY_TRENDS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       {sql_money('sale_total_price')} AS monthly_revenue, CAST(count(*) AS BIGINT) AS order_count
{_DATED_ROWS}
GROUP BY 1, 2 ORDER BY 1, 2
"""

YEARLY_TRENDS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, {sql_money('sale_total_price')} AS yearly_revenue,
       CAST(count(*) AS BIGINT) AS order_count
{_DATED_ROWS}
GROUP BY 1 ORDER BY 1
"""

AVG_ORDER_BY_MONTH_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       {sql_mean('sale_total_price')} AS avg_order_value
{_DATED_ROWS}
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       {sql_money('sale_total_price')} AS monthly_revenue
{_DATED_ROWS}
GROUP BY 1, 2 ORDER BY 1, 2
"""

LABELLED_MONTHLY_SALES_SQL = f"""
SELECT *, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS period_id
FROM ({MONTHLY_SALES_SQL})
"""

MART_TIME_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       {sql_money('sale_total_price')} AS revenue, CAST(count(*) AS BIGINT) AS order_count,
       {sql_mean('sale_total_price')} AS avg_order_size, 'time_trends' AS report_type
{_DATED_ROWS}
GROUP BY 1, 2
"""


def _comparison_sql(trunc_unit: str, interval: str) -> str:
    return f"""
WITH p AS (SELECT CAST(date_trunc('{trunc_unit}', d) AS DATE) AS period_start,
                  {sql_money('sale_total_price')} AS revenue
           {_DATED_ROWS} GROUP BY 1)
SELECT p.period_start, p.revenue, q.revenue AS previous_revenue,
       CAST(p.revenue - q.revenue AS DECIMAL(20,2)) AS change,
       CASE WHEN q.revenue <> 0 THEN CAST(p.revenue - q.revenue AS DOUBLE)
            / CAST(q.revenue AS DOUBLE) END AS change_ratio
FROM p LEFT JOIN p q ON q.period_start = CAST(p.period_start - INTERVAL {interval} AS DATE)
ORDER BY 1
"""


REVENUE_MONTH_OVER_MONTH_SQL = _comparison_sql("month", "1 MONTH")
REVENUE_YEAR_OVER_YEAR_SQL = _comparison_sql("year", "1 YEAR")
