"""Do the published reports add up to the revenue of the sales they were made from?"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.plans.common import sql_date

RESULT = ("target string, published_name string, stored_rows bigint, stored_revenue decimal(20,2), "
          "left_out_revenue decimal(20,2)")


class UnexplainedRevenueError(ValueError):
    """A published report lacks revenue of sales that have all that the report needs."""


@dataclass(frozen=True)
class CompleteReport:
    """A published output that covers all sales with the value it ``needs``, if any."""

    target: str
    name: str
    revenue: str = "total_revenue"
    needs: str | None = None


COMPLETE_REPORTS = [
    CompleteReport("columnar", "report_revenue_by_category", needs="product"),
    CompleteReport("columnar", "report_customers_by_country", needs="customer"),
    CompleteReport("columnar", "report_monthly_trends", "monthly_revenue", "date"),
    CompleteReport("columnar", "report_yearly_trends", "yearly_revenue", "date"),
    CompleteReport("columnar", "report_sales_by_location"),
    CompleteReport("columnar", "report_supplier_by_country", needs="product"),
    CompleteReport("wide_column", "monthly_sales", "monthly_revenue", "date"),
    CompleteReport("document", "product_vitrina", needs="product"),
    CompleteReport("document", "customer_vitrina", "total_spent", "customer"),
    CompleteReport("document", "time_vitrina", "revenue", "date"),
    CompleteReport("document", "store_vitrina"),
    CompleteReport("document", "supplier_vitrina", needs="product"),
    CompleteReport("graph", "StorePerformance"),
    CompleteReport("graph", "SupplierPerformance"),
    CompleteReport("graph", "CustomerRelation", "sale_total_price", "customer"),
    CompleteReport("key_value", "monthly_trends", "monthly_revenue", "date"),
    CompleteReport("key_value", "store_performance"),
    CompleteReport("key_value", "supplier_performance", needs="product"),
]


def reconcile(staging: DataFrame, published: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows and revenue of each complete report as published, and the revenue it leaves out.

    ``published`` holds the stored outputs by target and name.  Key-value records keep their revenue in
    the JSON text ``value``.  Raises ``UnexplainedRevenueError`` if a report leaves out more or less than
    the sales without the product id, customer id or valid date that it needs.
    """
    paid = F.col("sale_total_price")
    missing = {"product": F.col("sale_product_id").isNull(), "customer": F.col("sale_customer_id").isNull(),
               "date": parse_mdy("sale_date").isNull()}
    zero = F.lit(0).cast("decimal(20,2)")
    sums = staging.agg(F.coalesce(F.sum(paid), zero).alias("all"), *[
        F.coalesce(F.sum(F.when(lacks, paid)), zero).alias(need) for need, lacks in missing.items()]).first().asDict()

    found = None
    for report in COMPLETE_REPORTS:
        stored = published[report.target, report.name]
        revenue = F.col(report.revenue) if report.revenue in stored.columns else F.get_json_object("value", f"$.{report.revenue}")
        row = stored.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(revenue.cast("decimal(20,2)")), zero)
                         .cast("decimal(20,2)").alias("revenue"))
        found = row if found is None else found.unionByName(row)
    rows, wrong = [], []
    for report, (count, revenue) in zip(COMPLETE_REPORTS, found.collect()):  # one row for each report
        left_out = sums["all"] - revenue
        if left_out != (sums[report.needs] if report.needs else 0):
            wrong.append(f"{report.target} {report.name} ({left_out})")
        rows.append((report.target, report.name, count, revenue, left_out))
    if wrong:
        raise UnexplainedRevenueError(f"revenue left out for no known reason: {', '.join(wrong)}")
    return staging.sparkSession.createDataFrame(rows, RESULT)


# ---------------------------------------------------------------- check SQL (DuckDB)
LEFT_OUT_SQL = " UNION ALL ".join(
    f"SELECT '{r.target}' AS target, '{r.name}' AS published_name, CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20,2)) "
    f"AS left_out_revenue FROM sale_records WHERE "
    + {"product": "sale_product_id IS NULL", "customer": "sale_customer_id IS NULL", "date": f"({sql_date('sale_date')}) IS NULL",
       None: "FALSE"}[r.needs] for r in COMPLETE_REPORTS)
