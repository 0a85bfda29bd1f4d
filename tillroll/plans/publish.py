"""The five report sets: which report is published under which name, with which key.

Reports that several targets publish (top products, top customers, product ratings)
are defined once and referenced by query name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.plans import audits, calendar, customers, products, stores, suppliers
from tillroll.plans.star import Star

ReportFn = Callable[[Star], DataFrame]

# Every distinct report query the publishing jobs use, by query name.
REPORTS: dict[str, ReportFn] = {
    "report_top_products": products.top_products,
    "report_revenue_by_category": products.revenue_by_category,
    "report_product_ratings": products.product_ratings,
    "report_top_customers": customers.top_customers,
    "report_customers_by_country": customers.customers_by_country,
    "report_customer_avg_order": customers.customer_avg_order,
    "report_monthly_trends": calendar.monthly_trends,
    "report_yearly_trends": calendar.yearly_trends,
    "report_avg_order_by_month": calendar.avg_order_by_month,
    "report_top_stores": stores.top_stores,
    "report_sales_by_location": stores.sales_by_location,
    "report_store_avg_order": stores.store_avg_order,
    "report_top_suppliers": suppliers.top_suppliers,
    "report_supplier_avg_price": suppliers.supplier_avg_price,
    "report_supplier_by_country": suppliers.supplier_by_country,
    "report_highest_rated": products.highest_rated,
    "report_lowest_rated": products.lowest_rated,
    "report_rating_correlation": products.rating_vs_units,
    "report_most_reviewed": products.most_reviewed,
    "wide_top_customers": customers.top_spenders,
    "wide_monthly_sales": calendar.monthly_sales,
    "wide_top_stores": stores.top_stores_by_id,
    "wide_top_suppliers": suppliers.top_suppliers_by_id,
    "mart_product": products.mart_product,
    "mart_customer": customers.mart_customer,
    "mart_time": calendar.mart_time,
    "mart_store": stores.mart_store,
    "mart_supplier": suppliers.mart_supplier,
    "mart_quality": products.mart_quality,
    "node_top_product": products.top_products_by_revenue,
    "node_store_performance": stores.store_performance,
    "node_supplier_performance": suppliers.supplier_performance,
    "node_customer_relation": customers.customer_relation,
    "kv_top_products": products.ranked_top_products,
    "kv_top_customers": customers.ranked_top_spenders,
    "kv_monthly_trends": calendar.labelled_monthly_sales,
    "kv_store_performance": stores.store_revenue,
    "kv_supplier_performance": suppliers.supplier_revenue_price,
    "kv_summary_stats": audits.summary_stats,
}


@dataclass(frozen=True)
class Publication:
    """One published output: its name at the target, the query behind it, its key."""

    name: str
    query: str
    keys: tuple[str, ...] = ()

    def build(self, star: Star) -> DataFrame:
        return REPORTS[self.query](star)


COLUMNAR = [Publication(q, q) for q in [
    "report_top_products", "report_revenue_by_category", "report_product_ratings",
    "report_top_customers", "report_customers_by_country", "report_customer_avg_order",
    "report_monthly_trends", "report_yearly_trends", "report_avg_order_by_month",
    "report_top_stores", "report_sales_by_location", "report_store_avg_order",
    "report_top_suppliers", "report_supplier_avg_price", "report_supplier_by_country",
    "report_highest_rated", "report_lowest_rated", "report_rating_correlation",
    "report_most_reviewed",
]]

WIDE_COLUMN = [
    Publication("top_products", "report_top_products", ("product_id",)),
    Publication("top_customers", "wide_top_customers", ("customer_id",)),
    Publication("monthly_sales", "wide_monthly_sales", ("year", "month")),
    Publication("top_stores", "wide_top_stores", ("store_id",)),
    Publication("top_suppliers", "wide_top_suppliers", ("supplier_id",)),
    Publication("product_quality", "report_product_ratings", ("product_id",)),
]

DOCUMENTS = [
    Publication("product_vitrina", "mart_product"),
    Publication("customer_vitrina", "mart_customer"),
    Publication("time_vitrina", "mart_time"),
    Publication("store_vitrina", "mart_store"),
    Publication("supplier_vitrina", "mart_supplier"),
    Publication("quality_vitrina", "mart_quality"),
]

GRAPH_NODES = [
    Publication("TopProduct", "node_top_product"),
    Publication("TopCustomer", "wide_top_customers"),
    Publication("StorePerformance", "node_store_performance"),
    Publication("SupplierPerformance", "node_supplier_performance"),
    Publication("ProductRating", "report_product_ratings"),
    Publication("CustomerRelation", "node_customer_relation"),
]

KEY_VALUE = [
    Publication("top_products", "kv_top_products", ("product_id",)),
    Publication("top_customers", "kv_top_customers", ("customer_id",)),
    Publication("monthly_trends", "kv_monthly_trends", ("period_id",)),
    Publication("store_performance", "kv_store_performance", ("store_id",)),
    Publication("supplier_performance", "kv_supplier_performance", ("supplier_id",)),
    Publication("product_quality", "report_product_ratings", ("product_id",)),
    Publication("summary_stats", "kv_summary_stats", ("metric",)),
]

REPORT_SETS = {
    "columnar": COLUMNAR,
    "wide_column": WIDE_COLUMN,
    "document": DOCUMENTS,
    "graph": GRAPH_NODES,
    "key_value": KEY_VALUE,
}


def distinct_report_queries() -> list[str]:
    """The distinct report queries behind all five sets, in first-use order."""
    seen: list[str] = []
    for pubs in REPORT_SETS.values():
        for p in pubs:
            if p.query not in seen:
                seen.append(p.query)
    return seen
