"""Figures per tenant across the lake tables, under the tenant's canonical id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import items as it
from .profiling import canonical_tenant
from .reports import LOW_STOCK_THRESHOLD

COUNTS = ("low_stock", "invoices", "units_sold", "catalog_rows")
WIDE = "decimal(28,2)"


def tenant_rollup(tables: dict[str, DataFrame]) -> DataFrame:
    """The figures of the five reports side by side, one row per canonical tenant id.

    Each table is reduced to one row per tenant before the tables meet.
    """
    low = (F.col("stock_available") < LOW_STOCK_THRESHOLD) & ~F.isnan("stock_available")
    measures = {
        "reports": [F.sum("data.total_sales").alias("total_sales"), F.sum("data.total_items").alias("total_items")],
        "inventory": [F.count_if(low).alias("low_stock")],
        "billing": [F.count("*").alias("invoices"), F.sum("payment_details.amount").alias("billed_amount")],
        "shop_orders": [F.sum(it.units().cast("long")).alias("units_sold"), F.sum(it.revenue()).alias("revenue")],
        "products": [F.count("*").alias("catalog_rows")],
    }
    parts = [tables[name].groupBy(canonical_tenant().alias("tenant")).agg(*columns)
             for name, columns in measures.items()]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c) if c in COUNTS else F.sum(c).alias(c)
    money = lambda c: F.sum(c).cast(WIDE).alias(c)
    return both.groupBy("tenant").agg(
        money("total_sales"), total("total_items"), total("low_stock"), total("invoices"), money("billed_amount"),
        total("units_sold"), money("revenue"), total("catalog_rows"))


def reported_vs_ordered(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Reported against ordered sales per canonical tenant and UTC month.

    Repeated reports count once. An order counts once, in the month of its first row, with
    the items of its latest row; where rows tie as latest, the greatest sum and count hold.
    """
    month = lambda at: F.trunc(it.utc_day(at), "month").alias("month")
    tenant = canonical_tenant().alias("tenant")
    reported = reports.where("created_at IS NOT NULL").dropDuplicates().groupBy(tenant, month("created_at")).agg(
        F.sum("data.total_sales").alias("reported_sales"), F.sum("data.total_items").alias("reported_items"))
    versions = orders.select(tenant, "order_id", "created_at", it.revenue().alias("sales"),
                             it.units().cast("long").alias("units"))
    once = versions.groupBy("tenant", "order_id").agg(
        F.min("created_at").alias("placed_at"), F.max(F.struct("created_at", "sales")).alias("by_sales"),
        F.max(F.struct("created_at", "units")).alias("by_units")).where("placed_at IS NOT NULL")
    ordered = once.groupBy("tenant", month("placed_at")).agg(
        F.sum("by_sales.sales").alias("ordered_sales"), F.sum("by_units.units").alias("ordered_items"))
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    both = reported.unionByName(ordered, allowMissingColumns=True).groupBy("tenant", "month").agg(
        total("reported_sales", WIDE), total("ordered_sales", WIDE), total("reported_items", "long"),
        total("ordered_items", "long"))
    return both.select("tenant", "month", "reported_sales", "ordered_sales",
                       (F.col("reported_sales") - F.col("ordered_sales")).cast(WIDE).alias("difference"),
                       "reported_items", "ordered_items")


TENANT_ROLLUP_SQL = """
WITH parts AS (
  SELECT lower(trim(tenant_id)) AS tenant, data.total_sales AS total_sales, data.total_items AS total_items,
         0 AS low_stock, 0 AS invoices, NULL AS billed_amount, 0 AS units_sold, NULL AS revenue, 0 AS catalog_rows
  FROM reports
  UNION ALL SELECT lower(trim(tenant_id)), NULL, NULL,
         CASE WHEN stock_available < 50 AND NOT isnan(stock_available) THEN 1 ELSE 0 END, 0, NULL, 0, NULL, 0
  FROM inventory
  UNION ALL SELECT lower(trim(tenant_id)), NULL, NULL, 0, 1, payment_details.amount, 0, NULL, 0 FROM billing
  UNION ALL SELECT lower(trim(tenant_id)), NULL, NULL, 0, 0, NULL,
         coalesce(len(list_filter(items, lambda x: x.product_id IS NOT NULL)), 0),
         list_sum(list_transform(items, lambda x: x.price)), 0 FROM shop_orders
  UNION ALL SELECT lower(trim(tenant_id)), NULL, NULL, 0, 0, NULL, 0, NULL, 1 FROM products)
SELECT tenant, sum(total_sales) AS total_sales, sum(total_items) AS total_items, sum(low_stock) AS low_stock,
       sum(invoices) AS invoices, sum(billed_amount) AS billed_amount, sum(units_sold) AS units_sold,
       sum(revenue) AS revenue, sum(catalog_rows) AS catalog_rows
FROM parts GROUP BY tenant
"""
REPORTED_VS_ORDERED_SQL = """
WITH r AS (
  SELECT lower(trim(tenant_id)) AS tenant, date_trunc('month', make_timestamp(created_at * 1000))::DATE AS month,
         sum(data.total_sales) AS sales, sum(data.total_items) AS n
  FROM (SELECT DISTINCT * FROM reports WHERE created_at IS NOT NULL) GROUP BY ALL),
v AS (
  SELECT lower(trim(tenant_id)) AS tenant, order_id, created_at,
         list_sum(list_transform(items, lambda x: x.price)) AS sales,
         coalesce(len(list_filter(items, lambda x: x.product_id IS NOT NULL)), 0) AS n,
         min(created_at) OVER w AS placed_at, max(created_at) OVER w AS latest_at
  FROM shop_orders WINDOW w AS (PARTITION BY lower(trim(tenant_id)), order_id)),
o AS (
  SELECT tenant, date_trunc('month', make_timestamp(placed_at * 1000))::DATE AS month, sum(sales) AS sales, sum(n) AS n
  FROM (SELECT tenant, order_id, placed_at, max(sales) AS sales, max(n) AS n FROM v
        WHERE created_at = latest_at GROUP BY ALL) GROUP BY ALL)
SELECT coalesce(r.tenant, o.tenant) AS tenant, coalesce(r.month, o.month) AS month,
       coalesce(r.sales, 0) AS reported_sales, coalesce(o.sales, 0) AS ordered_sales,
       coalesce(r.sales, 0) - coalesce(o.sales, 0) AS difference, coalesce(r.n, 0) AS reported_items,
       coalesce(o.n, 0) AS ordered_items
FROM r FULL JOIN o ON r.tenant IS NOT DISTINCT FROM o.tenant AND r.month = o.month
"""
