"""Sales analytics over the orders, billing and reports lake tables.

Rows count as stored: repeated landings and later versions of an order count again,
as in the reports. Tenant ids are grouped exactly as stored. Per-order measures are
computed on the ``items`` array in place (no explode) wherever the result is per
order, and aggregations combine map-side before the shuffle, so a tenant holding a
large share of the rows never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import items as it
from .reports import order_entries


def daily_sales_by_tenant(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per tenant and UTC day; rows without created_at are left out."""
    return (
        orders.where(F.col("created_at").isNotNull())
        .select("tenant_id", it.utc_day("created_at").alias("day"),
                it.units().alias("units"), it.revenue().alias("revenue"))
        .groupBy("tenant_id", "day")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
             F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )


def running_revenue_by_tenant(orders: DataFrame) -> DataFrame:
    """Daily revenue per tenant with its running total since the tenant's first day.

    The window runs over the per-day rows, one per tenant and day, so its partitions
    are bounded by the number of days, not by the number of orders.
    """
    daily = daily_sales_by_tenant(orders).select("tenant_id", "day", "revenue")
    w = (Window.partitionBy("tenant_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn(
        "cumulative_revenue",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(w).cast("decimal(38,2)"),
    )


def top_products_per_tenant(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of every tenant by units, then revenue, then id."""
    entries = order_entries(orders, "tenant_id").where(
        F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    per_product = entries.groupBy("tenant_id", "product_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
    w = Window.partitionBy("tenant_id").orderBy(
        F.desc("units"), F.desc_nulls_last("revenue"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tenant_id", "rank", "product_id", "units", "revenue")
    )


def payment_method_mix(billing: DataFrame) -> DataFrame:
    """Invoices, amount and share of the tenant's invoices per tenant and payment method."""
    per_method = (
        billing.select("tenant_id", F.col("payment_details.method").alias("method"),
                       F.col("payment_details.amount").alias("amount"))
        .groupBy("tenant_id", "method")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount"))
    )
    tenant_total = F.sum("invoices").over(Window.partitionBy("tenant_id"))
    return per_method.withColumn("share", F.col("invoices") / tenant_total)


def average_order_value_by_tenant(orders: DataFrame) -> DataFrame:
    """Mean order value per tenant over the rows with at least one priced element."""
    return (
        orders.select("tenant_id", it.revenue().alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.avg("value").cast("double").alias("avg_order_value"))
    )


def basket_size_histogram(orders: DataFrame) -> DataFrame:
    """How many order rows hold 0, 1, 2, ... elements (NULL elements count; NULL arrays do not)."""
    return (
        orders.where(F.col("items").isNotNull())
        .groupBy(F.size("items").alias("basket_size"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def user_order_summary(orders: DataFrame) -> DataFrame:
    """Per buyer and tenant: distinct orders, first and last order time, total spend."""
    return (
        orders.where(F.col("user_id").isNotNull())
        .select("tenant_id", "user_id", "order_id", "created_at", it.revenue().alias("value"))
        .groupBy("tenant_id", "user_id")
        .agg(F.countDistinct("order_id").alias("orders"),
             F.min("created_at").alias("first_order_at"),
             F.max("created_at").alias("last_order_at"),
             F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("spend"))
    )


def repeat_buyer_rate_by_tenant(orders: DataFrame) -> DataFrame:
    """Share of a tenant's buyers with two or more distinct orders."""
    per_buyer = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("tenant_id", "user_id")
        .agg(F.countDistinct("order_id").alias("n_orders"))
    )
    return (
        per_buyer.groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("buyers"),
             F.count(F.when(F.col("n_orders") >= 2, True)).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def order_status_by_tenant(orders: DataFrame) -> DataFrame:
    """Rows and distinct order ids per tenant and status, both exactly as stored."""
    return orders.groupBy("tenant_id", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("order_id").alias("distinct_orders"))


def report_sales_by_month(reports: DataFrame) -> DataFrame:
    """Reported sales and items per tenant and UTC calendar month (first day of the month)."""
    return (
        reports.where(F.col("created_at").isNotNull())
        .select("tenant_id", F.trunc(it.utc_day("created_at"), "month").alias("month"),
                F.col("data.total_sales").alias("s"), F.col("data.total_items").alias("i"))
        .groupBy("tenant_id", "month")
        .agg(F.count(F.lit(1)).alias("reports"), F.sum("s").alias("total_sales"),
             F.sum("i").alias("total_items"))
    )


# SQL stating the same results, for checking with DuckDB over tables registered under their lake names.
ORDER_VALUE_SQL = "(SELECT SUM(u.x.price) FROM UNNEST(o.items) AS u(x))"
ORDER_UNITS_SQL = ("coalesce((SELECT COUNT(u.x.product_id) FROM UNNEST(o.items) AS u(x)), 0)")

DAILY_SALES_BY_TENANT_SQL = f"""
SELECT tenant_id, CAST(epoch_ms(created_at) AS DATE) AS day, COUNT(*) AS orders,
       SUM({ORDER_UNITS_SQL}) AS units, SUM({ORDER_VALUE_SQL}) AS revenue
FROM shop_orders o WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

RUNNING_REVENUE_BY_TENANT_SQL = f"""
WITH d AS ({DAILY_SALES_BY_TENANT_SQL})
SELECT tenant_id, day, revenue,
       SUM(coalesce(revenue, 0)) OVER (PARTITION BY tenant_id ORDER BY day) AS cumulative_revenue
FROM d
"""

TOP_PRODUCTS_PER_TENANT_SQL = """
WITH e AS (
  SELECT tenant_id, u.x.product_id AS product_id, u.x.price AS price
  FROM shop_orders o, UNNEST(o.items) AS u(x)
  WHERE u.x.product_id IS NOT NULL AND u.x.product_id <> ''),
p AS (SELECT tenant_id, product_id, COUNT(*) AS units, SUM(price) AS revenue FROM e GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id
        ORDER BY units DESC, revenue DESC NULLS LAST, product_id) AS rank FROM p)
SELECT tenant_id, rank, product_id, units, revenue FROM r WHERE rank <= 10
"""

PAYMENT_METHOD_MIX_SQL = """
WITH m AS (
  SELECT tenant_id, payment_details.method AS method, COUNT(*) AS invoices,
         SUM(payment_details.amount) AS amount
  FROM billing GROUP BY 1, 2)
SELECT tenant_id, method, invoices, amount,
       invoices / SUM(invoices) OVER (PARTITION BY tenant_id) AS share
FROM m
"""

AVERAGE_ORDER_VALUE_BY_TENANT_SQL = f"""
WITH v AS (SELECT tenant_id, {ORDER_VALUE_SQL} AS value FROM shop_orders o)
SELECT tenant_id, COUNT(*) AS orders, AVG(value)::DOUBLE AS avg_order_value
FROM v WHERE value IS NOT NULL GROUP BY 1
"""

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT len(items) AS basket_size, COUNT(*) AS orders
FROM shop_orders WHERE items IS NOT NULL GROUP BY 1
"""

USER_ORDER_SUMMARY_SQL = f"""
SELECT tenant_id, user_id, COUNT(DISTINCT order_id) AS orders,
       MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at,
       coalesce(SUM({ORDER_VALUE_SQL}), 0) AS spend
FROM shop_orders o WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

REPEAT_BUYER_RATE_BY_TENANT_SQL = """
WITH b AS (SELECT tenant_id, user_id, COUNT(DISTINCT order_id) AS n
           FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT tenant_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / COUNT(*) AS repeat_rate
FROM b GROUP BY 1
"""

ORDER_STATUS_BY_TENANT_SQL = """
SELECT tenant_id, status, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS distinct_orders
FROM shop_orders GROUP BY 1, 2
"""

REPORT_SALES_BY_MONTH_SQL = """
SELECT tenant_id, CAST(date_trunc('month', epoch_ms(created_at)) AS DATE) AS month,
       COUNT(*) AS reports, SUM(data.total_sales) AS total_sales, SUM(data.total_items) AS total_items
FROM reports WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
