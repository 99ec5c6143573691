"""The five analytic reports over the lake tables.

Each report is a DataFrame -> DataFrame function so it can run over the typed lake
tables or over any DataFrame with the same columns. Group keys are used exactly as
stored (case, spaces and NULL form their own groups), sums skip NULLs and give NULL
for a group without values, and sorts put NULLs last with the remaining output
columns as tie-breakers so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOW_STOCK_THRESHOLD = 50


def sales_by_tenant(reports: DataFrame) -> DataFrame:
    """Total reported sales and items per tenant, highest sales first."""
    return (
        reports.groupBy("tenant_id")
        .agg(F.sum("data.total_sales").alias("total_sales"),
             F.sum("data.total_items").alias("total_items"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("tenant_id"))
    )


def low_inventory(inventory: DataFrame, threshold: float = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Stock rows strictly below ``threshold`` (NULL and NaN excluded), lowest first."""
    stock = F.col("stock_available")
    return (
        inventory.where((stock < F.lit(float(threshold))) & ~F.isnan(stock))
        .select("product_name", "tenant_id", "stock_available", "last_update")
        .orderBy(F.asc("stock_available"))
    )


def billing_by_status(billing: DataFrame) -> DataFrame:
    """Invoice count and amount per billing status, highest amount first."""
    return (
        billing.groupBy("status")
        .agg(F.count(F.lit(1)).alias("total_transactions"),
             F.sum("payment_details.amount").alias("total_amount"))
        .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("status"))
    )


def order_entries(orders: DataFrame, *extra: str) -> DataFrame:
    """One row per element of ``items`` (NULL and empty arrays give none), with ``extra`` columns.

    Only the element's two fields are projected, so the scan reads nothing else.
    """
    return (
        orders.select(*extra, F.explode("items").alias("item"))
        .select(*extra, F.col("item.product_id").alias("product_id"),
                F.col("item.price").alias("price"))
    )


def top_selling_products(orders: DataFrame) -> DataFrame:
    """Order entries and their revenue per product id, most sold first.

    Every element counts as one unit; a NULL id (or NULL element) forms one group
    whose ``total_sold`` is 0. The aggregation combines map-side, so a product that
    dominates the entries does not pile up in one task.
    """
    return (
        order_entries(orders)
        .groupBy("product_id")
        .agg(F.count("product_id").alias("total_sold"), F.sum("price").alias("total_revenue"))
        .orderBy(F.desc("total_sold"), F.asc_nulls_last("product_id"))
    )


def products_by_tenant(products: DataFrame) -> DataFrame:
    """The catalog per tenant, most expensive first within a tenant."""
    return (
        products.select("tenant_id", "product_id", "name", "description", "price")
        .orderBy(F.asc_nulls_last("tenant_id"), F.desc_nulls_last("price"),
                 F.asc_nulls_last("product_id"))
    )


# SQL stating the same results, for checking with DuckDB over tables registered under their lake names.
SALES_BY_TENANT_SQL = """
SELECT tenant_id, SUM(data.total_sales) AS total_sales, SUM(data.total_items) AS total_items
FROM reports GROUP BY tenant_id ORDER BY total_sales DESC NULLS LAST, tenant_id
"""

LOW_INVENTORY_SQL = """
SELECT product_name, tenant_id, stock_available, last_update
FROM inventory WHERE stock_available < 50 AND NOT isnan(stock_available)
ORDER BY stock_available
"""

BILLING_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS total_transactions, SUM(payment_details.amount) AS total_amount
FROM billing GROUP BY status ORDER BY total_amount DESC NULLS LAST, status
"""

TOP_SELLING_PRODUCTS_SQL = """
SELECT t.item.product_id AS product_id, COUNT(t.item.product_id) AS total_sold,
       SUM(t.item.price) AS total_revenue
FROM shop_orders, UNNEST(items) AS t(item)
GROUP BY 1 ORDER BY total_sold DESC, product_id
"""

PRODUCTS_BY_TENANT_SQL = """
SELECT tenant_id, product_id, name, description, price FROM products
ORDER BY tenant_id NULLS LAST, price DESC NULLS LAST, product_id
"""
