"""Warehouse tables straight from the typed lake tables, with a rejects record.

The lake tables are already typed, so no text decoding is needed: the flat tables
are projections with defaults, the bridge is a distinct over valid order lines, and
every row or element that cannot be used as given becomes one rejects row instead
of a log line. All of it is narrow (no shuffle) except the bridge's distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import items as it
from ..schemas import MONEY


def lake_reports_flat(reports: DataFrame) -> DataFrame:
    return reports.select(
        "tenant_id", "report_id",
        F.coalesce(F.col("data.total_sales"), F.lit(0).cast(MONEY)).alias("total_sales"),
        F.coalesce(F.col("data.total_items"), F.lit(0).cast("long")).alias("total_items"))


def lake_billing_flat(billing: DataFrame) -> DataFrame:
    return billing.select(
        "invoice_id", "tenant_id", "order_id",
        F.coalesce(F.col("payment_details.method"), F.lit("")).alias("method"),
        F.coalesce(F.col("payment_details.amount"), F.lit(0).cast(MONEY)).alias("amount"),
        "status")


def lake_inventory_flat(inventory: DataFrame) -> DataFrame:
    return (inventory.where(F.col("stock_available").isNotNull())
            .select("product_id", "tenant_id", "stock_available", "last_update"))


def lake_products_flat(products: DataFrame) -> DataFrame:
    return (products.where(F.col("price").isNotNull())
            .select("product_id", "tenant_id", "name", "price", "description"))


def lake_orders_headers(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "tenant_id", "user_id", "status")


def lake_order_products(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs over the valid elements of all order rows."""
    return (
        orders.select("order_id", F.explode(F.filter("items", it.is_valid_item)).alias("item"))
        .select("order_id", F.col("item.product_id").alias("product_id"))
        .distinct()
    )


def _reject(df: DataFrame, source: str, key: str, reason: str, payload) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col(key).alias("record_key"),
                     F.lit(reason).alias("reason"), payload.alias("payload"))


def invalid_items(orders: DataFrame) -> DataFrame:
    """Elements of ``items`` that are no usable order line, as rejects."""
    items = orders.select("order_id", F.explode(F.filter("items", lambda x: ~it.is_valid_item(x))).alias("item"))
    return _reject(items, "shop_orders", "order_id", "invalid_item", F.to_json(F.col("item")))


def lake_rejects(tables: dict[str, DataFrame]) -> DataFrame:
    """Every lake row or element the warehouse build cannot use as given, with the reason.

    Lake tables missing from ``tables`` are left out; at least one must be there.
    """
    nothing = F.lit(None).cast("string")
    missing = [("reports", "data", "report_id", "unparseable_payload"),
               ("billing", "payment_details", "invoice_id", "unparseable_payload"),
               ("inventory", "stock_available", "product_id", "bad_number"),
               ("products", "price", "product_id", "bad_number"),
               ("shop_orders", "items", "order_id", "items_not_array")]
    parts = [_reject(tables[source].where(F.col(column).isNull()), source, key, reason, nothing)
             for source, column, key, reason in missing if source in tables]
    if "shop_orders" in tables:
        parts.append(invalid_items(tables["shop_orders"]))
    return reduce(DataFrame.unionByName, parts)


# SQL stating the same results, for checking with DuckDB over tables registered under their lake names.
LAKE_REPORTS_FLAT_SQL = """
SELECT tenant_id, report_id, coalesce(data.total_sales, 0)::DECIMAL(18,2) AS total_sales,
       coalesce(data.total_items, 0)::BIGINT AS total_items FROM reports
"""
LAKE_BILLING_FLAT_SQL = """
SELECT invoice_id, tenant_id, order_id, coalesce(payment_details.method, '') AS method,
       coalesce(payment_details.amount, 0)::DECIMAL(18,2) AS amount, status FROM billing
"""
LAKE_INVENTORY_FLAT_SQL = """
SELECT product_id, tenant_id, stock_available, last_update FROM inventory
WHERE stock_available IS NOT NULL
"""
LAKE_PRODUCTS_FLAT_SQL = """
SELECT product_id, tenant_id, name, price, description FROM products WHERE price IS NOT NULL
"""
LAKE_ORDER_PRODUCTS_SQL = """
SELECT DISTINCT o.order_id, u.x.product_id AS product_id FROM shop_orders o, UNNEST(o.items) AS u(x)
WHERE u.x IS NOT NULL AND u.x.product_id IS NOT NULL AND u.x.product_id <> '' AND u.x.price IS NOT NULL
"""
