"""Analytics jobs over the lake tables under a root folder.

Each function takes ``(spark, root)``, reads the lake tables it needs with their
declared schemas and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import items as it
from ..operators import (baskets, buyers, catalog_search, history, integrity, lake_warehouse, models, order_feed, profiling, sales,
                         sales_fact, stock, tenants)
from ..schemas import KV_EXPORTS, LAKE_TABLES
from ..session import fresh_work_dir
from ..sources.catalog import DATABASE, publish_catalog
from ..sources.export_values import export_item_values
from ..sources.extracts import extract_counts, write_tenant_extracts
from ..sources.tables import read_lake, read_table, table_path
from ..sources.warehouse import WarehouseTarget, append, write_rejects


def lake_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_lake(spark, root, name) for name in LAKE_TABLES}


def run_daily_sales_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales_by_tenant(read_lake(spark, root, "shop_orders"))


def run_running_revenue_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return sales.running_revenue_by_tenant(read_lake(spark, root, "shop_orders"))


def run_top_products_per_tenant(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_per_tenant(read_lake(spark, root, "shop_orders"))


def run_payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_method_mix(read_lake(spark, root, "billing"))


def run_average_order_value_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return sales.average_order_value_by_tenant(read_lake(spark, root, "shop_orders"))


def run_basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sales.basket_size_histogram(read_lake(spark, root, "shop_orders"))


def run_user_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.user_order_summary(read_lake(spark, root, "shop_orders"))


def run_repeat_buyer_rate_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return sales.repeat_buyer_rate_by_tenant(read_lake(spark, root, "shop_orders"))


def run_order_status_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_status_by_tenant(read_lake(spark, root, "shop_orders"))


def run_report_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.report_sales_by_month(read_lake(spark, root, "reports"))


def run_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    return integrity.latest_orders(read_lake(spark, root, "shop_orders"))


def run_order_invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return integrity.order_invoice_reconciliation(
        read_lake(spark, root, "shop_orders"), read_lake(spark, root, "billing"))


def run_orders_without_invoice(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orders_without_invoice(
        read_lake(spark, root, "shop_orders"), read_lake(spark, root, "billing"))


def run_invoices_without_order(spark: SparkSession, root: str) -> DataFrame:
    return integrity.invoices_without_order(
        read_lake(spark, root, "billing"), read_lake(spark, root, "shop_orders"))


def run_duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_invoices(read_lake(spark, root, "billing"))


def run_catalog_inventory_gaps(spark: SparkSession, root: str) -> DataFrame:
    return integrity.catalog_inventory_gaps(
        read_lake(spark, root, "products"), read_lake(spark, root, "inventory"))


def run_items_without_catalog_product(spark: SparkSession, root: str) -> DataFrame:
    return integrity.items_without_catalog_product(
        read_lake(spark, root, "shop_orders"), read_lake(spark, root, "products"))


def run_price_deviation_by_product(spark: SparkSession, root: str) -> DataFrame:
    return integrity.price_deviation_by_product(
        read_lake(spark, root, "products"), read_lake(spark, root, "shop_orders"))


def run_stock_cover(spark: SparkSession, root: str) -> DataFrame:
    return integrity.stock_cover(
        read_lake(spark, root, "inventory"), read_lake(spark, root, "shop_orders"))


def run_tenant_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.tenant_activity_summary(lake_tables(spark, root))


def run_lake_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.lake_duplicate_report(lake_tables(spark, root))


def run_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_profile(lake_tables(spark, root))


def run_tenant_id_variants(spark: SparkSession, root: str) -> DataFrame:
    return profiling.tenant_id_variants(lake_tables(spark, root))


def run_product_copurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_copurchase_pairs(read_lake(spark, root, "shop_orders"))


def run_lake_reports_flat(spark: SparkSession, root: str) -> DataFrame:
    return lake_warehouse.lake_reports_flat(read_lake(spark, root, "reports"))


def run_lake_billing_flat(spark: SparkSession, root: str) -> DataFrame:
    return lake_warehouse.lake_billing_flat(read_lake(spark, root, "billing"))


def run_lake_inventory_flat(spark: SparkSession, root: str) -> DataFrame:
    return lake_warehouse.lake_inventory_flat(read_lake(spark, root, "inventory"))


def run_lake_products_flat(spark: SparkSession, root: str) -> DataFrame:
    return lake_warehouse.lake_products_flat(read_lake(spark, root, "products"))


def run_lake_order_products(spark: SparkSession, root: str) -> DataFrame:
    return lake_warehouse.lake_order_products(read_lake(spark, root, "shop_orders"))


def run_lake_rejects(spark: SparkSession, root: str) -> DataFrame:
    return lake_warehouse.lake_rejects(lake_tables(spark, root))


def run_invoice_latency_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return integrity.invoice_latency_by_tenant(
        read_lake(spark, root, "shop_orders"), read_lake(spark, root, "billing"))


def run_refund_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return integrity.refund_rate_by_product(
        read_lake(spark, root, "shop_orders"), read_lake(spark, root, "billing"))


def run_order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status steps of every order that changed its status."""
    return history.order_status_transitions(spark.read.parquet(table_path(root, "order_versions")))


def run_stock_history_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Every stock reading with the change since the one before."""
    return history.stock_history(spark.read.parquet(table_path(root, "stock_readings")))


def run_low_stock_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each product's stock stayed below 50 units."""
    return stock.low_stock_periods(spark.read.parquet(table_path(root, "stock_readings")))


def run_oversold_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that took more units than the last stock reading before them showed."""
    return stock.oversold_orders(read_lake(spark, root, "shop_orders"),
                                 spark.read.parquet(table_path(root, "stock_readings")))


def run_tenant_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The figures of all five reports per canonical tenant."""
    return tenants.tenant_rollup(lake_tables(spark, root))


def run_reported_vs_ordered_sales(spark: SparkSession, root: str) -> DataFrame:
    """Reported monthly sales per tenant against the orders placed."""
    return tenants.reported_vs_ordered(read_lake(spark, root, "reports"), read_lake(spark, root, "shop_orders"))


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new buyers who order again in later months."""
    return buyers.cohort_retention(read_lake(spark, root, "shop_orders"))


def run_buyer_return_model(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's chance to order again within two months; the fitted model is saved for reuse."""
    orders = read_lake(spark, root, "shop_orders")
    model = buyers.train_return_model(orders)
    if model is not None:
        models.save_model(model, lambda: fresh_work_dir(spark, "buyer-return-model"))
    return buyers.score_returns(model, orders)


def run_build_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact table, written to a warehouse together with the rejected items, and read back."""
    target = WarehouseTarget(root=fresh_work_dir(spark, "sales-fact"))
    orders = read_lake(spark, root, "shop_orders")
    fact = sales_fact.sales_fact(orders, read_lake(spark, root, "products"))
    write_rejects(target, lake_warehouse.invalid_items(sales_fact.latest_versions(orders, lambda x: ~it.is_valid_item(x))))
    append(target, fact, "SalesFact", fact.columns)
    stored = target.read(spark, "SalesFact", fact.schema)
    return fact if stored is None else stored


def run_extract_tenant_data(spark: SparkSession, root: str) -> DataFrame:
    """One extract per tenant and lake table, and the rows read back from each."""
    out = fresh_work_dir(spark, "tenant-extracts")
    write_tenant_extracts(lake_tables(spark, root), out)
    return extract_counts(spark, out, LAKE_TABLES)


def run_export_item_values(spark: SparkSession, root: str) -> DataFrame:
    """Every value in the schemaless export with its path and type tag."""
    return export_item_values(read_table(spark, root, "kv_exports", KV_EXPORTS))


def run_publish_lake_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Lake tables and report views published in the catalog, counted from another session."""
    published = publish_catalog(spark, {name: table_path(root, name) for name in LAKE_TABLES})
    other = spark.newSession()
    rows = [(name, kind, other.table(f"{DATABASE}.{name}").count()) for name, kind in published]
    return spark.createDataFrame(rows, "object_name string, kind string, rows bigint")


def run_order_changes_by_run(spark: SparkSession, root: str) -> DataFrame:
    """What each landing run added to or changed in the orders."""
    return order_feed.order_changes(spark.read.parquet(table_path(root, "order_versions")))


def run_unexplained_stock_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stock changes between readings that the orders in between do not explain."""
    return order_feed.unexplained_stock_changes(spark.read.parquet(table_path(root, "stock_readings")),
                                                read_lake(spark, root, "shop_orders"))


def run_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales for every combination of tenant, brand and month, with subtotals."""
    return sales_fact.sales_cube(sales_fact.sales_fact(read_lake(spark, root, "shop_orders"), read_lake(spark, root, "products")))


def run_inventory_update_times(spark: SparkSession, root: str) -> DataFrame:
    """Every stock row with the time that its last_update text states."""
    return stock.update_times(read_lake(spark, root, "inventory"))


def run_catalog_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The search index over each shop's catalog."""
    return catalog_search.build_search_index(read_lake(spark, root, "products"), fresh_work_dir(spark, "catalog-search"))
