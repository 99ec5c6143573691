"""Report jobs: read the lake tables under a root folder and run one report.

Each function takes ``(spark, root)`` where ``root`` holds one Parquet dataset per
lake table, and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..sources.tables import read_lake


def run_sales_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_tenant(read_lake(spark, root, "reports"))


def run_low_inventory(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_inventory(read_lake(spark, root, "inventory"))


def run_billing_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.billing_by_status(read_lake(spark, root, "billing"))


def run_top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_selling_products(read_lake(spark, root, "shop_orders"))


def run_products_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return reports.products_by_tenant(read_lake(spark, root, "products"))
