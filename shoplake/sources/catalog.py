"""The lake in Spark's catalog: external tables over the lake folders and lasting report views.

Tables and views belong to the catalog, not to a session. With a shared metastore they
outlive the application; with Spark's built-in catalog they last as long as the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATABASE = "catalogo"

#: The report views as Spark SQL over the lake tables of the same database.
REPORT_VIEWS = {
    "api_sales_summary": """
        SELECT tenant_id, sum(data.total_sales) AS total_sales, sum(data.total_items) AS total_items
        FROM {db}.reports GROUP BY tenant_id ORDER BY total_sales DESC NULLS LAST, tenant_id NULLS LAST""",
    "low_inventory_products": """
        SELECT product_name, tenant_id, stock_available, last_update
        FROM {db}.inventory WHERE stock_available < 50 AND NOT isnan(stock_available) ORDER BY stock_available""",
    "billing_status_summary": """
        SELECT status, count(*) AS total_transactions, sum(payment_details.amount) AS total_amount
        FROM {db}.billing GROUP BY status ORDER BY total_amount DESC NULLS LAST, status NULLS LAST""",
    "top_selling_products": """
        SELECT item.product_id AS product_id, count(item.product_id) AS total_sold, sum(item.price) AS total_revenue
        FROM {db}.shop_orders LATERAL VIEW explode(items) entries AS item
        GROUP BY item.product_id ORDER BY total_sold DESC, product_id NULLS LAST""",
    "products_by_tenant": """
        SELECT tenant_id, product_id, name, description, price FROM {db}.products
        ORDER BY tenant_id NULLS LAST, price DESC NULLS LAST, product_id NULLS LAST""",
}


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   columns: str | None = None) -> None:
    """Point the catalog table ``name`` at a folder, replacing an earlier registration.

    Only external tables are replaced, whose files stay where they are. ``columns`` declares
    the schema as DDL for formats that do not carry one.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} holds its own data and is not replaced")
        spark.sql(f"DROP TABLE {name}")
    declared = f"({columns})" if columns else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} {declared} USING {fmt} LOCATION '{location}'")


def publish_view(spark: SparkSession, view: str, database: str = DATABASE) -> DataFrame:
    """Create or replace one report view over the database's lake tables; returns what it shows."""
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {REPORT_VIEWS[view].format(db=database)}")
    return spark.table(f"{database}.{view}")


def publish_catalog(spark: SparkSession, folders: dict[str, str], database: str = DATABASE,
                    fmt: str = "parquet", columns: dict[str, str] | None = None) -> list[tuple[str, str]]:
    """Register the lake folders as tables and create or replace the report views over them.

    Returns the name and kind ('table' or 'view') of each object. Views hold no copy.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, path in folders.items():
        register_table(spark, f"{database}.{table}", path, fmt, (columns or {}).get(table))
    for view in REPORT_VIEWS:
        publish_view(spark, view, database)
    return [(t, "table") for t in folders] + [(v, "view") for v in REPORT_VIEWS]
