"""Warehouse jobs: build the six warehouse tables plus rejects, and publish report views.

``build_warehouse`` normalises the stringified catalog rows (``result_dumps``);
``build_warehouse_from_lake`` does the same from the typed lake tables. Both append
each table to a ``WarehouseTarget`` in the order Reports, Billing, Inventory,
Orders, OrderProductos, Productos, isolate a failing or empty input, write the
rejects table, and return one status per table. With ``keys`` declared the load is
keyed: reruns and restarts leave each target unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import dump_warehouse as dw
from ..operators import lake_warehouse as lw
from ..operators import reports
from ..session import fresh_work_dir
from ..sources.repair import repair_table
from ..sources.tables import read_lake, read_table
from ..sources.warehouse import WarehouseTarget, append, keyed_append, write_rejects

WH_SCHEMAS = {
    "Reports": schemas.WH_REPORTS, "Billing": schemas.WH_BILLING, "Inventory": schemas.WH_INVENTORY,
    "Orders": schemas.WH_ORDERS, "OrderProductos": schemas.WH_ORDER_PRODUCTS,
    "Productos": schemas.WH_PRODUCTS,
}


@dataclass
class LoadStatus:
    table_name: str
    status: str
    rows_written: int
    rows_rejected: int
    error: str | None = None


def _load(spark, target, name, build, keys, after_table) -> tuple[str, int, int, str | None]:
    """Build and append one table: 'ok' when rows were written or refused, 'empty' when the
    build has no rows (nothing is written), 'failed' when building or writing raised."""
    try:
        df = build()
        columns = WH_SCHEMAS[name].fieldNames()
        if keys and name in keys:
            written, refused = keyed_append(spark, target, df, name, columns, keys[name],
                                            schema=WH_SCHEMAS[name])
        else:
            written, refused = append(target, df, name, columns), 0
        result = ("ok" if written + refused > 0 else "empty", written, refused, None)
    except Exception as exc:  # isolation: a failing table must not stop the others
        result = ("failed", 0, 0, f"{type(exc).__name__}: {exc}")
    if after_table is not None:
        after_table(name)
    return result


def _build(spark: SparkSession, target: WarehouseTarget, builders: dict, rejects: Callable[[], DataFrame],
           reject_source: dict[str, str], keys: dict[str, list[str]] | None,
           after_table=None) -> list[LoadStatus]:
    reject_counts: dict[str, int] = {}
    out = []
    try:
        _, reject_counts = write_rejects(
            target, rejects(), sources=sorted(set(reject_source.values())), once=keys is not None)
    except Exception as exc:  # the tables still load, but the run reports that their rejects are missing
        out.append(LoadStatus("Rejects", "failed", 0, 0, f"{type(exc).__name__}: {exc}"))
    for name in schemas.WAREHOUSE_ORDER:
        status, written, refused, error = _load(spark, target, name, builders[name], keys, after_table)
        source = reject_source.get(name)
        rejected = (reject_counts.get(source, 0) if source else 0) + refused
        out.append(LoadStatus(name, status, written if status == "ok" else 0, rejected, error))
    return out


DUMP_REJECT_SOURCE = {"Reports": "reports", "Billing": "billing", "Inventory": "inventory",
                      "Orders": "orders", "Productos": "products"}
LAKE_REJECT_SOURCE = {"Reports": "reports", "Billing": "billing", "Inventory": "inventory",
                      "Orders": "shop_orders", "Productos": "products"}


def build_warehouse(spark: SparkSession, dumps: DataFrame, target: WarehouseTarget,
                    keys: dict[str, list[str]] | None = None, after_table=None,
                    partition_first: bool = False) -> list[LoadStatus]:
    """Normalise stringified catalog rows into the six warehouse tables plus rejects.

    Every table and the rejects filter the dumps on ``source_table``. When the dumps
    mix all sources in the same files, ``partition_first`` rewrites them once,
    partitioned by ``source_table``, into a staging folder under the target root
    (removed afterwards), so each step reads only its own source's rows.
    """
    if partition_first and target.root:
        import uuid

        from ..sources.hadoop_fs import remove_own_folder

        staging = f"{target.root.rstrip('/')}/_staging/dumps-{uuid.uuid4().hex[:12]}"
        try:
            dumps.write.partitionBy("source_table").parquet(staging)
        except Exception:  # no staging copy: build from the dumps as they are
            return build_warehouse(spark, dumps, target, keys, after_table)
        try:
            staged = spark.read.parquet(staging).select("row_no", "source_table", "cells")
            return build_warehouse(spark, staged, target, keys, after_table)
        finally:
            remove_own_folder(spark, staging)
    builders = {
        "Reports": lambda: dw.wh_reports(dumps), "Billing": lambda: dw.wh_billing(dumps),
        "Inventory": lambda: dw.wh_inventory(dumps), "Orders": lambda: dw.wh_orders(dumps),
        "OrderProductos": lambda: dw.wh_order_products(dumps),
        "Productos": lambda: dw.wh_products(dumps),
    }
    return _build(spark, target, builders, lambda: dw.rejects(dumps), DUMP_REJECT_SOURCE, keys, after_table)


def _lake_builders(tables: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    return {
        "Reports": lambda: lw.lake_reports_flat(tables["reports"]),
        "Billing": lambda: lw.lake_billing_flat(tables["billing"]),
        "Inventory": lambda: lw.lake_inventory_flat(tables["inventory"]),
        "Orders": lambda: lw.lake_orders_headers(tables["shop_orders"]),
        "OrderProductos": lambda: lw.lake_order_products(tables["shop_orders"]),
        "Productos": lambda: lw.lake_products_flat(tables["products"]),
    }


def build_warehouse_from_lake(spark: SparkSession, tables: dict[str, DataFrame],
                              target: WarehouseTarget,
                              keys: dict[str, list[str]] | None = None) -> list[LoadStatus]:
    """Build the six warehouse tables plus rejects from the typed lake tables.

    A lake table missing from ``tables`` fails the warehouse tables made from it, not the others.
    """
    return _build(spark, target, _lake_builders(tables), lambda: lw.lake_rejects(tables), LAKE_REJECT_SOURCE, keys)


def repair_warehouse(spark: SparkSession, tables: dict[str, DataFrame], target: WarehouseTarget) -> DataFrame:
    """Bring the six warehouse tables back in line with the lake after repeated or stopped appends.

    Returns per table how many rows were missing, how many were surplus, and how many it
    holds now. A table that already agrees with the lake is left untouched.
    """
    repairs = []
    for name, build in _lake_builders(tables).items():
        done = repair_table(spark, target, name, build().select(*WH_SCHEMAS[name].fieldNames()))
        repairs.append((name, done.missing, done.surplus, done.rows_after))
    return spark.createDataFrame(repairs, "table_name string, missing bigint, surplus bigint, rows_after bigint")


def status_frame(spark: SparkSession, statuses: list[LoadStatus]) -> DataFrame:
    return spark.createDataFrame(
        [(s.table_name, s.status, s.rows_written, s.rows_rejected) for s in statuses],
        "table_name string, status string, rows_written bigint, rows_rejected bigint")


VIEWS = {
    "api_sales_summary": ("reports", reports.sales_by_tenant),
    "low_inventory_products": ("inventory", reports.low_inventory),
    "billing_status_summary": ("billing", reports.billing_by_status),
    "top_selling_products": ("shop_orders", reports.top_selling_products),
    "products_by_tenant": ("products", reports.products_by_tenant),
}


def open_lake(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The lake tables under ``root`` that can be opened; the others are missing from the result."""
    tables = {}
    for name in schemas.LAKE_TABLES:
        try:
            tables[name] = read_lake(spark, root, name)
        except AnalysisException:
            continue
    return tables


def publish_report_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Create or replace the five named report views over the given lake tables.

    Returns (view name, rows the view returns now). Publishing again replaces them.
    """
    out = []
    for view, (table, report) in VIEWS.items():
        report(tables[table]).createOrReplaceTempView(view)
        out.append((view, spark.table(view).count()))
    return out


# Jobs taking (spark, root).

def _dump_target(spark: SparkSession) -> WarehouseTarget:
    return WarehouseTarget(root=fresh_work_dir(spark, "warehouse"))


def run_build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    dumps = read_table(spark, root, "result_dumps")
    return status_frame(spark, build_warehouse(spark, dumps, _dump_target(spark)))


def run_build_warehouse_from_lake(spark: SparkSession, root: str) -> DataFrame:
    return status_frame(spark, build_warehouse_from_lake(spark, open_lake(spark, root), _dump_target(spark)))


def run_publish_report_views(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_lake(spark, root, name) for name in schemas.LAKE_TABLES}
    return spark.createDataFrame(publish_report_views(spark, tables), "view_name string, rows bigint")


def run_constrained_load(spark: SparkSession, root: str) -> DataFrame:
    """Order headers loaded into an empty target keyed by (tenant_id, order_id); the target."""
    target = _dump_target(spark)
    headers = lw.lake_orders_headers(read_lake(spark, root, "shop_orders"))
    keyed_append(spark, target, headers, "Orders", schemas.WH_ORDERS.fieldNames(),
                 ["tenant_id", "order_id"], schema=schemas.WH_ORDERS)
    return target.read(spark, "Orders", schemas.WH_ORDERS)
