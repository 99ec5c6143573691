"""The scheduled refresh: land all exports, build the warehouse, publish the report views.

Every stage runs even when an object in an earlier stage failed; the result has one
row per stage and object with its status and row count, and the command-line entry
point exits with failure when any object failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import fresh_work_dir
from ..sources.catalog import DATABASE, REPORT_VIEWS, publish_view, register_table
from ..sources.lake import read_lake_table, table_dir, write_lake_table
from ..sources.tables import read_table
from ..sources.warehouse import WarehouseTarget
from . import landing, warehouse

# The landed lake table that stands in for each report input.
VIEW_INPUTS = {"shop_orders": "orders", "billing": "billing", "products": "products",
               "inventory": "inventory", "reports": "reports"}


def refresh(spark: SparkSession, exports: DataFrame, dumps: DataFrame, lake_root: str,
            target: WarehouseTarget, partition_first: bool = False) -> list[tuple[str, str, str, int]]:
    """Run the three stages; returns (stage, object, status, rows) for every object."""
    rows: list[tuple[str, str, str, int]] = []
    land = landing.land_all_tables(exports, lake_root, partition_first)
    rows += [("land", s.source_table, s.status, s.rows_written) for s in land]
    built = warehouse.build_warehouse(spark, dumps, target, partition_first=partition_first)
    rows += [("warehouse", s.table_name, s.status, s.rows_written) for s in built]
    landed = {s.source_table for s in land if s.status == "ok"}
    tables = {}
    for report_input, lake_table in VIEW_INPUTS.items():
        schema = schemas.LANDED_TABLES[lake_table]
        if lake_table in landed:
            tables[report_input] = read_lake_table(spark, table_dir(lake_root, lake_table), schema)
        else:
            tables[report_input] = spark.createDataFrame([], schema)
    try:
        rows += [("views", name, "ok", n) for name, n in warehouse.publish_report_views(spark, tables)]
    except Exception:  # what the earlier stages did is still reported
        rows.append(("views", "report views", "failed", 0))
    return rows


def refresh_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "stage string, object_name string, status string, rows bigint")


def run_refresh_lake_and_warehouse(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "refresh")
    rows = refresh(spark, read_table(spark, root, "kv_exports"), read_table(spark, root, "result_dumps"),
                   f"{work}/lake", WarehouseTarget(root=f"{work}/warehouse"))
    return refresh_frame(spark, rows)


def repeatable_refresh(spark: SparkSession, exports: DataFrame, lake_root: str, target: WarehouseTarget,
                       database: str = DATABASE, partition_first: bool = False) -> list[tuple[str, str, str, int]]:
    """Land the export, build the keyed warehouse from that lake, and publish lasting tables and views.

    Returns (stage, object, status, rows it holds now). Running it again on the same export
    and places leaves all of them as they are. An object fails if it or one that it reads
    failed; the others go on. A source table without lines leaves an empty lake table.
    """
    landed = landing.land_all_tables(exports, lake_root, partition_first)
    states = {s.source_table: (s.status, s.rows_written) for s in landed}
    tables = {}
    for name, source in VIEW_INPUTS.items():
        schema, folder = schemas.LANDED_TABLES[source], table_dir(lake_root, source)
        if states[source][0] == "empty":
            write_lake_table(spark.createDataFrame([], schema), folder)
        if states[source][0] != "failed":
            tables[name] = read_lake_table(spark, folder, schema)
    rows = [("land", source, *state) for source, state in states.items()]
    for s in warehouse.build_warehouse_from_lake(spark, tables, target, schemas.WAREHOUSE_KEYS):
        rows.append(_outcome("warehouse", s.table_name, s.status != "failed", lambda: target.read(spark, s.table_name)))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    published = set()
    for name, source in VIEW_INPUTS.items():
        def table() -> DataFrame:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.LANDED_TABLES[source].fields)
            register_table(spark, f"{database}.{name}", table_dir(lake_root, source), "json", columns)
            return spark.table(f"{database}.{name}")

        rows.append(_outcome("catalog", name, name in tables, table))
        if rows[-1][2] != "failed":
            published.add(name)
    for view in REPORT_VIEWS:
        rows.append(_outcome("catalog", view, warehouse.VIEWS[view][0] in published,
                             lambda: publish_view(spark, view, database)))
    return rows


def _outcome(stage: str, name: str, sound: bool, make: Callable[[], DataFrame | None]) -> tuple[str, str, str, int]:
    """The object's row: ``make`` gives what it holds, or None if it does not exist for want of rows."""
    if not sound:
        return stage, name, "failed", 0
    try:
        held = make()
        count = 0 if held is None else held.count()
    except Exception:  # isolation: the other objects go on, and the run reports this one
        return stage, name, "failed", 0
    return stage, name, "ok" if count else "empty", count


def run_repeatable_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes into the same places, with the rows that every object held after each."""
    work, exports = fresh_work_dir(spark, "repeatable"), read_table(spark, root, "kv_exports")
    first, second = ([*repeatable_refresh(spark, exports, f"{work}/lake", WarehouseTarget(root=f"{work}/warehouse"))]
                     for _ in range(2))
    before = {(stage, name): n for stage, name, _, n in first}
    return spark.createDataFrame([(stage, name, status, before.get((stage, name), 0), n) for stage, name, status, n in second],
                                 "stage string, object_name string, status string, rows_first bigint, rows bigint")
