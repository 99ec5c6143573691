"""Streaming versions of the reports, landing, upsert and warehouse jobs.

Each ``*_stream`` function turns a streaming DataFrame into the streaming result;
the ``run_*`` functions take ``(spark, root)``, stream the table(s) under ``root``
with a checkpoint in a fresh folder under the shared checkpoint root, run to the end
of the available input and return the final result as a batch DataFrame.

State lives in the checkpoint, so a restarted query neither loses nor double counts
rows. Aggregations without a watermark keep one state row per group (tenant, status,
hour, product); deduplication and the stream-stream join keep every distinct row or
key they have seen, because no arrival may be dropped as late. Their state lies in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..functions import items as it
from ..operators import dump_warehouse as dw
from ..plans import landing
from ..session import fresh_work_dir
from ..sources import keyed_table
from ..sources.lake import JSON_WRITE_OPTIONS, read_lake_table
from ..sources.tables import read_table
from . import runner

INVOICE_WINDOW_MS = 3 * 24 * 3600 * 1000
HOURLY = "window_start timestamp, orders bigint, revenue decimal(28,2)"
JOINED = ("invoice_id string, order_id string, order_tenant_id string, invoice_created_at bigint, "
          "order_created_at bigint")


def sales_by_tenant_stream(orders: DataFrame) -> DataFrame:
    return (
        orders.select("tenant_id", it.units().alias("units"), it.revenue().alias("revenue"))
        .groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
             F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )


def orders_per_hour_stream(orders: DataFrame, watermark: str | None = None) -> DataFrame:
    """Orders and revenue per UTC clock hour of created_at.

    Without a watermark every hour stays open, so a row arriving however late still
    counts in its own hour. With one, each hour is emitted once after the watermark
    passes it and rows later than that are dropped.
    """
    events = (orders.where(F.col("created_at").isNotNull())
              .select(F.timestamp_millis("created_at").alias("ts"), it.revenue().alias("revenue")))
    if watermark:
        events = events.withWatermark("ts", watermark)
    return (
        events.groupBy(F.window("ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
        .select(F.col("w.start").alias("window_start"), "orders", "revenue")
    )


def billing_status_totals_stream(billing: DataFrame) -> DataFrame:
    return billing.groupBy("status").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("payment_details.amount").alias("total_amount"))


def latest_stock_stream(inventory: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Latest stock reading per product (greatest created_at, smallest stock among ties)."""
    stock = F.col("stock_available")
    pick = F.max(F.struct(F.col("created_at"), stock.isNotNull().alias("has"), (-stock).alias("neg")))
    return (
        inventory.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(pick.alias("v"))
        .select("product_id", F.col("v.created_at").alias("created_at"),
                (-F.col("v.neg")).alias("stock"))
        .withColumn("is_low", F.coalesce(F.col("stock") < F.lit(threshold), F.lit(False)))
    )


def dedupe_stream(rows: DataFrame) -> DataFrame:
    """Every distinct row once, whenever its repeats arrive."""
    return rows.dropDuplicates()


def invoice_order_join_stream(billing: DataFrame, orders: DataFrame,
                              window_ms: int = INVOICE_WINDOW_MS) -> DataFrame:
    """Invoices matched to orders with the same order id created up to ``window_ms`` before."""
    inv = billing.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "invoice_id", F.col("order_id").alias("inv_order_id"),
        F.col("created_at").alias("invoice_created_at"))
    ordr = orders.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "order_id", F.col("tenant_id").alias("order_tenant_id"),
        F.col("created_at").alias("order_created_at"))
    cond = ((F.col("inv_order_id") == F.col("order_id"))
            & (F.col("invoice_created_at") >= F.col("order_created_at"))
            & (F.col("invoice_created_at") <= F.col("order_created_at") + F.lit(window_ms)))
    return inv.join(ordr, cond, "inner").select(
        "invoice_id", "order_id", "order_tenant_id", "invoice_created_at", "order_created_at")


# Runners ---------------------------------------------------------------------

def _aggregate(spark, root, table, schema, build, out_schema) -> DataFrame:
    work = fresh_work_dir(spark, f"stream-{table}")
    stream = runner.table_stream(spark, root, table, schema)
    runner.complete_to_epochs(build(stream), f"{work}/out", f"{work}/checkpoint")
    return runner.latest_epoch(spark, f"{work}/out", out_schema)


def run_stream_sales_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return _aggregate(spark, root, "shop_orders", schemas.SHOP_ORDERS, sales_by_tenant_stream,
                      "tenant_id string, orders bigint, units bigint, revenue decimal(28,2)")


def run_stream_orders_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return _aggregate(spark, root, "shop_orders", schemas.SHOP_ORDERS, orders_per_hour_stream,
                      "window_start timestamp, orders bigint, revenue decimal(28,2)")


def run_stream_billing_status_totals(spark: SparkSession, root: str) -> DataFrame:
    return _aggregate(spark, root, "billing", schemas.BILLING, billing_status_totals_stream,
                      "status string, total_transactions bigint, total_amount decimal(28,2)")


LATEST_STOCK = "product_id string, created_at bigint, stock double, is_low boolean"


def latest_stock_upserts(spark: SparkSession, inventory: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the latest stock per product in a keyed table at ``target``.

    The aggregation runs in update mode, so each micro-batch emits only the products
    whose reading changed, and those rows replace the stored ones. A replayed batch
    writes the same rows again, which leaves the table as it was.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge_replace(spark, target, batch, ["product_id"])

    writer = latest_stock_stream(inventory).writeStream.outputMode("update").foreachBatch(upsert)
    runner.run(writer, checkpoint)


def run_stream_latest_stock(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-latest-stock")
    stream = runner.table_stream(spark, root, "inventory", schemas.INVENTORY)
    latest_stock_upserts(spark, stream, f"{work}/target", f"{work}/checkpoint")
    schema = StructType.fromDDL(LATEST_STOCK)
    return keyed_table.read_replaced(spark, f"{work}/target", schema, ["product_id"])


LATEST_STATUS = "tenant_id string, order_id string, created_at bigint, version_no bigint, status string"


def latest_status_stream(versions: DataFrame) -> DataFrame:
    """Each order's latest version: greatest created_at (null lowest), then greatest version_no."""
    latest = F.max(F.struct("created_at", "version_no", "status")).alias("latest")
    return versions.groupBy("tenant_id", "order_id").agg(latest).select("tenant_id", "order_id", "latest.*")


def order_status_upserts(spark: SparkSession, versions: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the latest version of every streamed order in a keyed table at ``target``.

    Each micro-batch writes only the orders that it touched; a replayed batch writes the
    same rows again.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge_replace(spark, target, batch, ["tenant_id", "order_id"])

    runner.run(latest_status_stream(versions).writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def order_status_board(spark: SparkSession, target: str) -> DataFrame:
    """Orders per tenant and status (trimmed, upper case), as of the batches processed so far."""
    latest = keyed_table.read_replaced(spark, target, StructType.fromDDL(LATEST_STATUS), ["tenant_id", "order_id"])
    status = F.upper(F.regexp_replace("status", r"(?U)^\s+|\s+\z", "")).alias("status")
    return latest.groupBy("tenant_id", status).agg(F.count("*").alias("orders"))


def run_stream_order_status_board(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-status-board")
    schema = spark.read.parquet(f"{root.rstrip('/')}/order_versions.parquet").schema
    versions = runner.table_stream(spark, root, "order_versions", schema)
    order_status_upserts(spark, versions, f"{work}/target", f"{work}/checkpoint")
    return order_status_board(spark, f"{work}/target")


def run_stream_orders_per_hour_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Hourly windows emitted once, after a one-day watermark, into the file sink."""
    work = fresh_work_dir(spark, "stream-hourly-watermarked")
    stream = runner.table_stream(spark, root, "shop_orders", schemas.SHOP_ORDERS)
    runner.append_to_files(orders_per_hour_stream(stream, "1 day"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(HOURLY).parquet(f"{work}/out")


def run_stream_dedupe_orders(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-dedupe")
    stream = runner.table_stream(spark, root, "shop_orders", schemas.SHOP_ORDERS)
    with runner.state_on_disk(spark):
        runner.append_to_files(dedupe_stream(stream), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(schemas.SHOP_ORDERS).parquet(f"{work}/out")


def run_stream_invoice_order_join(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-join")
    billing = runner.table_stream(spark, root, "billing", schemas.BILLING)
    orders = runner.table_stream(spark, root, "shop_orders", schemas.SHOP_ORDERS)
    with runner.state_on_disk(spark):
        runner.append_to_files(invoice_order_join_stream(billing, orders), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(JOINED).parquet(f"{work}/out")


ORDER_KEYS = ["tenant_id", "order_id"]
UPSERT_COLUMNS = ["order_id", "tenant_id", "user_id", "status", "created_at"]


def order_upserts(spark: SparkSession, orders: DataFrame, target: str, checkpoint: str) -> None:
    """Upsert every micro-batch into the keyed order table at ``target`` (latest version wins)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge_latest(spark, target, batch, ORDER_KEYS, "created_at")

    runner.run(orders.select(*UPSERT_COLUMNS).writeStream.foreachBatch(merge), checkpoint)


def run_stream_order_upserts(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-upserts")
    stream = runner.table_stream(spark, root, "shop_orders", schemas.SHOP_ORDERS)
    order_upserts(spark, stream, f"{work}/target", f"{work}/checkpoint")
    schema = StructType([schemas.SHOP_ORDERS[c] for c in UPSERT_COLUMNS])
    return keyed_table.read_keyed(spark, f"{work}/target", schema, ORDER_KEYS, "created_at")


def land_exports_stream(spark: SparkSession, exports: DataFrame, lake_root: str, checkpoint_root: str) -> None:
    """Land streamed export lines into each table's lake folder (products' data to products_data).

    One query per lake folder, each with its own checkpoint and exactly-once JSON sink.
    """
    for table in landing.SOURCE_TABLES:
        frames = landing.decode_table(landing.export_lines(exports, table), table)
        for name, frame in frames.items():
            runner.append_to_files(frame, f"{lake_root}/{name}", f"{checkpoint_root}/{name}",
                                   fmt="json", options=JSON_WRITE_OPTIONS)


def run_stream_land_exports(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-land")
    exports = runner.table_stream(spark, root, "kv_exports", schemas.KV_EXPORTS)
    land_exports_stream(spark, exports, f"{work}/lake", f"{work}/checkpoints")
    present = {r.source_table for r in
               read_table(spark, root, "kv_exports").select("source_table").distinct().collect()}
    rows = []
    for table in landing.SOURCE_TABLES:
        if table in present:
            schema = schemas.LANDED_TABLES[table]
            rows.append((table, read_lake_table(spark, f"{work}/lake/{table}", schema).count()))
    return spark.createDataFrame(rows, "source_table string, rows bigint")


BRIDGE = "OrderProductos"
WAREHOUSE_STREAMS = {
    "Reports": dw.wh_reports, "Billing": dw.wh_billing, "Inventory": dw.wh_inventory,
    "Orders": dw.wh_orders, "OrderProductos": dw.wh_order_products, "Productos": dw.wh_products,
    "Rejects": dw.rejects,
}


WAREHOUSE_SCHEMAS = {
    "Reports": schemas.WH_REPORTS, "Billing": schemas.WH_BILLING, "Inventory": schemas.WH_INVENTORY,
    "Orders": schemas.WH_ORDERS, "OrderProductos": schemas.WH_ORDER_PRODUCTS,
    "Productos": schemas.WH_PRODUCTS, "Rejects": schemas.REJECTS,
}


def warehouse_build_stream(spark: SparkSession, dumps: DataFrame, target_root: str,
                           checkpoint_root: str) -> None:
    """Normalise streamed catalog rows into the warehouse tables and rejects.

    One query feeds every table whose rows depend on one catalog row each: a micro-batch is
    read once and adds one folder per table. A batch that was stopped is replayed whole, and
    ``read_streamed_table`` counts it once. The bridge also needs the pairs of all earlier
    batches, so it has a query of its own, which keeps them in its checkpoint.
    """
    def write_tables(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            for name, build in WAREHOUSE_STREAMS.items():
                if name != BRIDGE:
                    runner.write_epoch(build(rows), f"{target_root}/{name}", batch_id)
        finally:
            rows.unpersist()

    runner.run(dumps.writeStream.foreachBatch(write_tables), f"{checkpoint_root}/rows")
    with runner.state_on_disk(spark):
        runner.append_to_files(WAREHOUSE_STREAMS[BRIDGE](dumps), f"{target_root}/{BRIDGE}", f"{checkpoint_root}/{BRIDGE}")


def read_streamed_table(spark: SparkSession, target_root: str, name: str) -> DataFrame:
    """A table that ``warehouse_build_stream`` keeps, as of its last whole batch."""
    if name == BRIDGE:
        return spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(f"{target_root}/{name}")
    return runner.all_epochs(spark, f"{target_root}/{name}", WAREHOUSE_SCHEMAS[name])


def run_stream_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-warehouse")
    dumps = runner.table_stream(spark, root, "result_dumps", schemas.RESULT_DUMPS)
    warehouse_build_stream(spark, dumps, f"{work}/warehouse", f"{work}/checkpoints")
    rows = [(name, read_streamed_table(spark, f"{work}/warehouse", name).count()) for name in WAREHOUSE_STREAMS]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
