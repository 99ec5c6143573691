"""Streaming jobs: final results equal the batch answers, across micro-batches and restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions import items as it
from shoplake.operators import integrity, reports
from shoplake.session import fresh_work_dir
from shoplake.sources.tables import read_lake, read_table
from shoplake.streaming import jobs, runner

from .compare import assert_same_rows, spark_rows


def staged(df, parts):
    """Write ``df`` as ``parts`` Parquet files; the first half is in the source folder now,
    the rest arrives later."""
    base = tempfile.mkdtemp(prefix="stream-src-")
    df.repartition(parts).write.parquet(os.path.join(base, "all"))
    files = sorted(f for f in os.listdir(os.path.join(base, "all")) if f.endswith(".parquet"))
    src = os.path.join(base, "src")
    os.makedirs(src)
    for f in files[: len(files) // 2]:
        shutil.copy(os.path.join(base, "all", f), os.path.join(src, f))
    return src, [os.path.join(base, "all", f) for f in files[len(files) // 2:]]


def arrive(src, rest):
    for f in rest:
        shutil.copy(f, os.path.join(src, os.path.basename(f)))


def source(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)


def batch_sales(orders):
    return (orders.select("tenant_id", it.units().alias("u"), it.revenue().alias("r"))
            .groupBy("tenant_id").agg(F.count(F.lit(1)), F.sum("u"), F.sum("r")))


def test_sales_by_tenant_restart_without_loss(spark, data_root):
    orders = read_lake(spark, data_root, "shop_orders")
    src, rest = staged(orders, 6)
    work = fresh_work_dir(spark, "stream-test")
    runner.complete_to_epochs(jobs.sales_by_tenant_stream(source(spark, src, schemas.SHOP_ORDERS)),
                              f"{work}/out", f"{work}/ck")
    arrive(src, rest)
    runner.complete_to_epochs(jobs.sales_by_tenant_stream(source(spark, src, schemas.SHOP_ORDERS)),
                              f"{work}/out", f"{work}/ck")
    got = runner.latest_epoch(spark, f"{work}/out",
                              "tenant_id string, orders bigint, units bigint, revenue decimal(28,2)")
    assert_same_rows(spark_rows(got), spark_rows(batch_sales(orders)))


def test_dedupe_restart_passes_each_distinct_row_once(spark, data_root):
    orders = read_lake(spark, data_root, "shop_orders")
    src, rest = staged(orders, 6)
    work = fresh_work_dir(spark, "stream-test")
    runner.append_to_files(jobs.dedupe_stream(source(spark, src, schemas.SHOP_ORDERS)), f"{work}/out", f"{work}/ck")
    arrive(src, rest)
    runner.append_to_files(jobs.dedupe_stream(source(spark, src, schemas.SHOP_ORDERS)), f"{work}/out", f"{work}/ck")
    got = spark.read.schema(schemas.SHOP_ORDERS).parquet(f"{work}/out")
    assert_same_rows(spark_rows(got), spark_rows(orders.distinct()))


def test_stream_jobs_equal_batch(spark, data_root):
    orders = read_lake(spark, data_root, "shop_orders")
    billing = read_lake(spark, data_root, "billing")
    inventory = read_lake(spark, data_root, "inventory")
    assert_same_rows(spark_rows(jobs.run_stream_sales_by_tenant(spark, data_root)),
                     spark_rows(batch_sales(orders)))
    assert_same_rows(spark_rows(jobs.run_stream_billing_status_totals(spark, data_root)),
                     spark_rows(reports.billing_by_status(billing)))
    hourly = (orders.where(F.col("created_at").isNotNull())
              .groupBy(F.date_trunc("hour", F.timestamp_millis("created_at")))
              .agg(F.count(F.lit(1)), F.sum(it.revenue())))
    assert_same_rows(spark_rows(jobs.run_stream_orders_per_hour(spark, data_root)), spark_rows(hourly))
    latest = integrity.latest_stock(inventory).withColumn(
        "is_low", F.coalesce(F.col("stock") < 50, F.lit(False)))
    assert_same_rows(spark_rows(jobs.run_stream_latest_stock(spark, data_root)), spark_rows(latest))


def test_stream_invoice_order_join_equals_batch_join(spark, data_root):
    orders = read_lake(spark, data_root, "shop_orders")
    billing = read_lake(spark, data_root, "billing")
    b = billing.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull()).alias("b")
    o = orders.where(F.col("created_at").isNotNull()).alias("o")
    exp = b.join(o, (F.col("b.order_id") == F.col("o.order_id"))
                 & F.col("b.created_at").between(F.col("o.created_at"), F.col("o.created_at") + 259200000)) \
        .select("b.invoice_id", "b.order_id", "o.tenant_id", "b.created_at", "o.created_at")
    assert_same_rows(spark_rows(jobs.run_stream_invoice_order_join(spark, data_root)), spark_rows(exp))


def test_stream_land_exports_counts(spark, data_root):
    exports = read_table(spark, data_root, "kv_exports")
    got = {r.source_table: r.rows for r in jobs.run_stream_land_exports(spark, data_root).collect()}
    exp = {r.source_table: r["count"] for r in exports.groupBy("source_table").count().collect()}
    assert got == exp


def test_stopped_warehouse_batch_is_replayed_once(spark, data_root, monkeypatch):
    dumps = read_table(spark, data_root, "result_dumps")
    src, rest = staged(dumps, 4)
    work = fresh_work_dir(spark, "stream-test")
    build = lambda: jobs.warehouse_build_stream(spark, source(spark, src, schemas.RESULT_DUMPS), f"{work}/wh", f"{work}/ck")
    build()
    arrive(src, rest)
    with monkeypatch.context() as stopped:
        def stop(rows):
            raise OSError("made up for the test")
        stopped.setitem(jobs.WAREHOUSE_STREAMS, "Productos", stop)
        with pytest.raises(StreamingQueryException):
            build()
    build()
    for name, batch in jobs.WAREHOUSE_STREAMS.items():
        assert_same_rows(spark_rows(jobs.read_streamed_table(spark, f"{work}/wh", name)),
                         spark_rows(batch(dumps).select(*jobs.WAREHOUSE_SCHEMAS[name].names)), name)


def test_watermark_drops_only_rows_later_than_a_day(spark):
    hour, day = 3_600_000, 86_400_000
    start = 20_000 * day
    # Made-up arrivals, one list of order times per micro-batch.
    arrivals = [[start, start + 1, start + 20 * hour],
                [start + 30 * hour],              # moves the watermark to six hours after the start
                [start + 20 * hour],              # late, but by less than a day; the first hour is emitted
                [start + 2],                      # too late
                [start + 4 * day], [start + 4 * day]]
    src = tempfile.mkdtemp(prefix="stream-src-")
    for n, times in enumerate(arrivals):
        rows = spark.createDataFrame([(f"o{n}", t) for t in times], "order_id string, created_at bigint")
        rows.coalesce(1).write.parquet(f"{src}-staged/{n}")
        part = next(f for f in os.listdir(f"{src}-staged/{n}") if f.endswith(".parquet"))
        shutil.copy(f"{src}-staged/{n}/{part}", f"{src}/{n}.parquet")
        os.utime(f"{src}/{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    work = fresh_work_dir(spark, "stream-test")
    hours = jobs.orders_per_hour_stream(source(spark, src, schemas.SHOP_ORDERS), "1 day")
    runner.append_to_files(hours, f"{work}/out", f"{work}/ck")
    emitted = spark.read.schema(jobs.HOURLY).parquet(f"{work}/out").select(
        ((F.unix_millis("window_start") - start) / hour).cast("int"), "orders")
    assert sorted(tuple(r) for r in emitted.collect()) == [(0, 2), (20, 2), (30, 1)]
