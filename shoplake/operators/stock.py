"""Stock readings over time: periods of low stock, and orders that took more than was there."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import items as it
from ..functions.timestamps import day_first_millis, epoch_millis, epoch_text_millis, first_time
from .integrity import ORDER_KEY
from .reports import LOW_STOCK_THRESHOLD
from .versions import dealt_out, product_lines


def low_stock_periods(readings: DataFrame, threshold: float = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Longest unbroken runs of readings below ``threshold`` per product.

    Readings without stock or time are left out; of several at the same time the one with
    the greatest reading_no counts. Rows: product_id, started_at, ended_at (the first
    reading after the run, null while the stock is still low), readings and lowest.
    """
    order = Window.partitionBy("product_id").orderBy("created_at")
    low = F.col("stock") < F.lit(float(threshold))
    counted = (readings.where(F.col("stock_available").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("product_id", "created_at").agg(F.max_by("stock_available", "reading_no").alias("stock")))
    starts = low & ~F.coalesce(F.lag(low).over(order), F.lit(False))
    # A run and the readings up to the next run share one number.
    numbered = counted.withColumn("starts", starts).withColumn("run", F.count_if("starts").over(order))
    return numbered.where("run > 0").groupBy("product_id", "run").agg(
        F.min("created_at").alias("started_at"), F.min(F.when(~low, F.col("created_at"))).alias("ended_at"),
        F.count_if(low).alias("readings"), F.min(F.when(low, F.col("stock"))).alias("lowest")).drop("run")


def oversold_orders(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Orders with more units of a product than its last stock reading before them showed.

    An order is placed at the least created_at of its rows; its units of a product are the
    most that any one row names. Each order line looks up the last reading at or before it.
    Lines and readings meet per product and day, so a product that dominates the orders is
    spread over its days; a day starts with the last reading of the days before.
    """
    placed = F.min("created_at").over(Window.partitionBy(*ORDER_KEY))
    named = dealt_out(orders.select(*ORDER_KEY, "created_at", F.filter(
        "items", lambda x: x["product_id"].isNotNull() & (x["product_id"] != "")).alias("items")), *ORDER_KEY)
    lines = (product_lines(named.withColumn("ordered_at", placed).where("ordered_at IS NOT NULL"), F.col("items"))
             .groupBy(*ORDER_KEY, "product_id").agg(F.max("ordered_at").alias("ordered_at"),
                                                    F.max("units").alias("units")))
    reading = F.struct(F.col("created_at").alias("read_at"), "reading_no", F.col("stock_available").alias("stock"))
    known = readings.where("stock_available IS NOT NULL AND created_at IS NOT NULL").select(
        "product_id", it.utc_day("created_at").alias("day"), F.col("created_at").alias("at"), reading.alias("reading"))
    wanted = lines.select("product_id", it.utc_day("ordered_at").alias("day"), F.col("ordered_at").alias("at"),
                          F.struct(*ORDER_KEY, "units").alias("line"))
    days = known.select("product_id", "day", "reading").unionByName(
        wanted.select("product_id", "day"), allowMissingColumns=True).groupBy("product_id", "day").agg(
        F.max("reading").alias("reading"))
    before = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("product_id", "day", F.last("reading", ignorenulls=True).over(before).alias("reading")).where(
        "reading IS NOT NULL").withColumn("at", F.col("reading.read_at"))
    so_far = Window.partitionBy("product_id", "day").orderBy(
        "at", F.col("line").isNotNull(), "reading.reading_no").rowsBetween(Window.unboundedPreceding, 0)
    met = known.unionByName(carried).unionByName(wanted, allowMissingColumns=True)
    matched = dealt_out(met, "product_id", "day").withColumn("last", F.last("reading", ignorenulls=True).over(so_far))
    return matched.where(F.col("line").isNotNull() & (F.col("line.units") > F.col("last.stock"))).select(
        "line.tenant_id", "line.order_id", "product_id", F.col("at").alias("ordered_at"), "line.units",
        "last.stock", "last.read_at")


LOW_STOCK_PERIODS_SQL = """
WITH counted AS (
  SELECT product_id, created_at, arg_max(stock_available, reading_no) AS stock FROM stock_readings
  WHERE stock_available IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at)
            - row_number() OVER (PARTITION BY product_id, stock < 50 ORDER BY created_at) AS island,
         lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at) AS next_at
  FROM counted)
SELECT product_id, min(created_at) AS started_at, nullif(arg_max(coalesce(next_at, -1), created_at), -1) AS ended_at,
       count(*) AS readings, min(stock) AS lowest
FROM marked WHERE stock < 50 GROUP BY product_id, island
"""
OVERSOLD_ORDERS_SQL = """
WITH o AS (SELECT row_number() OVER () AS n, *, min(created_at) OVER (PARTITION BY tenant_id, order_id) AS ordered_at
           FROM shop_orders),
per_row AS (
  SELECT n, tenant_id, order_id, ordered_at, u.x.product_id AS product_id, count(*) AS units
  FROM o, UNNEST(items) AS u(x) WHERE ordered_at IS NOT NULL AND u.x.product_id <> '' GROUP BY ALL),
lines AS (SELECT tenant_id, order_id, ordered_at, product_id, max(units) AS units FROM per_row GROUP BY ALL),
r AS (SELECT product_id, created_at, arg_max(stock_available, reading_no) AS stock FROM stock_readings
      WHERE stock_available IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
SELECT l.tenant_id, l.order_id, l.product_id, l.ordered_at, l.units, r.stock, r.created_at AS read_at
FROM lines l ASOF JOIN r ON l.product_id = r.product_id AND l.ordered_at >= r.created_at WHERE l.units > r.stock
"""


#: How stock systems write the time of a reading, in the order in which they are tried.
UPDATE_FORMATS = {"iso": epoch_millis, "day_first": day_first_millis, "epoch_ms": epoch_text_millis}


def update_times(inventory: DataFrame, formats: dict[str, Callable[[Column], Column]] = UPDATE_FORMATS) -> DataFrame:
    """Every stock row with its last_update text as epoch milliseconds and the name of the format that read it."""
    read = inventory.select("product_id", "tenant_id", "last_update", first_time(F.col("last_update"), formats).alias("read"))
    return read.select("product_id", "tenant_id", "last_update", F.col("read.time").alias("updated_at"), "read.format")


def format_counts(times: DataFrame) -> DataFrame:
    """How many rows each format read; format is null for those that none did."""
    return times.groupBy("format").agg(F.count("*").alias("rows"))
