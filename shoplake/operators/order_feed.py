"""Change feeds and checks over the logs that landing runs keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000

ORDER_CHANGES_SQL = """
WITH best AS (
  SELECT run_no, tenant_id, order_id, status, created_at, version_no,
    row_number() OVER (PARTITION BY tenant_id, order_id, run_no ORDER BY created_at DESC NULLS LAST, version_no DESC) AS place
  FROM order_versions),
runs AS (SELECT * FROM best WHERE place = 1),
states AS (
  SELECT r.run_no, r.tenant_id, r.order_id, s.status, s.created_at,
    row_number() OVER (PARTITION BY r.tenant_id, r.order_id, r.run_no
                       ORDER BY s.created_at DESC NULLS LAST, s.version_no DESC) AS place
  FROM runs r JOIN runs s ON r.order_id = s.order_id AND r.tenant_id IS NOT DISTINCT FROM s.tenant_id AND s.run_no <= r.run_no),
steps AS (
  SELECT *, lag(status) OVER w AS old_status, lag(created_at) OVER w AS old_created, row_number() OVER w AS step
  FROM states WHERE place = 1 WINDOW w AS (PARTITION BY tenant_id, order_id ORDER BY run_no))
SELECT run_no, tenant_id, order_id, CASE WHEN step = 1 THEN 'insert' ELSE 'update' END AS change,
  old_status, status, created_at
FROM steps
WHERE step = 1 OR status IS DISTINCT FROM old_status OR created_at IS DISTINCT FROM old_created
"""

UNEXPLAINED_STOCK_SQL = """
WITH readings AS (
  SELECT product_id, created_at, arg_max(stock_available, reading_no) AS stock
  FROM stock_readings WHERE stock_available IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT product_id, lag(created_at) OVER w AS started_at, created_at AS ended_at, stock - lag(stock) OVER w AS change
  FROM readings WINDOW w AS (PARTITION BY product_id ORDER BY created_at)),
placed AS (SELECT tenant_id, order_id, min(created_at) AS placed_at FROM shop_orders GROUP BY ALL),
entries AS (SELECT row_no, tenant_id, order_id, unnest(items).product_id AS product_id
            FROM (SELECT row_number() OVER () AS row_no, * FROM shop_orders)),
per_row AS (SELECT row_no, tenant_id, order_id, product_id, count(*) AS n FROM entries WHERE product_id IS NOT NULL GROUP BY ALL),
units AS (SELECT tenant_id, order_id, product_id, max(n) AS n FROM per_row GROUP BY ALL),
sold AS (SELECT u.product_id, p.placed_at, u.n FROM units u JOIN placed p
         ON u.order_id = p.order_id AND u.tenant_id IS NOT DISTINCT FROM p.tenant_id WHERE p.placed_at IS NOT NULL),
ordered AS (
  SELECT s.product_id, s.ended_at, sum(o.n) AS n FROM steps s JOIN sold o
  ON s.product_id = o.product_id AND o.placed_at > s.started_at AND o.placed_at <= s.ended_at GROUP BY ALL)
SELECT s.product_id, s.started_at, s.ended_at, s.change, CAST(coalesce(o.n, 0) AS BIGINT) AS ordered_units,
  s.change + coalesce(o.n, 0) AS unexplained
FROM steps s LEFT JOIN ordered o USING (product_id, ended_at) WHERE s.started_at IS NOT NULL
"""


def order_changes(versions: DataFrame) -> DataFrame:
    """What each landing run added or changed: one row per run and order whose latest state differs from before.

    An order's state is its version with the greatest created_at, ties to the greatest
    version_no. Late versions older than the state and repeated deliveries change nothing.
    Versions of one run are reduced first, so the windows see one row per order and run.
    """
    age = F.struct("created_at", "version_no", "status")
    per_run = versions.groupBy("tenant_id", "order_id", "run_no").agg(F.max(age).alias("newest"))
    order = Window.partitionBy("tenant_id", "order_id").orderBy("run_no")
    states = per_run.withColumn("state", F.max("newest").over(order))
    return states.withColumn("old", F.lag("state").over(order)).where(
        F.col("old").isNull() | ~F.col("old.status").eqNullSafe(F.col("state.status"))
        | ~F.col("old.created_at").eqNullSafe(F.col("state.created_at"))).select(
        "run_no", "tenant_id", "order_id", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.col("old.status").alias("old_status"), "state.status", "state.created_at")


def unexplained_stock_changes(readings: DataFrame, orders: DataFrame) -> DataFrame:
    """The change between two stock readings of a product, set against the units ordered in between.

    Readings and order times become one timeline per product, on which running totals of
    ordered units are compared: no reading is joined with single orders. The totals run
    within days and over the days' sums, so the orders of a best-seller never meet in one task.
    """
    stock = readings.where("stock_available IS NOT NULL AND created_at IS NOT NULL").groupBy("product_id", "created_at").agg(
        F.max_by("stock_available", "reading_no").alias("stock"))
    placed = orders.groupBy("tenant_id", "order_id").agg(F.min("created_at").alias("placed_at")).where("placed_at IS NOT NULL")
    named = F.filter(F.col("items.product_id"), lambda p: p.isNotNull())
    per_row = F.transform(F.array_distinct(named), lambda p: F.struct(
        p.alias("product_id"), F.size(F.filter(named, lambda q: q == p)).cast("long").alias("units")))
    units = orders.select("tenant_id", "order_id", F.inline(per_row)).groupBy("tenant_id", "order_id", "product_id").agg(
        F.max("units").alias("units"))
    sold = units.alias("u").join(placed.alias("p"), F.col("u.tenant_id").eqNullSafe(F.col("p.tenant_id")) & (
        F.col("u.order_id") == F.col("p.order_id"))).groupBy("product_id", F.col("placed_at").alias("created_at")).agg(
        F.sum("units").alias("units"))
    day = F.floor(F.col("created_at") / DAY_MS).alias("day")
    timeline = stock.join(sold, ["product_id", "created_at"], "full").select("*", day)
    so_far = F.coalesce(F.sum("units").over(Window.partitionBy("product_id", "day").orderBy("created_at")), F.lit(0))
    by_day = Window.partitionBy("product_id").orderBy("day")
    earlier = sold.groupBy("product_id", day).agg(F.sum("units").alias("units")).select(
        "product_id", "day", F.sum("units").over(by_day).alias("total"), F.lead("day").over(by_day).alias("next_day"))
    points = timeline.withColumn("so_far", so_far).where("stock IS NOT NULL").alias("r").join(earlier.alias("e"), (
        F.col("r.product_id") == F.col("e.product_id")) & (F.col("e.day") < F.col("r.day")) & (
        F.col("e.next_day").isNull() | (F.col("e.next_day") >= F.col("r.day"))), "left").select(
        "r.product_id", "created_at", "stock", (F.col("so_far") + F.coalesce("total", F.lit(0))).alias("total"))
    before = lambda c: F.lag(c).over(Window.partitionBy("product_id").orderBy("created_at"))
    change, ordered = F.col("stock") - before("stock"), F.col("total") - before("total")
    return points.select(
        "product_id", before("created_at").alias("started_at"), F.col("created_at").alias("ended_at"), change.alias("change"),
        ordered.alias("ordered_units"), (change + ordered).alias("unexplained")).where("started_at IS NOT NULL")
