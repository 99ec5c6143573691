"""What the logs of stock readings and order versions tell about changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_status_transitions(versions: DataFrame) -> DataFrame:
    """The steps of every order that went through several statuses, and how long each lasted.

    Versions without a status or time are left out, and repeated deliveries count once.
    Neighbouring versions of equal status form one step. Rows: tenant_id, order_id, step
    (from 1), status (trimmed, upper case), started_at and lasted_ms (null for the last).
    """
    status = F.upper(F.regexp_replace("status", r"(?U)^\s+|\s+\z", ""))
    order = Window.partitionBy("tenant_id", "order_id").orderBy("created_at", "version_no")
    distinct = versions.where(F.col("created_at").isNotNull() & F.col("status").isNotNull()).groupBy(
        "tenant_id", "order_id", status.alias("status"), "created_at").agg(F.min("version_no").alias("version_no"))
    steps = distinct.withColumn("before", F.lag("status").over(order)).where(
        F.col("before").isNull() | (F.col("before") != F.col("status")))
    return steps.withColumn("step", F.row_number().over(order)).withColumn(
        "lasted_ms", F.lead("created_at").over(order) - F.col("created_at")).where(
        (F.col("step") > 1) | F.col("lasted_ms").isNotNull()).select(
        "tenant_id", "order_id", "step", "status", F.col("created_at").alias("started_at"), "lasted_ms")


def stock_history(readings: DataFrame) -> DataFrame:
    """Every stock reading with the change since the product's reading before.

    Readings without a time have no place in the order: they are listed without a
    predecessor, and do not pass through the window.
    """
    columns = ["reading_no", "product_id", "tenant_id", "created_at", F.col("stock_available").alias("stock")]
    order = Window.partitionBy("product_id").orderBy("created_at", "reading_no")
    timed = readings.where(F.col("created_at").isNotNull()).select(
        *columns, F.lag("stock_available").over(order).alias("previous_stock"))
    untimed = readings.where(F.col("created_at").isNull()).select(
        *columns, F.lit(None).cast("double").alias("previous_stock"))
    return timed.unionByName(untimed).withColumn("change", F.col("stock") - F.col("previous_stock"))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH v AS (
  SELECT tenant_id, order_id, upper(trim(status, ' \t\n\r')) AS status, created_at, min(version_no) AS version_no
  FROM order_versions WHERE status IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, lag(status) OVER o IS DISTINCT FROM status AS starts FROM v
  WINDOW o AS (PARTITION BY tenant_id, order_id ORDER BY created_at, version_no)),
steps AS (
  SELECT tenant_id, order_id, row_number() OVER o AS step, status, created_at AS started_at,
         lead(created_at) OVER o - created_at AS lasted_ms, count(*) OVER (PARTITION BY tenant_id, order_id) AS steps
  FROM marked WHERE starts WINDOW o AS (PARTITION BY tenant_id, order_id ORDER BY created_at, version_no))
SELECT tenant_id, order_id, step::INT AS step, status, started_at, lasted_ms FROM steps WHERE steps > 1
"""
STOCK_HISTORY_SQL = """
WITH p AS (
  SELECT *, lag(stock_available) OVER (PARTITION BY product_id, created_at IS NULL ORDER BY created_at, reading_no) AS b
  FROM stock_readings)
SELECT reading_no, product_id, tenant_id, created_at, stock_available AS stock,
       CASE WHEN created_at IS NOT NULL THEN b END AS previous_stock,
       CASE WHEN created_at IS NOT NULL THEN stock_available - b END AS change
FROM p
"""
