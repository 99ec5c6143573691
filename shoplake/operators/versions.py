"""Order lines per stored version, so that repeats and later versions of an order never add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .integrity import ORDER_KEY


#: Partitions per shuffle partition of the session for steps that sort and group the same rows several times.
FINER = 4


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows shuffled by ``keys`` into partitions small enough to be sorted and grouped several times in memory.

    Left to itself, Spark merges partitions up to a size measured on compressed rows. Order
    rows are many times larger in memory, where each step of a task holds them once more.
    """
    parts = FINER * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys)


def product_lines(orders: DataFrame, items: Column) -> DataFrame:
    """Units and revenue per product within each row of an order, from the given ``items``.

    Keeps the other columns of ``orders``. Rows are numbered within their order, and all
    grouping stays within the order, so it reuses one shuffle.
    """
    others = [c for c in orders.columns if c not in (*ORDER_KEY, "items")]
    version = F.row_number().over(Window.partitionBy(*ORDER_KEY).orderBy("created_at"))
    entries = orders.withColumn("version", version).select(
        *ORDER_KEY, "version", *others, F.explode(items).alias("item"))
    return entries.groupBy(*ORDER_KEY, "version", F.col("item.product_id").alias("product_id")).agg(
        *[F.first(c).alias(c) for c in others], F.count("*").alias("units"), F.sum("item.price").alias("revenue"))
