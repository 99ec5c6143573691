"""Approximate answers from bounded-memory summaries.

* Distinct buyers use Spark's HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation; each group keeps one fixed-size register array.
* Order-value quantiles use Spark's quantile summaries (``percentile_approx``) with
  accuracy 10,000, i.e. a rank error of at most n/10,000 per group.
* Heavy products use Spark's frequent-items sketch (``approx_top_k``), which keeps a
  bounded number of counters per task; the sketches are merged after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import items as it

HLL_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_tenant(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("user_id").isNotNull()).groupBy("tenant_id")
            .agg(F.approx_count_distinct("user_id", HLL_RSD).alias("buyers_estimate")))


def approx_daily_active_buyers(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(it.utc_day("created_at").alias("day"))
            .agg(F.approx_count_distinct("user_id", HLL_RSD).alias("buyers_estimate")))


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    values = (orders.select("tenant_id", it.revenue().cast("double").alias("value"))
              .where(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("tenant_id").agg(q.alias("q")).select(
        "tenant_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_products(orders: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Products holding at least ``share`` of all valid order entries, with estimated counts.

    Estimates and the total come from one aggregate. Products are kept from three quarters
    of ``share`` on, which leaves room for the estimates' error on both sides.
    """
    kept = 0.75 * share
    found = orders.select(F.explode(it.product_ids()).alias("product_id")).agg(
        F.expr(f"approx_top_k(product_id, {int(1 / kept) + 1}, {tracked})").alias("top"),
        F.count("*").alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= F.lit(kept) * F.col("total")).select(
        F.col("item").alias("product_id"), F.col("count").alias("est_entries"))
