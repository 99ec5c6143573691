"""Buyers over time: retention of monthly cohorts, and who is likely to order again."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import items as it
from .integrity import ORDER_KEY

SEPTEMBER_2024_MS = 1725148800000
NOVEMBER_2024_MS = 1730419200000
RETURN_FEATURES = ["orders", "log_orders", "recency", "log_recency", "tenure", "recent_orders", "orders_per_day"]


def buyer_orders(orders: DataFrame) -> DataFrame:
    """user_id and placed_at of each order, once for every buyer that its rows name."""
    return orders.groupBy(*ORDER_KEY).agg(
        F.min("created_at").alias("placed_at"), F.collect_set("user_id").alias("users")).where(
        "placed_at IS NOT NULL").select("placed_at", F.explode("users").alias("user_id"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each month's new buyers who order again in each later month, quiet months included."""
    day = it.utc_day("placed_at")
    months = buyer_orders(orders).select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    buyers = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = buyers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count("*").alias("active"))
    last = active.agg(F.max("month")).scalar()
    calendar = active.where("month = cohort").select(
        "cohort", F.col("active").alias("buyers"), F.explode(F.sequence("cohort", last)).alias("month"))
    return calendar.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"), "buyers",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("buyers")).alias("retention"))


def buyer_features(orders: DataFrame, cutoff_ms: int) -> DataFrame:
    """What the orders placed before ``cutoff_ms`` say about each buyer, from rows of that time only."""
    age = (F.lit(cutoff_ms) - F.col("placed_at")) / it.MS_PER_DAY
    past = buyer_orders(orders.where(F.col("created_at") < cutoff_ms)).withColumn("age", age)
    counted = past.groupBy("user_id").agg(
        F.count("*").cast("double").alias("orders"), F.min("age").alias("recency"), F.max("age").alias("tenure"),
        F.count_if(F.col("age") <= 61).cast("double").alias("recent_orders"))
    return counted.withColumns({
        "log_orders": F.log1p("orders"), "log_recency": F.log1p("recency"),
        "orders_per_day": F.col("orders") / (F.col("tenure") + 30)})


def train_return_model(orders: DataFrame, label_from_ms: int = SEPTEMBER_2024_MS,
                       label_to_ms: int = NOVEMBER_2024_MS) -> PipelineModel | None:
    """Learns from the buyers known at ``label_from_ms`` who ordered again before ``label_to_ms``.

    Rows from ``label_to_ms`` on are never read. None where no buyer was known yet.
    """
    past = orders.where(F.col("created_at") < label_to_ms)
    returned = buyer_orders(past).where(F.col("placed_at") >= label_from_ms).select("user_id").distinct().withColumn(
        "label", F.lit(1.0))
    examples = buyer_features(past, label_from_ms).join(returned, "user_id", "left").fillna(0.0, ["label"])
    if examples.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features"),
                            LogisticRegression(regParam=0.001, maxIter=50)]).fit(examples)


def score_returns(model: PipelineModel | None, orders: DataFrame, cutoff_ms: int = NOVEMBER_2024_MS) -> DataFrame:
    """p_return of every buyer with an order before ``cutoff_ms``; one half where there is no model.

    The fitted weights are applied as plain column arithmetic.
    """
    buyers = buyer_features(orders, cutoff_ms)
    if model is None:
        return buyers.select("user_id", F.lit(0.5).alias("p_return"))
    fitted = model.stages[-1]
    weighted = [F.col(c) * float(w) for c, w in zip(RETURN_FEATURES, fitted.coefficients)]
    margin = reduce(Column.__add__, weighted, F.lit(float(fitted.intercept)))
    return buyers.select("user_id", (1 / (1 + F.exp(-margin))).alias("p_return"))


COHORT_RETENTION_SQL = """
WITH o AS (
  SELECT user_id, min(created_at) OVER (PARTITION BY tenant_id, order_id) AS placed_at FROM shop_orders),
m AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(placed_at * 1000))::DATE AS month
      FROM o WHERE user_id IS NOT NULL AND placed_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS buyers FROM c GROUP BY ALL),
active AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, count(*) AS active
           FROM m JOIN c USING (user_id) GROUP BY ALL),
calendar AS (SELECT cohort_month, buyers, unnest(range(0, date_diff('month', cohort_month,
             (SELECT max(month) FROM m)) + 1)) AS months_later FROM sizes)
SELECT cohort_month, months_later, buyers, coalesce(active, 0) AS active, coalesce(active, 0) / buyers AS retention
FROM calendar LEFT JOIN active USING (cohort_month, months_later)
"""
