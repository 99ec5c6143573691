"""Frequent product sets and association rules.

Frequent sets are mined with Spark MLlib's parallel FP-growth over the order
baskets (one transaction per order row, rows as stored). The rules are then derived
from the frequent sets with joins: for every frequent set S of two or more products
and each y in S, the rule (S without y) -> y, whose antecedent is itself frequent.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import items as it

MIN_SHARE = 0.001
MIN_CONFIDENCE = 0.05


def transactions(orders: DataFrame) -> DataFrame:
    """One non-empty basket (distinct valid product ids) per order row."""
    return orders.select(it.basket().alias("items")).where(F.size("items") > 0)


def support_threshold(n_baskets: int, share: float = MIN_SHARE) -> int:
    return max(2, math.ceil(share * n_baskets))


def frequent_itemsets(orders: DataFrame, share: float = MIN_SHARE) -> DataFrame:
    """(items ascending, size, support) of every product set in at least ``share`` of baskets."""
    baskets = transactions(orders).persist()
    n = baskets.count()
    if n == 0:
        baskets.unpersist()
        return orders.sparkSession.createDataFrame([], "items array<string>, size int, support bigint")
    threshold = support_threshold(n, share)
    # FP-growth keeps sets with freq >= ceil(minSupport * n); half a basket below the
    # threshold makes that ceiling exactly the threshold.
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=1.0).fit(baskets)
    out = model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"),
        F.col("freq").cast("long").alias("support"))
    return out.where(F.col("support") >= threshold)


def association_rules(itemsets: DataFrame, n_baskets: int,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (S without y) -> y from frequent sets, with support, confidence and lift."""
    sets = itemsets.select("items", "support")
    candidates = (itemsets.where(F.col("size") >= 2)
                  .select("items", "support", F.explode("items").alias("consequent"))
                  .select(F.array_remove("items", F.col("consequent")).alias("antecedent"),
                          "consequent", "support"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("consequent_support"))
    rules = (candidates
             .join(sets.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support")),
                   "antecedent")
             .join(singles, "consequent")
             .select("antecedent", "consequent", "support",
                     (F.col("support") / F.col("antecedent_support")).alias("confidence"),
                     "consequent_support"))
    return (rules.withColumn("lift", F.col("confidence") / (F.col("consequent_support") / F.lit(n_baskets)))
            .where(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", "support", "confidence", "lift"))


def association_rules_from_orders(orders: DataFrame) -> DataFrame:
    n = transactions(orders).count()
    return association_rules(frequent_itemsets(orders), n)
