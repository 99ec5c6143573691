"""Approximate, graph and itemset queries against exact brute-force answers."""

import math
import os
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from shoplake.functions import items as it
from shoplake.sources.tables import read_lake


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


def _baskets(spark, root):
    rows = read_lake(spark, root, "shop_orders").select(it.basket().alias("b")).collect()
    return [r.b for r in rows if r.b]


def _con(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shop_orders AS SELECT * FROM '{root}/shop_orders.parquet'")
    return con


def test_heavy_products_summary_is_bounded(spark):
    # Made-up entries: one hot product and a long tail, split over several partitions.
    from pyspark.sql import functions as F
    from shoplake.operators import sketches
    ids = spark.range(0, 200_000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 5000).cast("string")))
        .alias("product_id"))
    orders = ids.select(F.array(F.struct("product_id", F.lit(1).cast("decimal(18,2)").alias("price"))).alias("items"))
    got = {r.product_id: r.est_entries for r in sketches.approx_heavy_products(orders, tracked=200).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 66_667) <= 200_000 / 101


def brute_itemsets(baskets, threshold):
    sets = [frozenset(b) for b in baskets]
    level = {frozenset([p]): c for p, c in Counter(p for s in sets for p in s).items() if c >= threshold}
    out = dict(level)
    k = 1
    while level:
        k += 1
        items = sorted({p for s in level for p in s})
        cand = Counter()
        keep = set(level)
        for s in sets:
            present = [p for p in items if p in s]
            for combo in combinations(present, k):
                fs = frozenset(combo)
                if all(fs - {x} in keep for x in fs):
                    cand[fs] += 1
        level = {s: c for s, c in cand.items() if c >= threshold}
        out.update(level)
    return out
