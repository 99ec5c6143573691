"""Connected components of a link graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component of every node in ``links`` (columns ``a`` and ``b``, both long, none null).

    In each round every node joins the neighbour (or itself) that comes first in an order
    shuffled by hash, and links between joined nodes vanish. A shuffled order shortens
    chains about as fast as stars, so the rounds grow with the logarithm of the longest
    path. Each round is written to the shared folder: a lost executor costs at most one
    round, and a node with very many links is split where Spark sees a skewed join.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    members = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn(
        "component", F.col("node")), "members")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        rank = lambda c: F.xxhash64(F.col(c), F.lit(turn))
        best = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        target = F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a"))
        joined = stored(best.select(F.col("a").alias("node"), target.alias("target")), "joined")
        members = stored(members.join(joined, members.component == joined.node, "left").select(
            members.node, F.coalesce("target", "component").alias("component")), "members")
        to_a, to_b = (joined.select(F.col("node").alias(c), F.col("target").alias(f"new_{c}")) for c in "ab")
        links = stored(links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    return members
