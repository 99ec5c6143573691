"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs.

Rows are leaves of a binary tree per language, and the trees' roots are leaves of one last
tree. A tree is cut into subtrees of 2**HEIGHT leaves. Subtrees are reduced to their roots, the
roots again, until one is left; on the way back each subtree meets, in one cogrouped task,
the nodes outside it that its proofs need. No group holds more leaves than that, however
large a language is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

HEIGHT = 12
NODE = "tree string, place long, total long, digest string"


def row_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) over the values in order, each as ``bytes:text`` in UTF-8, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def document_digest(n_chars: Column | None = None) -> Column:
    """The leaf of a documents row, or of one whose ``n_chars`` reads differently."""
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") if n_chars is None else n_chars,
                      F.col("text"))


def joined(digests: Iterable[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], total: int, height: int) -> list[list[str]]:
    """A subtree's nodes from its leaves up; in a tree of one subtree the last level is the root."""
    levels = [digests]
    for _ in range(min(height, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([joined(below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[str]:
    """One step per level: ``<`` or ``>`` (the sibling stands left or right) and its digest, or nothing if alone."""
    steps = []
    for nodes in levels[:-1]:
        beside = place ^ 1
        steps.append(("<" if beside < place else ">") + nodes[beside] if beside < len(nodes) else "")
        place >>= 1
    return steps


def folded(digest: str, steps: Iterable[str]) -> str:
    """The root that a leaf and its steps lead to."""
    for step in steps:
        digest = joined([step[1:], digest] if step[:1] == "<" else [digest, step[1:]])
    return digest


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with place (from 0) and total within their ``tree``, in ``order``; no tree is gathered in one task."""
    spread = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "sorted-leaves")
    before = Window.partitionBy("tree").orderBy("part")
    parts = spread.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    return spread.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift")


def _block(height: int) -> Column:
    return F.shiftright("place", height)


def _subtree_roots(nodes: DataFrame, height: int) -> DataFrame:
    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        total = int(group["total"].iloc[0])
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "place": group["place"].iloc[:1] // (1 << height),
                             "total": (total - 1 >> height) + 1, "digest": _levels(list(group["digest"]), total, height)[-1][0]})

    return stored(nodes.select("tree", "place", "total", "digest").groupBy(
        "tree", _block(height)).applyInPandas(reduce, NODE), "subtree-roots")


def _exchange(nodes: DataFrame, outer: DataFrame, height: int, finish: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
              schema: str) -> DataFrame:
    """``finish`` on each subtree's nodes together with the outer row that belongs to the subtree's root."""
    return nodes.withColumn("block", _block(height)).groupBy("tree", "block").cogroup(
        outer.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(finish, schema)


def proofs(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """tree, place, steps up to the tree's root, and root, for every node."""
    levels = [nodes]
    while not levels[-1].where("total > 1").isEmpty():
        levels.append(_subtree_roots(levels[-1], height))
    done = levels.pop().select("tree", "place", F.array().cast("array<string>").alias("steps"), F.col("digest").alias("root"))

    def finish(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("place")
        tree = _levels(list(inner["digest"]), int(inner["total"].iloc[0]), height)
        above, root = list(outer["steps"].iloc[0]), outer["root"].iloc[0]
        return pd.DataFrame({"tree": inner["tree"], "place": inner["place"], "root": root,
                             "steps": [_siblings(tree, i) + above for i in range(len(inner))]})

    while levels:
        done = stored(_exchange(levels.pop(), done, height, finish,
                                "tree string, place long, steps array<string>, root string"), "proofs")
    return done


def manifest(documents: DataFrame, received: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Every document's leaf, its language's subroot, the root, the proof's digest and whether the row verifies.

    ``received`` is the leaf that a receiver of the data computes for the row, by default
    the row's own; folded_root is what it and the proof lead to, and verified tells whether
    that is the root. Leaves ascend by doc_id within a language, null first, rows of equal
    doc_id by leaf; repeated rows are leaves of their own. The last node of a level stands
    alone if their number is odd. Languages ascend by their bytes, null first. Any column
    may be null. An empty table gives no rows.
    """
    own = document_digest()
    leaves = stored(documents.select(
        "doc_id", own.alias("digest"), (own if received is None else received).alias("received"),
        F.coalesce(F.concat(F.lit(":"), F.col("lang")), F.lit("")).alias("tree")), "leaves")
    kind = leaves.schema["doc_id"].dataType.simpleString()
    leaves = stored(numbered(leaves, "doc_id", "digest").withColumn("doc_id", F.col("doc_id").cast("string")), "leaves")
    inner = proofs(_subtree_roots(leaves, height), height)
    subroots = inner.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    top = stored(numbered(subroots, "name"), "subroots")
    whole = proofs(top, height).join(top.select("tree", "place", "name"), ["tree", "place"]).select(
        F.col("name").alias("tree"), F.col("steps").alias("last_steps"), F.col("root").alias("whole"))
    outer = inner.join(whole, "tree").select("tree", "place", F.concat("steps", "last_steps").alias("steps"),
                                             F.col("root").alias("subroot"), F.col("whole").alias("root"))

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree = _levels(list(rows["digest"]), int(rows["total"].iloc[0]), height)
        last, root = list(above["steps"].iloc[0]), above["root"].iloc[0]
        steps = [_siblings(tree, i) + last for i in range(len(rows))]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": above["subroot"].iloc[0], "root": root,
            "proof_sha256": [joined(s[1:] for s in own) for own in steps],
            "folded_root": [folded(leaf, own) for leaf, own in zip(rows["received"], steps)]})

    checked = _exchange(leaves, outer, height, finish, "doc_id string, leaf string, subroot string, root string, "
                                               "proof_sha256 string, folded_root string")
    return checked.select(F.col("doc_id").cast(kind).alias("doc_id"), "leaf", "subroot", "root", "proof_sha256",
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
