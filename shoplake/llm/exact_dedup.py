"""Exact de-duplication of texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .common import ascii_lower, stored


def exact_groups(documents: DataFrame, keep_largest: bool = False,
                 digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The group of equal texts that each document belongs to, and which of the group stays.

    Texts are equal when identical after lower-casing A-Z. Rows are grouped by a 128-bit
    content hash and, inside the hash, by the text itself, so texts whose hashes collide
    stay apart. Copies collapse before the shuffle: a text that fills a third of the table
    leaves each task once. Rows then find their group by the content hash and the SHA-256
    together, which moves no text.

    Returns doc_id, keep_id (the smallest doc_id of the group, or the largest), group_size,
    kept and text_sha256, one row per input row. A null text counts as empty. A null doc_id
    is never chosen while the group has another id. Rows that repeat a doc_id with the same
    text are counted separately and share its fate. An empty table gives no rows.
    """
    pick = F.max if keep_largest else F.min
    rows = documents.select("doc_id", ascii_lower(F.col("text")).alias("text")).withColumn(
        "content_hash", digest(F.col("text")))
    groups = rows.groupBy("content_hash", "text").agg(
        pick("doc_id").alias("keep_id"), F.count("*").alias("group_size")).select(
        "content_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return rows.select("doc_id", "content_hash", F.sha2("text", 256).alias("text_sha256")).join(
        stored(groups, "equal-texts"), ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame, keep_largest: bool = False) -> DataFrame:
    """The documents without those that :func:`exact_groups` does not keep; all columns stay.

    Rows are told apart by doc_id and text together, so a doc_id that recurs with another
    text loses only its copies. Of several kept rows with the same doc_id and text, one stays.
    """
    groups = exact_groups(documents, keep_largest)
    copies = stored(groups.where(~F.col("kept")).select("doc_id", "text_sha256").distinct(), "exact-copies")
    repeated = stored(groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").drop("count"),
                      "repeated-rows")
    digest = F.sha2(ascii_lower(F.col("d.text")), 256)
    same = lambda other: F.col("d.doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & (digest == F.col(f"{other}.text_sha256"))
    left = documents.alias("d").join(copies.alias("c"), same("c"), "left_anti")
    if repeated.isEmpty():
        return left.select("d.*")
    once = left.join(repeated.alias("r"), same("r"), "left_semi").withColumn("__digest", digest).dropDuplicates(
        ["doc_id", "__digest"]).drop("__digest")
    return left.join(repeated.alias("r"), same("r"), "left_anti").select("d.*").unionByName(once)


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts, of which the largest doc_id stays."""
    return exact_groups(spark.read.parquet(table_path(root, "documents")), keep_largest=True)
