"""Repairing append-only warehouse tables that hold some rows too often and lack others."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from . import hadoop_fs
from .warehouse import BATCH, WarehouseTarget


class Repair(NamedTuple):
    missing: int
    surplus: int
    rows_after: int


def row_balance(held: DataFrame, due: DataFrame) -> DataFrame:
    """How many more of each distinct row ``due`` holds than ``held``, as ``gap``: below zero for surplus rows.

    Rows are compared over all columns of ``due``; null equals null. Only 96 bits of hashes
    stand for a row in the shuffle, whatever its width; two different rows among a billion
    share them with a chance of one in a hundred billion. Nested columns, whose inner nulls
    the hashes leave out, are compared as they are.
    """
    columns = due.columns
    both = held.select(*columns, F.lit(-1).alias("__side")).unionByName(due.select(*columns, F.lit(1).alias("__side")))
    nested = [f.name for f in both.schema if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType))]
    flat = [part for c in columns if c not in nested for part in (F.col(c).isNull(), F.col(c))] or [F.lit(0)]
    return both.groupBy(F.xxhash64(*flat).alias("__long_hash"), F.hash(*flat).alias("__short_hash"), *nested).agg(
        F.sum("__side").alias("gap"))


def repair_table(spark: SparkSession, target: WarehouseTarget, table: str, due: DataFrame) -> Repair:
    """Add the rows that ``table`` lacks against ``due`` and remove those that it holds too often.

    The corrected table is written beside the stored one and compared with it. It takes
    its place only if there are any differences. The old folder is kept under
    ``_replaced`` in the target's root, for its owner to remove; it comes back if the
    exchange fails.
    """
    if not target.root:
        raise ValueError("only Parquet targets can be repaired")
    stored = target.read(spark, table)
    tag, root = uuid.uuid4().hex, target.root.rstrip("/")
    staging, replaced = f"{root}/_staging/{table}-{tag}", f"{root}/_replaced/{table}-{tag}"
    batch, written = f"{staging}/{BATCH}=b{tag}", Observation(f"repair_{table}")
    due.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(batch)
    corrected = spark.read.schema(due.schema).parquet(batch)
    gap = F.col("gap")
    differences = row_balance(corrected.limit(0) if stored is None else stored, corrected).agg(
        F.sum(F.greatest(gap, F.lit(0))).alias("missing"), F.sum(F.greatest(-gap, F.lit(0))).alias("surplus")).first()
    found = Repair(differences["missing"] or 0, differences["surplus"] or 0, int(written.get["rows"]))
    if not found.missing and not found.surplus:
        hadoop_fs.remove_own_folder(spark, staging)
        return found
    if stored is not None:
        hadoop_fs.publish_folder(spark, target.path(table), replaced)
    try:
        hadoop_fs.publish_folder(spark, staging, target.path(table))
    except Exception:
        if stored is not None:
            hadoop_fs.rename(spark, replaced, target.path(table))
        raise
    return found
