"""Warehouse targets: where the flat warehouse tables are appended.

A target is either a folder holding one Parquet table per warehouse table, or a JDBC
database. Appends match columns by name, never update or truncate, and skip an empty
batch entirely. Rows are written from the executors in parallel; for JDBC the
number of concurrent connections and the insert batch size are bounded.

``keyed_append`` adds row-level constraint handling on top of the plain append: rows
with a NULL required column, a key already in the target, or a key repeated in the
batch (all but one) are refused individually and returned for the rejects table, so
one bad row never rolls back the rest.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from . import hadoop_fs

#: Names the folders of a Parquet table that hold one appended batch each; not a column of the table.
BATCH = "appended_batch"


@dataclass
class WarehouseTarget:
    """A Parquet folder (``root``) or a JDBC database (``url`` plus connection properties)."""

    root: str | None = None
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    jdbc_batch_size: int = 10_000
    jdbc_connections: int = 8

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The target table, or None when it does not exist yet."""
        if self.url:
            try:
                return spark.read.jdbc(self.url, table, properties=self.properties)
            except Exception as exc:
                if "not found" in str(exc).lower() or "does not exist" in str(exc).lower():
                    return None
                raise
        if not hadoop_fs.exists(spark, self.path(table)):
            return None
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(self.path(table)).drop(BATCH)

    def write(self, df: DataFrame, table: str) -> None:
        if self.url:
            (df.write.mode("append").option("batchsize", str(self.jdbc_batch_size))
             .option("numPartitions", str(self.jdbc_connections))
             .jdbc(self.url, table, properties=self.properties))
        else:
            raise ValueError("Parquet targets are written by append()")


def append(target: WarehouseTarget, df: DataFrame, table: str, columns: list[str]) -> int:
    """Append ``df``'s ``columns`` (by name) to ``table``; returns rows written, 0 for an empty batch."""
    return append_counted(target, df, table, columns)[0]


def append_counted(target: WarehouseTarget, df: DataFrame, table: str, columns: list[str],
                   count_by: str | None = None, groups: list[str] | None = None) -> tuple[int, dict]:
    """Append like ``append`` and also count the written rows per value of ``count_by``.

    The counts are observed on the write itself, so the batch is computed exactly once.
    For a Parquet target the batch is written to a staging folder inside the target
    root, which becomes one folder of the table by a single rename if it has rows. An
    empty batch leaves no trace, and a batch is in the table either wholly or not at
    all, wherever a run stops. A JDBC write of an empty batch inserts nothing.
    """
    batch = df.select(*columns)
    observed = Observation(f"append_{table}")
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [F.count_if(F.col(count_by) == F.lit(g)).alias(g) for g in groups or []]
    batch = batch.observe(observed, *exprs)
    if target.url:
        target.write(batch, table)
    else:
        staging = f"{target.root.rstrip('/')}/_staging/{table}-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(staging)
        try:
            if int(observed.get["__rows"]) > 0:
                hadoop_fs.publish_folder(batch.sparkSession, staging,
                                         f"{target.path(table)}/{BATCH}=b{uuid.uuid4().hex}")
        finally:
            hadoop_fs.remove_own_folder(batch.sparkSession, staging)
    metrics = observed.get
    return int(metrics["__rows"]), {g: int(metrics[g]) for g in groups or []}


def _key_text(keys: list[str]):
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def keyed_split(batch: DataFrame, keys: list[str], required: list[str],
                existing_keys: DataFrame | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a batch into (accepted rows, refused rows) under a declared key, and the cached frame behind both.

    Refused: a NULL in a required column; a key already in ``existing_keys``; every row of
    a repeated key except one. The kept row of a key is its smallest row by content, so a
    retried task makes the same choice. Identical rows are first counted, which combines
    map-side, so only the few distinct versions of a key are ranked against each other.
    """
    columns = batch.columns
    counted = batch.groupBy(*columns).agg(F.count("*").alias("__n"))
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in required], F.lit(True))
    usable = counted.where(complete)
    if existing_keys is not None:
        known = existing_keys.select(*keys).distinct().withColumn("__known", F.lit(True)).alias("t")
        same = reduce(Column.__and__, [F.col(f"b.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys])
        usable = usable.alias("b").join(known, same, "left").select("b.*", "__known")
    else:
        usable = usable.withColumn("__known", F.lit(None).cast("boolean"))
    others = [c for c in columns if c not in keys] or keys
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*others)) == 1
    marked = usable.withColumn("__kept", F.col("__known").isNull() & first).drop("__known").unionByName(
        counted.where(~complete).withColumn("__kept", F.lit(False))).persist()
    copies = F.col("__n") - F.col("__kept").cast("int")
    refused = marked.where(copies > 0).select(*columns, F.explode(F.sequence(F.lit(1), copies)).alias("__copy"))
    return marked.where("__kept").select(*columns), refused.select(*columns), marked


def constraint_rejects(refused: DataFrame, source: str, keys: list[str]) -> DataFrame:
    """Refused rows as rejects rows (reason ``constraint``)."""
    return refused.select(F.lit(source).alias("source"), _key_text(keys).alias("record_key"),
                          F.lit("constraint").alias("reason"),
                          F.to_json(F.struct(*refused.columns)).alias("payload"))


def keyed_append(spark: SparkSession, target: WarehouseTarget, df: DataFrame, table: str,
                 columns: list[str], keys: list[str], required: list[str] | None = None,
                 schema: StructType | None = None, rejects_table: str = "Rejects") -> tuple[int, int]:
    """Append the rows that respect the key and record the others as ``constraint`` rejects.

    Returns (rows written, rows refused). The refused rows are written first, while
    the target still holds only earlier loads; the accepted rows are appended after.
    """
    existing = target.read(spark, table, schema)
    accepted, refused, cached = keyed_split(df.select(*columns), keys, list(required or keys), existing)
    try:
        refused_count, _ = write_rejects(target, constraint_rejects(refused, table, keys), rejects_table, once=True)
        written = append(target, accepted, table, columns)
    finally:
        cached.unpersist()
    return written, refused_count


def write_rejects(target: WarehouseTarget, rejects: DataFrame, table: str = "Rejects",
                  sources: list[str] | None = None, once: bool = False) -> tuple[int, dict]:
    """Append rejects rows; returns (rows rejected, rows per source for ``sources``).

    With ``once``, rows that the table already holds are not recorded again, so running the
    same load again leaves the table unchanged.
    """
    columns = schemas.REJECTS.fieldNames()
    if not once:
        return append_counted(target, rejects, table, columns, "source", sources)
    found = rejects.select(*columns).persist()
    try:
        counts = {r["source"]: r["count"] for r in found.groupBy("source").count().collect()}
        recorded = target.read(found.sparkSession, table, schemas.REJECTS)
        append(target, found if recorded is None else found.exceptAll(recorded.select(*columns)), table, columns)
    finally:
        found.unpersist()
    return sum(counts.values()), {g: counts.get(g, 0) for g in sources or []}
