"""Running streaming queries with checkpoints and exactly-once sinks.

* Append-mode results go to Spark's file sink, whose metadata log makes each
  micro-batch's files visible exactly once, also across restarts.
* Complete-mode aggregates are written per micro-batch into their own folder
  (``epoch-<batch id>-<id>``); the result is the folder of the highest committed
  batch id. A replayed batch writes the same content again, so readers see the same
  result whichever copy they pick.
* ``foreachBatch`` handlers must themselves be idempotent per batch id (the keyed
  upsert is).

``run`` drives a query with the ``availableNow`` trigger: it processes everything
present when it starts, in as many micro-batches as the source limits allow, and
stops. Restarting with the same checkpoint picks up only new input.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ..sources.hadoop_fs import committed_subdirs

EPOCH_PREFIX = "epoch-"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` (``{name}.parquet`` or ``{name}/``) under ``root``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    from ..sources.hadoop_fs import exists
    folder = f"{root.rstrip('/')}/{name}"
    if exists(spark, folder) and not exists(spark, f"{folder}.parquet"):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run(writer: DataStreamWriter, checkpoint: str, path: str | None = None, timeout_s: float | None = None):
    """Start ``writer`` with a checkpoint, process all available input, wait for the end."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries first started inside keep their state in RocksDB, so it may outgrow the executors' memory.

    For queries whose state grows with everything they have seen. A query that already
    has a checkpoint keeps the kind of store that it began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def write_epoch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write what one micro-batch gave into a folder of its own."""
    df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{EPOCH_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def all_epochs(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The rows of all batches, each batch once even if it was replayed (empty before the first batch)."""
    folders = {path.rsplit("-", 1)[0]: path for path in committed_subdirs(spark, out_dir, EPOCH_PREFIX)}
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders.values())


def complete_to_epochs(df: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run a complete-mode aggregate, writing each batch's full result to its own folder."""
    run(df.writeStream.outputMode("complete").foreachBatch(
        lambda batch, batch_id: write_epoch(batch, out_dir, batch_id)), checkpoint)


def latest_epoch(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The result written by the highest committed batch (empty before the first batch)."""
    epochs = sorted(committed_subdirs(spark, out_dir, EPOCH_PREFIX))
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epochs[-1])


def append_to_files(df: DataFrame, out_dir: str, checkpoint: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> None:
    """Run an append-mode query into the exactly-once file sink at ``out_dir``."""
    writer = df.writeStream.outputMode("append").format(fmt).options(**(options or {}))
    run(writer, checkpoint, out_dir)
