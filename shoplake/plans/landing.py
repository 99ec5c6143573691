"""Landing jobs: key-value export lines -> typed JSON Lines lake tables.

For each source table (orders, billing, products, inventory, reports) the export
lines are decoded with a declared schema, ``created_at`` is normalised to epoch
milliseconds, and the rows are written to ``{lake_root}/{table}``, replacing the
previous run. Products also write the side table ``products_data`` with the leaves
of their open ``data`` attribute. Landing is one scan and one write per table with
no shuffle; row counts come from an ``Observation`` on the write itself, so no
second pass over the data is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import schemas
from ..operators.flatten import flatten_struct
from ..sources.kv_export import attribute_tags, decode_items, inferred_target
from ..sources.lake import compact_lake_table, read_lake_table, table_dir, write_lake_table
from ..functions.timestamps import epoch_millis
from ..session import fresh_work_dir
from ..sources.hadoop_fs import exists
from ..sources.tables import read_lake, read_table

SOURCE_TABLES = ["orders", "billing", "products", "inventory", "reports"]
SIDE_TABLE = "products_data"
#: Names the folders of a lake table that hold one batch of pages each.
BATCH_FOLDER = "first_page"


@dataclass
class TableStatus:
    source_table: str
    status: str
    rows_written: int
    error: str | None = None


def export_lines(exports: DataFrame, source_table: str) -> DataFrame:
    return exports.where(F.col("source_table") == F.lit(source_table))


def decode_table(lines: DataFrame, source_table: str,
                 keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Decoded lake rows of one source table; for products also the ``products_data`` rows."""
    target = schemas.LANDED_TABLES[source_table]
    if source_table != "products":
        return {source_table: decode_items(lines, target, keep=keep)}
    with_data = StructType([*target.fields,
                            StructField("data", schemas.EXPORT_PRODUCT_DATA, True)])
    decoded = decode_items(lines, with_data, keep=keep)
    return {
        source_table: decoded.select(*keep, *target.fieldNames()),
        SIDE_TABLE: flatten_struct(decoded, "data", [*keep, "product_id"]),
    }


def decode_inferred(lines: DataFrame) -> dict[str, DataFrame]:
    """Decode export lines with a schema inferred from them (no declared schema).

    Columns are the union of the items' attributes. When the lines carry both a
    ``data`` object and a ``product_id``, ``data``'s leaves go to a side table keyed by
    ``product_id`` and ``data`` leaves the main table; otherwise ``data`` stays.
    """
    target = inferred_target(lines)
    decoded = decode_items(lines, target)
    names = target.fieldNames()
    if "data" in names and "product_id" in names and isinstance(target["data"].dataType, StructType):
        return {"main": decoded.drop("data"),
                "data": flatten_struct(decoded, "data", ["product_id"])}
    return {"main": decoded}


def land_inferred(lines: DataFrame, lake_root: str, table: str) -> dict[str, DataFrame]:
    """Land export lines under a schema inferred from them; returns the tables read back.

    The rows go to ``table``, and the leaves of a ``data`` object to ``<table>_data``.
    """
    landed = {}
    for part, frame in decode_inferred(lines).items():
        name = table if part == "main" else f"{table}_data"
        write_lake_table(frame, table_dir(lake_root, name))
        landed[name] = read_lake_table(lines.sparkSession, table_dir(lake_root, name), frame.schema)
    return landed


def land_table(exports: DataFrame, source_table: str, lake_root: str) -> int:
    """Land one source table's export lines into the lake; returns the rows written."""
    frames = decode_table(export_lines(exports, source_table), source_table)
    observed = Observation(f"land_{source_table}")
    main = frames[source_table].observe(observed, F.count(F.lit(1)).alias("rows"))
    write_lake_table(main, table_dir(lake_root, source_table))
    if SIDE_TABLE in frames:
        write_lake_table(frames[SIDE_TABLE], table_dir(lake_root, SIDE_TABLE))
    return int(observed.get["rows"])


def land_all_tables(exports: DataFrame, lake_root: str, partition_first: bool = False) -> list[TableStatus]:
    """Land every source table, isolating failures; one status per table name.

    A table with no lines is 'empty' and nothing is written for it; a table whose
    landing raises is 'failed' and the others still land.

    Each table's landing filters the export on ``source_table``. When the export mixes
    all tables in the same files, ``partition_first`` first rewrites it once,
    partitioned by ``source_table``, into a staging folder under the lake root (removed
    afterwards), so that every table then reads only its own partition instead of the
    whole export.
    """
    if partition_first:
        import uuid

        from ..sources.hadoop_fs import remove_own_folder

        spark = exports.sparkSession
        staging = f"{lake_root.rstrip('/')}/_staging/exports-{uuid.uuid4().hex[:12]}"
        try:
            exports.write.partitionBy("source_table").parquet(staging)
        except Exception:  # no staging copy: land from the export itself, table by table
            return land_all_tables(exports, lake_root)
        try:
            return land_all_tables(spark.read.parquet(staging), lake_root)
        finally:
            remove_own_folder(spark, staging)
    results = []
    for table in SOURCE_TABLES:
        try:
            if export_lines(exports, table).isEmpty():
                results.append(TableStatus(table, "empty", 0))
                continue
            results.append(TableStatus(table, "ok", land_table(exports, table, lake_root)))
        except Exception as exc:  # isolation: one table's failure must not stop the others
            results.append(TableStatus(table, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return results


def status_frame(spark: SparkSession, statuses: list[TableStatus]) -> DataFrame:
    return spark.createDataFrame(
        [(s.source_table, s.status, s.rows_written) for s in statuses],
        "source_table string, status string, rows_written bigint")


def read_landed(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    schema = schemas.LANDED_PRODUCTS_DATA if table == SIDE_TABLE else schemas.LANDED_TABLES[table]
    return read_lake_table(spark, table_dir(lake_root, table), schema)


def coerce_created_at(exports: DataFrame) -> DataFrame:
    """Every export line's created_at text as epoch milliseconds (NULL when absent or invalid)."""
    shape = StructType([StructField("Item", StructType([StructField(
        "created_at", StructType([StructField("S", schemas.StringType())]))]))])
    text = F.from_json(F.col("item"), shape)["Item"]["created_at"]["S"]
    return exports.select("line_no", epoch_millis(text).alias("created_at"))


def export_attribute_profile(exports: DataFrame) -> DataFrame:
    """Per source table and top-level attribute: lines carrying it, lines without it, tags seen."""
    tags = attribute_tags(exports.select("source_table", "item"))
    per_tag = tags.groupBy("source_table", "attribute", "tag").agg(F.count(F.lit(1)).alias("n"))
    per_attribute = per_tag.groupBy("source_table", "attribute").agg(
        F.sum("n").alias("items"), F.array_sort(F.collect_list("tag")).alias("tags"))
    lines = exports.groupBy("source_table").agg(F.count(F.lit(1)).alias("lines"))
    return per_attribute.join(lines, "source_table").select(
        "source_table", "attribute", "items", (F.col("lines") - F.col("items")).alias("missing"), "tags")


def lake_roundtrip(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Write the orders lake table as JSON Lines to ``path`` and read it back with its schema."""
    write_lake_table(orders.select(*schemas.SHOP_ORDERS.fieldNames()), path)
    return read_lake_table(spark, path, schemas.SHOP_ORDERS)


def record_progress(spark: SparkSession, path: str, page: int) -> None:
    """Durably record that all pages up to ``page`` are landed: one small JSON file, written after their rows."""
    spark.createDataFrame([(page,)], "page_no bigint").coalesce(1).write.mode("append").json(path)


def last_page_done(spark: SparkSession, path: str) -> int | None:
    """The highest page in the progress log (None before the first batch is recorded)."""
    if not exists(spark, path):
        return None
    return spark.read.schema("page_no bigint").json(path).agg(F.max("page_no")).first()[0]


def incremental_land(spark: SparkSession, exports: DataFrame, lake_root: str, state_path: str,
                     pages_per_batch: int = 4096, after_batch=None) -> None:
    """Land the export page by page in ascending page order, restartably.

    Pages are landed in batches. The first holds ``pages_per_batch`` pages and each further
    one twice as many as the one before, so a long export takes few passes, and a stop
    costs no more than what had been landed before it. A batch is one folder in each
    table's lake folder, named by its first page. Its last page is recorded in the progress
    log at ``state_path`` only after all tables' rows are committed, and a restart goes on
    with the pages above the highest one recorded. A batch that was partly written when a
    run stopped begins at the same page again, so its folders are replaced, not doubled,
    even if the new batch is of another size. Pages must therefore arrive in ascending
    order too: one below the highest recorded page is taken as done. The driver holds two
    page numbers, however many pages there are.
    """
    done = last_page_done(spark, state_path)
    while True:
        todo = exports if done is None else exports.where(F.col("page_no") > done)
        first, last = todo.select("page_no").distinct().orderBy("page_no").limit(pages_per_batch).agg(
            F.min("page_no"), F.max("page_no")).first()
        if first is None:
            return
        lines = exports.where(F.col("page_no").between(first, last))
        for table in SOURCE_TABLES:
            for name, frame in decode_table(export_lines(lines, table), table).items():
                write_lake_table(frame, f"{table_dir(lake_root, name)}/{BATCH_FOLDER}={first}", mode="overwrite")
        record_progress(spark, state_path, last)
        done = last
        pages_per_batch *= 2
        if after_batch is not None:
            after_batch((first, last))


def compact_landed_table(spark: SparkSession, lake_root: str, table: str,
                         target_file_bytes: int = 128 * 1024 * 1024) -> dict:
    """Compact a table landed by ``incremental_land``; its batch folders stay, so further pages can land."""
    schema = schemas.LANDED_PRODUCTS_DATA if table == SIDE_TABLE else schemas.LANDED_TABLES[table]
    with_batch = StructType([*schema.fields, StructField(BATCH_FOLDER, LongType())])
    return compact_lake_table(spark, table_dir(lake_root, table), with_batch, target_file_bytes, [BATCH_FOLDER])


def lake_row_counts(spark: SparkSession, lake_root: str, tables: list[str]) -> DataFrame:
    """Rows per landed lake table (tables without a folder are left out)."""
    parts = []
    for table in tables:
        if not exists(spark, table_dir(lake_root, table)):
            continue
        df = read_landed(spark, lake_root, table)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("source_table"), "rows"))
    if not parts:
        return spark.createDataFrame([], "source_table string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs taking (spark, root), where root holds the ``kv_exports`` table. Jobs that
# write use a fresh folder under the session's shared checkpoint root and return
# what they read back from the lake.

def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kv_exports")


def _land_and_read(spark: SparkSession, root: str, table: str) -> DataFrame:
    lake_root = fresh_work_dir(spark, "lake")
    land_table(_exports(spark, root), table, lake_root)
    return read_landed(spark, lake_root, table)


def run_land_orders_export(spark: SparkSession, root: str) -> DataFrame:
    return _land_and_read(spark, root, "orders")


def run_land_billing_export(spark: SparkSession, root: str) -> DataFrame:
    return _land_and_read(spark, root, "billing")


def run_land_products_export(spark: SparkSession, root: str) -> DataFrame:
    return _land_and_read(spark, root, "products")


def run_land_inventory_export(spark: SparkSession, root: str) -> DataFrame:
    return _land_and_read(spark, root, "inventory")


def run_land_reports_export(spark: SparkSession, root: str) -> DataFrame:
    return _land_and_read(spark, root, "reports")


def run_land_all_tables(spark: SparkSession, root: str) -> DataFrame:
    return status_frame(spark, land_all_tables(_exports(spark, root), fresh_work_dir(spark, "lake")))


def run_flatten_product_data(spark: SparkSession, root: str) -> DataFrame:
    lines = export_lines(_exports(spark, root), "products")
    return decode_table(lines, "products")[SIDE_TABLE]


def run_coerce_created_at(spark: SparkSession, root: str) -> DataFrame:
    return coerce_created_at(_exports(spark, root))


def run_export_attribute_profile(spark: SparkSession, root: str) -> DataFrame:
    return export_attribute_profile(_exports(spark, root))


def run_incremental_land(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_work_dir(spark, "incremental")
    lake_root, state = f"{work}/lake", f"{work}/pages_done"
    exports = _exports(spark, root)
    incremental_land(spark, exports, lake_root, state, pages_per_batch=8)
    present = [r.source_table for r in exports.select("source_table").distinct().collect()]
    return lake_row_counts(spark, lake_root, [t for t in SOURCE_TABLES if t in present])


def run_lake_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return lake_roundtrip(spark, read_lake(spark, root, "shop_orders"),
                          fresh_work_dir(spark, "roundtrip"))


def run_land_export_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The products export landed with a schema inferred from its own lines."""
    lines = export_lines(_exports(spark, root), "products")
    return land_inferred(lines, fresh_work_dir(spark, "lake"), "products")["products"]
