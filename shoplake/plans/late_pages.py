"""Landing export pages in any order, each once, with a record of the page ranges done.

A delivery is any set of export lines. Its pages that the record does not hold yet are
landed as one folder per lake table, named by the delivery's number, and then recorded.
The record holds runs of consecutive pages, so it stays small however many pages there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.hadoop_fs import committed_subdirs
from ..sources.lake import table_dir, write_lake_table
from .landing import SOURCE_TABLES, decode_table, export_lines

#: Names the folders of a lake table that hold one delivery each.
DELIVERY_FOLDER = "delivery"
RECORD = "delivery long, first_page long, last_page long, rows long"
#: Pages are compared with ranges, and joined into ranges, in blocks of this many.
BLOCK_PAGES = 1 << 16


def pages_done(spark: SparkSession, record: str) -> DataFrame:
    """first_page, last_page and rows of every range of pages landed, and the delivery that wrote the record last.

    Deliveries write two folders in turn. One that a stopped run left unfinished has no
    success marker and does not count, so the other still stands.
    """
    slots = committed_subdirs(spark, record, "slot-")
    if not slots:
        return spark.createDataFrame([], RECORD)
    found = spark.read.schema(RECORD).json(slots)
    return found.join(F.broadcast(found.agg(F.max("delivery").alias("delivery"))), "delivery").select(
        "delivery", "first_page", "last_page", "rows")


def _joined_ranges(ranges: DataFrame, *within: str) -> DataFrame:
    order = Window.partitionBy(*within).orderBy("first_page")
    begins = (F.col("first_page") - F.lag("last_page").over(order) != 1) | F.lag("last_page").over(order).isNull()
    return ranges.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order)).groupBy(
        *within, "run").agg(F.min("first_page").alias("first_page"), F.max("last_page").alias("last_page"),
                            F.sum("rows").alias("rows")).select("first_page", "last_page", "rows")


def with_new_pages(done: DataFrame, pages: DataFrame) -> DataFrame:
    """The ranges in ``done`` together with ``pages`` (page_no, rows), as longest runs of consecutive pages.

    Pages become ranges block by block first, so only ranges, never single pages, are brought together.
    """
    single = pages.select(F.col("page_no").alias("first_page"), F.col("page_no").alias("last_page"), "rows",
                          _block(F.col("page_no")).alias("block"))
    return _joined_ranges(done.select("first_page", "last_page", "rows").union(_joined_ranges(single, "block")))


def _block(page: Column) -> Column:
    return F.floor(page / BLOCK_PAGES)


def new_pages(exports: DataFrame, done: DataFrame) -> DataFrame:
    """page_no and rows (export lines) of the delivered pages that are in no range of ``done``."""
    blocks = done.select("first_page", "last_page", F.explode(F.sequence(
        _block(F.col("first_page")), _block(F.col("last_page")))).alias("block"))
    pages = exports.groupBy("page_no").agg(F.count("*").alias("rows")).withColumn("block", _block(F.col("page_no")))
    return pages.join(blocks, (pages.block == blocks.block) & F.col("page_no").between(
        F.col("first_page"), F.col("last_page")), "left_anti").select("page_no", "rows")


def land_delivery(spark: SparkSession, exports: DataFrame, lake_root: str, record: str) -> int:
    """Land the pages of ``exports`` that are not done yet; returns the rows landed.

    The record is written last. A run that stops before leaves folders of a delivery that
    nobody recorded; the next run has the same number and replaces them in every table,
    whatever pages it brings. Readers of the lake meanwhile may see those rows.
    """
    done = pages_done(spark, record).persist()
    fresh = new_pages(exports, done).persist()
    try:
        if fresh.isEmpty():
            return 0
        delivery = (done.agg(F.max("delivery")).first()[0] or 0) + 1
        expected = fresh.agg(F.sum("rows")).first()[0]
        lines = exports.join(fresh.select("page_no"), "page_no", "left_semi")
        landed = 0
        for table in SOURCE_TABLES:
            for name, frame in decode_table(export_lines(lines, table), table).items():
                written = Observation(f"delivery_{name}")
                write_lake_table(frame.observe(written, F.count("*").alias("rows")),
                                 f"{table_dir(lake_root, name)}/{DELIVERY_FOLDER}={delivery}")
                landed += written.get["rows"] if name == table else 0
        if landed != expected:
            raise RuntimeError(f"delivery {delivery} has {expected} lines, but {landed} rows were landed")
        with_new_pages(done, fresh).select(F.lit(delivery).cast("long").alias("delivery"), "first_page", "last_page", "rows").coalesce(
            1).write.mode("overwrite").json(f"{record.rstrip('/')}/slot-{delivery % 2}")
        return landed
    finally:
        fresh.unpersist()
        done.unpersist()
