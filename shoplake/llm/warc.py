"""A content-addressed archive of WARC records.

Each record is kept as its exact header block and the digest of its payload; each distinct
payload is stored once under its SHA-256. Reading joins the two again and checks every
payload against its address, so the original records come back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from ..sources.tables import table_path

MIN_PAYLOAD = 0
#: The date of records whose pages were fetched at an unknown time.
EPOCH = "1970-01-01T00:00:00Z"
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in base32, as WARC headers state it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight base32 digits; conv() writes them as 0-9A-V.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    digest = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit("none"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def page_records(pages: DataFrame, min_payload: int = MIN_PAYLOAD, date: str = EPOCH) -> DataFrame:
    """One WARC record per page: page_id, header (text up to the blank line), payload (bytes) and its address.

    Of records with equal payloads of at least ``min_payload`` bytes, the one with the
    smallest page_id is a response and the others are revisits that refer to it; smaller
    payloads are always responses. A null html is an empty payload. ``date`` is the time of
    the fetch, which pages do not carry. Pages are compared by
    the payload's SHA-256 and length, and copies collapse before the shuffle.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.encode(F.coalesce(
        F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload")).withColumn(
        "address", F.unhex(F.sha2("payload", 256))).withColumn("bytes", F.octet_length("payload")).withColumn(
        "digest", base32_sha1(F.col("payload")))
    path = fresh_work_dir(pages.sparkSession, "page-payloads")
    rows.groupBy("address").agg(F.min("page_id").alias("first_id")).write.parquet(path)
    first = pages.sparkSession.read.parquet(path)
    revisit = (F.col("bytes") >= min_payload) & (F.col("page_id") > F.col("first_id"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        line("X-Page-ID", F.col("page_id").cast("string")),
        line("X-Refers-To-Page-ID", F.when(revisit, F.col("first_id").cast("string"))),
        line("Content-Length", F.col("bytes").cast("string")))
    # A left join, so that Spark leaves it out where only payloads are read.
    return rows.join(first, "address", "left").select("page_id", header.alias("header"), "payload", "address")


def write_archive(records: DataFrame, path: str) -> None:
    """Store ``records`` (header, payload) under ``path``: headers with their payload's address, and each payload once.

    Records may bring their payload's ``address``; otherwise it is computed, and a null
    payload is empty. Copies of a payload collapse before the shuffle, so one that fills a
    third of the records leaves each task once.
    """
    addressed = records if "address" in records.columns else records.select(
        "header", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn(
        "address", F.unhex(F.sha2("payload", 256)))
    addressed.select("header", "address").write.parquet(f"{path}/headers")
    addressed.select("address", "payload").distinct().write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """address and payload of every stored payload, each checked against its address."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("address")
    return stored.withColumn("payload", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.lit("a stored payload does not match its digest")).cast("binary")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records as they stood in a WARC file: header and record (header, blank line, payload, blank line)."""
    headers = spark.read.parquet(f"{path}/headers")
    blank = F.encode(F.lit(BLANK_LINE), "UTF-8")
    return headers.join(read_payloads(spark, path), "address").select("header", F.concat(
        F.encode("header", "UTF-8"), blank, "payload", blank).alias("record"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header line, or null if the header has none."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the restored records of an archive of :func:`page_records` hold for every page."""
    header, payload = F.col("header"), F.col("payload")
    # The blank lines after the header and after the payload are not part of it.
    head = F.octet_length("header") + len(BLANK_LINE)
    records = read_archive(spark, path).withColumn("payload", F.substring(
        F.col("record"), head + 1, F.octet_length("record") - head - len(BLANK_LINE)))
    return records.select(
        header_field(header, "X-Page-ID").cast("long").alias("page_id"), F.octet_length(payload).cast("long").alias(
            "payload_bytes"), base32_sha1(payload).alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "X-Refers-To-Page-ID").cast("long").alias("refers_to"))


def run_page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record and list what the archive holds."""
    path = fresh_work_dir(spark, "page-archive")
    write_archive(page_records(spark.read.parquet(table_path(root, "pages"))), path)
    return archived_pages(spark, path)
