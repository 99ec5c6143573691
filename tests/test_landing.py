"""Landing of key-value exports, checked against a plain-Python decoder over whole tables."""

import base64
import json
import os
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from shoplake.plans import landing
from shoplake.session import fresh_work_dir

from .compare import assert_same_rows, plain_rows, spark_rows

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?")
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_millis(text):
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, off = m.groups()
    tz = timezone.utc
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 18 or om > 59:
            return None
        tz = timezone(sign * timedelta(hours=oh, minutes=om))
    try:
        dt = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                      int((frac or "")[:3].ljust(3, "0")) * 1000, tzinfo=tz)
    except ValueError:
        return None
    return int(dt.timestamp() * 1000) if dt.microsecond == 0 else (
        int((dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(milliseconds=1)))


def number_text(v):
    if v is None:
        return None
    t = v.get("N", v.get("S"))
    return t if t is not None and NUM.fullmatch(t.strip()) else None


def text(v):
    if v is None:
        return None
    return v.get("S", v.get("N"))


def money(v):
    t = number_text(v)
    return None if t is None else Decimal(t.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def dbl(v):
    t = number_text(v)
    return None if t is None else float(t.strip())


def whole(v):
    t = number_text(v)
    if t is None:
        return None
    d = Decimal(t.strip())
    return int(d) if d == d.to_integral_value() else None


def created(item):
    v = item.get("created_at")
    return py_millis(v.get("S")) if v else None


def expected(root, table):
    rows = pq.read_table(os.path.join(root, "kv_exports.parquet")).to_pylist()
    out, side = [], []
    for r in rows:
        if r["source_table"] != table:
            continue
        i = json.loads(r["item"])["Item"]
        if table == "orders":
            items = i.get("items")
            lst = None
            if items and "L" in items:
                lst = [None if "M" not in e else {"product_id": text(e["M"].get("product_id")),
                                                  "price": money(e["M"].get("price"))}
                       for e in items["L"]]
            gift = i.get("is_gift")
            out.append((text(i.get("order_id")), text(i.get("tenant_id")), text(i.get("user_id")),
                        text(i.get("status")), lst, gift.get("BOOL") if gift else None, created(i)))
        elif table == "billing":
            pd_ = i.get("payment_details")
            pay = None
            if pd_ and "M" in pd_:
                pay = {"method": text(pd_["M"].get("method")), "amount": money(pd_["M"].get("amount"))}
            out.append((text(i.get("invoice_id")), text(i.get("tenant_id")), text(i.get("order_id")),
                        text(i.get("status")), pay, created(i)))
        elif table == "products":
            al = i.get("aliases")
            th = i.get("thumb")
            out.append((text(i.get("product_id")), text(i.get("tenant_id")), text(i.get("name")),
                        text(i.get("description")), dbl(i.get("price")),
                        sorted(al["SS"]) if al and "SS" in al else None,
                        base64.b64decode(th["B"]) if th and "B" in th else None, created(i)))
            data = i.get("data")
            if data and "M" in data:
                m = data["M"]
                spec = m.get("spec", {}).get("M") if m.get("spec") else None
                tags = m.get("tags")
                side.append((text(i.get("product_id")), text(m.get("brand")),
                             text(spec.get("color")) if spec else None,
                             text(spec.get("size")) if spec else None,
                             [text(t) for t in tags["L"]] if tags and "L" in tags else None))
        elif table == "inventory":
            out.append((text(i.get("product_id")), text(i.get("tenant_id")), text(i.get("product_name")),
                        dbl(i.get("stock_available")), text(i.get("last_update")), created(i)))
        elif table == "reports":
            d = i.get("data")
            data = None
            if d and "M" in d:
                data = {"total_sales": money(d["M"].get("total_sales")),
                        "total_items": whole(d["M"].get("total_items"))}
            out.append((text(i.get("tenant_id")), text(i.get("report_id")), data, created(i)))
    return out, side


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


JOBS = {
    "orders": landing.run_land_orders_export,
    "billing": landing.run_land_billing_export,
    "products": landing.run_land_products_export,
    "inventory": landing.run_land_inventory_export,
    "reports": landing.run_land_reports_export,
}


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(JOBS))
def test_land_table_matches_python_decoder(spark, root, table):
    rows, _ = expected(root, table)
    actual = spark_rows(JOBS[table](spark, root))
    assert_same_rows(actual, plain_rows(rows), table)


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
def test_flatten_product_data(spark, root):
    _, side = expected(root, "products")
    assert_same_rows(spark_rows(landing.run_flatten_product_data(spark, root)), plain_rows(side))


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
def test_coerce_created_at(spark, root):
    rows = pq.read_table(os.path.join(root, "kv_exports.parquet")).to_pylist()
    exp = [(r["line_no"], created(json.loads(r["item"])["Item"])) for r in rows]
    assert_same_rows(spark_rows(landing.run_coerce_created_at(spark, root)), plain_rows(exp))


CREATED_CASES = {
    "2024-11-20T10:15:30Z": 1732097730000, "2024-11-20 10:15:30": 1732097730000,
    "2024-11-20T05:15:30-05:00": 1732097730000, "bad": None, "": None, "2024-02-30": None,
    "2024-11-20": 1732060800000, " 2024-11-20": None, "2024-11-20T10:15:30.98765Z": 1732097730987,
}


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
def test_export_attribute_profile(spark, root):
    rows = pq.read_table(os.path.join(root, "kv_exports.parquet")).to_pylist()
    lines, has, tags = Counter(), Counter(), {}
    for r in rows:
        lines[r["source_table"]] += 1
        for a, v in json.loads(r["item"])["Item"].items():
            has[(r["source_table"], a)] += 1
            tags.setdefault((r["source_table"], a), set()).update(v.keys())
    exp = [(s, a, n, lines[s] - n, sorted(tags[(s, a)])) for (s, a), n in has.items()]
    assert_same_rows(spark_rows(landing.run_export_attribute_profile(spark, root)), plain_rows(exp))


def test_land_all_tables_statuses(spark, small_root):
    out = {r.source_table: (r.status, r.rows_written)
           for r in landing.run_land_all_tables(spark, small_root).collect()}
    counts = Counter(r["source_table"] for r in
                     pq.read_table(os.path.join(small_root, "kv_exports.parquet")).to_pylist())
    assert out == {t: ("ok", counts[t]) for t in landing.SOURCE_TABLES}


def test_land_all_tables_empty_and_failed(spark, small_root):
    from pyspark.sql import functions as F

    from shoplake.sources.tables import read_table
    exports = read_table(spark, small_root, "kv_exports").where(F.col("source_table") != "reports")
    lake = fresh_work_dir(spark, "lake-test")
    statuses = {s.source_table: s.status for s in landing.land_all_tables(exports, lake)}
    assert statuses["reports"] == "empty"
    assert not os.path.exists(os.path.join(lake.replace("file:", ""), "reports"))
    # A lake root under an existing file cannot be written: every table fails, in isolation.
    blocker = os.path.join(lake.replace("file:", ""), "orders", "_SUCCESS")
    failed = landing.land_all_tables(exports, "file:" + blocker)
    assert {s.status for s in failed if s.source_table != "reports"} == {"failed"}


def test_incremental_land_survives_stops(spark, data_root):
    from shoplake.sources.tables import read_table
    exports = read_table(spark, data_root, "kv_exports")
    work = fresh_work_dir(spark, "incremental-test")
    lake, state = f"{work}/lake", f"{work}/state"

    class Stop(Exception):
        pass

    def stop_after_first(batch):
        raise Stop()

    with pytest.raises(Stop):
        landing.incremental_land(spark, exports, lake, state, pages_per_batch=1,
                                 after_batch=stop_after_first)
    landing.incremental_land(spark, exports, lake, state, pages_per_batch=1)
    landing.incremental_land(spark, exports, lake, state, pages_per_batch=1)
    got = {r.source_table: r.rows for r in
           landing.lake_row_counts(spark, lake, landing.SOURCE_TABLES).collect()}
    counts = Counter(r["source_table"] for r in
                     pq.read_table(os.path.join(data_root, "kv_exports.parquet")).to_pylist())
    assert got == dict(counts)


def test_batches_grow_with_the_export(spark):
    from pyspark.sql import functions as F

    # Made-up export lines, one per page.
    exports = spark.range(60).select(F.col("id").alias("page_no"), F.lit("orders").alias("source_table"), F.format_string(
        '{"Item": {"order_id": {"S": "o%d"}}}', "id").alias("item"), F.col("id").alias("line_no"))
    work = fresh_work_dir(spark, "incremental-test")
    batches = []
    landing.incremental_land(spark, exports, f"{work}/lake", f"{work}/state", pages_per_batch=4, after_batch=batches.append)
    assert batches == [(0, 3), (4, 11), (12, 27), (28, 59)]
    landed = landing.read_landed(spark, f"{work}/lake", "orders")
    assert sorted(r.order_id for r in landed.collect()) == sorted(f"o{i}" for i in range(60))


def test_partly_written_batch_is_replaced_by_a_smaller_one(spark, data_root, monkeypatch):
    from shoplake.sources.tables import read_table
    exports = read_table(spark, data_root, "kv_exports")
    work = fresh_work_dir(spark, "incremental-test")
    lake, state = f"{work}/lake", f"{work}/state"

    def stop(*_):
        raise OSError("stopped before the batch was recorded")

    with monkeypatch.context() as patch:
        patch.setattr(landing, "record_progress", stop)
        with pytest.raises(OSError):
            landing.incremental_land(spark, exports, lake, state)
    landing.incremental_land(spark, exports, lake, state, pages_per_batch=5)
    got = {r.source_table: r.rows for r in landing.lake_row_counts(spark, lake, landing.SOURCE_TABLES).collect()}
    assert got == {r.source_table: r["count"] for r in exports.groupBy("source_table").count().collect()}


def test_lake_roundtrip_is_lossless(spark, data_root):
    from .conftest import duckdb_over
    actual = spark_rows(landing.run_lake_roundtrip(spark, data_root))
    exp = plain_rows(duckdb_over(data_root).execute("SELECT * FROM shop_orders").fetchall())
    assert_same_rows(actual, exp)


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
def test_inferred_landing_equals_declared(spark, root):
    from pyspark.sql import functions as F
    inferred = landing.run_land_export_inferred(spark, root)
    assert "data" not in inferred.columns
    assert {"product_id", "name", "price", "aliases", "thumb", "created_at"} <= set(inferred.columns)
    declared = landing.run_land_products_export(spark, root)
    cols = ["product_id", "tenant_id", "name", "description", "aliases", "thumb", "created_at"]
    left = spark_rows(inferred.select(*cols, F.col("price").cast("double").alias("price")))
    right = spark_rows(declared.select(*cols, "price"))
    assert_same_rows(left, right)


def test_land_all_tables_partition_first(spark, small_root):
    exports = landing._exports(spark, small_root)
    lake = fresh_work_dir(spark, "lake-test")
    direct = {s.source_table: (s.status, s.rows_written) for s in landing.land_all_tables(exports, lake)}
    lake2 = fresh_work_dir(spark, "lake-test")
    staged = {s.source_table: (s.status, s.rows_written)
              for s in landing.land_all_tables(exports, lake2, partition_first=True)}
    assert staged == direct
    for table in landing.SOURCE_TABLES:
        assert_same_rows(spark_rows(landing.read_landed(spark, lake2, table)),
                         spark_rows(landing.read_landed(spark, lake, table)), table)
    assert not os.listdir(os.path.join(lake2.replace("file:", ""), "_staging"))


def test_inferred_landing_keeps_every_tag(spark, tmp_path):
    # Made-up items: sets of each kind, and one attribute under many tags.
    from shoplake.plans.landing import land_inferred
    tagged = ['{"S": "x"}', '{"N": "12"}', '{"BOOL": true}', '{"M": {"k": {"S": "v"}}}', '{"NULL": true}']
    items = [f'{{"Item": {{"id": {{"S": "{i}"}}, "mixed": {value}, "n": {{"NS": ["1.10", "2"]}}, "b": {{"BS": ["AQ=="]}}}}}}'
             for i, value in enumerate(tagged)]
    lines = spark.createDataFrame([(item,) for item in items], "item string")
    rows = land_inferred(lines, str(tmp_path), "things")["things"].orderBy("id").collect()
    assert [r.mixed for r in rows] == ["x", "12", "true", '{"k":{"S":"v"}}', None]
    assert {(tuple(r.n), tuple(r.b)) for r in rows} == {(("1.10", "2"), ("AQ==",))}
