"""Warehouse builds, keyed and plain appends, upserts, view publishing and compaction."""

import os
from collections import Counter

from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.plans import warehouse
from shoplake.session import fresh_work_dir
from shoplake.sources.tables import read_lake, read_table
from shoplake.sources.warehouse import WarehouseTarget, append, keyed_append

from .compare import assert_same_rows, spark_rows


def test_build_warehouse_isolates_empty_and_failing_inputs(spark, small_root):
    dumps = read_table(spark, small_root, "result_dumps").where(F.col("source_table") != "reports")
    target = WarehouseTarget(root=fresh_work_dir(spark, "wh-test"))
    # A plain file where the Billing table folder should be makes that one load fail.
    root = target.root.replace("file:", "")
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, "Billing"), "w") as fh:
        fh.write("not a table")
    statuses = {s.table_name: s for s in warehouse.build_warehouse(spark, dumps, target)}
    assert statuses["Reports"].status == "empty" and statuses["Reports"].rows_written == 0
    assert target.read(spark, "Reports") is None
    assert statuses["Billing"].status == "failed"
    assert all(statuses[t].status == "ok" for t in ["Inventory", "Orders", "OrderProductos", "Productos"])


def test_keyed_append_refuses_rows_individually(spark):
    rows = [("o1", "t1", "u1", "PAID"), ("o1", "t1", "u2", "PAID"), ("o1", "t1", "u2", "PAID"),
            ("o2", None, "u3", "PAID"), ("o3", "t1", None, None), ("o1", "t2", "u4", "NEW")]
    df = spark.createDataFrame(rows, schemas.WH_ORDERS)
    target = WarehouseTarget(root=fresh_work_dir(spark, "keyed-test"))
    cols = schemas.WH_ORDERS.fieldNames()
    written, refused = keyed_append(spark, target, df, "Orders", cols, ["tenant_id", "order_id"])
    assert (written, refused) == (3, 3)
    stored = {(r.tenant_id, r.order_id) for r in target.read(spark, "Orders").collect()}
    assert stored == {("t1", "o1"), ("t1", "o3"), ("t2", "o1")}
    again = keyed_append(spark, target, df, "Orders", cols, ["tenant_id", "order_id"])
    assert again == (0, 6)
    reasons = {r.reason for r in target.read(spark, "Rejects").collect()}
    assert reasons == {"constraint"}


def test_plain_append_doubles_and_skips_empty(spark):
    df = spark.createDataFrame([("o1", "t", "u", "s"), ("o1", "t", "u", "s")], schemas.WH_ORDERS)
    target = WarehouseTarget(root=fresh_work_dir(spark, "append-test"))
    cols = schemas.WH_ORDERS.fieldNames()
    # Columns are matched by name, whatever their order in the batch.
    assert append(target, df.select("status", "user_id", "tenant_id", "order_id"), "Orders", cols) == 2
    assert append(target, df, "Orders", cols) == 2
    assert append(target, df.limit(0), "Empty", cols) == 0
    assert target.read(spark, "Empty") is None
    assert target.read(spark, "Orders").count() == 4


def test_publish_report_views(spark, data_root):
    tables = {n: read_lake(spark, data_root, n) for n in schemas.LAKE_TABLES}
    first = dict(warehouse.publish_report_views(spark, tables))
    assert set(first) == set(warehouse.VIEWS)
    assert first["top_selling_products"] == spark.sql("SELECT * FROM top_selling_products").count()
    again = dict(warehouse.publish_report_views(spark, tables))
    assert again == first


def test_build_warehouse_partition_first_matches(spark, small_root):
    dumps = read_table(spark, small_root, "result_dumps")
    t1 = WarehouseTarget(root=fresh_work_dir(spark, "wh-test"))
    t2 = WarehouseTarget(root=fresh_work_dir(spark, "wh-test"))
    direct = warehouse.build_warehouse(spark, dumps, t1)
    staged = warehouse.build_warehouse(spark, dumps, t2, partition_first=True)
    assert [(s.table_name, s.status, s.rows_written, s.rows_rejected) for s in direct] == \
        [(s.table_name, s.status, s.rows_written, s.rows_rejected) for s in staged]
    for name in [*schemas.WAREHOUSE_ORDER, "Rejects"]:
        assert_same_rows(spark_rows(t2.read(spark, name)), spark_rows(t1.read(spark, name)), name)


def test_running_a_keyed_load_again_changes_nothing(spark, tmp_path):
    from shoplake.sources.warehouse import WarehouseTarget, keyed_append
    target = WarehouseTarget(root=str(tmp_path))
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 5), (None, 7)], "k string, v int")
    results, rejects = [], []
    for _ in range(3):
        results.append(keyed_append(spark, target, rows, "T", ["k", "v"], ["k"]))
        rejects.append(target.read(spark, "Rejects").count())
    assert results == [(2, 3), (0, 5), (0, 5)]
    assert rejects == [3, 5, 5]
    assert {tuple(r) for r in target.read(spark, "T").collect()} == {("a", 1), ("b", 5)}


def test_repair_adds_missing_and_removes_surplus_rows(spark):
    from shoplake.sources.repair import repair_table
    shape = "id int, name string"
    target = WarehouseTarget(root=fresh_work_dir(spark, "repair-test"))
    due = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, None)], shape)
    held = spark.createDataFrame([(1, "a"), (2, None), (2, None), (2, None), (4, "d"), (None, None)], shape)
    append(target, held, "T", ["id", "name"])
    assert repair_table(spark, target, "T", due) == (2, 3, 5)
    assert Counter(map(tuple, target.read(spark, "T").collect())) == Counter(map(tuple, due.collect()))
    files = sorted(target.read(spark, "T").inputFiles())
    assert repair_table(spark, target, "T", due) == (0, 0, 5)
    assert sorted(target.read(spark, "T").inputFiles()) == files
    append(target, due, "T", ["id", "name"])  # further batches still land beside the repaired rows
    assert target.read(spark, "T").count() == 10
    assert repair_table(spark, target, "New", due) == (5, 0, 5)
    assert repair_table(spark, target, "T", due.limit(0)) == (0, 10, 0)
    assert target.read(spark, "T", due.schema).count() == 0


def test_repair_shuffles_hashes_instead_of_whole_rows(spark):
    from shoplake.sources.repair import row_balance
    shape = "a string, b string, parts array<string>"
    due = spark.createDataFrame([("x", None, ["p", None]), ("x", None, ["p", None]), ("y", "z", None)], shape)
    held = spark.createDataFrame([(None, "x", ["p", None]), ("x", None, [None, "p"]), ("y", "z", None)], shape)
    balance = row_balance(held, due)
    assert not {"a", "b"} & set(balance.columns)
    assert sorted(r.gap for r in balance.collect()) == [-1, -1, 0, 2]


def test_failed_repair_leaves_the_table(spark, monkeypatch):
    import pytest

    from shoplake.sources import repair
    target = WarehouseTarget(root=fresh_work_dir(spark, "repair-test"))
    append(target, spark.range(3), "T", ["id"])
    publish, calls = repair.hadoop_fs.publish_folder, []

    def fail_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("no room")
        publish(*args)

    monkeypatch.setattr(repair.hadoop_fs, "publish_folder", fail_second)
    with pytest.raises(OSError):
        repair.repair_table(spark, target, "T", spark.range(5))
    assert target.read(spark, "T").count() == 3
