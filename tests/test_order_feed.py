"""Change feeds, stock checks, the sales cube and stock times, on the tables and on odd rows."""

import os

import pytest

from shoplake.operators import order_feed, sales_fact, stock
from shoplake.plans import analytics

from .compare import assert_same_rows, plain_rows, spark_rows
from .conftest import duckdb_over

TABLES = ["shop_orders", "products", "order_versions", "stock_readings"]
CASES = [(analytics.run_order_changes_by_run, order_feed.ORDER_CHANGES_SQL),
         (analytics.run_unexplained_stock_changes, order_feed.UNEXPLAINED_STOCK_SQL),
         (analytics.run_sales_cube, sales_fact.SALES_CUBE_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = plain_rows(duckdb_over(root, TABLES).execute(sql).fetchall())
    assert expected
    assert_same_rows(spark_rows(job(spark, root)), expected, job.__name__)


def test_feed_applied_by_run_gives_the_latest_state(spark, data_root):
    latest = {}
    for r in sorted(analytics.run_order_changes_by_run(spark, data_root).collect(), key=lambda r: r.run_no):
        key = r.tenant_id, r.order_id
        assert (r.change == "insert") == (key not in latest)
        assert r.old_status == latest.get(key, (None,))[0]
        latest[key] = r.status, r.created_at
    states = {}
    for r in spark.read.parquet(f"{data_root}/order_versions.parquet").collect():
        age = r.created_at is not None, r.created_at or 0, r.version_no
        if age > states.get((r.tenant_id, r.order_id), ((),))[0]:
            states[r.tenant_id, r.order_id] = age, (r.status, r.created_at)
    assert latest == {k: v for k, (_, v) in states.items()}


def test_update_times(spark):
    # Made-up stock times, one per way of writing them, and texts that none reads.
    times = {"2024-01-05": (1704412800000, "iso"), "2024-01-05 00:00:01.9876Z": (1704412801987, "iso"),
             "05/01/2024": (1704412800000, "day_first"), "1704412800000": (1704412800000, "epoch_ms"),
             "31/02/2024": (None, None), " 05/01/2024": (None, None), "170441280000": (None, None), "": (None, None),
             None: (None, None), "2024-01-05Z": (None, None)}
    rows = spark.createDataFrame([("p", "t", text) for text in times], "product_id string, tenant_id string, last_update string")
    read = stock.update_times(rows)
    assert {r.last_update: (r.updated_at, r.format) for r in read.collect()} == times
    assert {tuple(r) for r in stock.format_counts(read).collect()} == {("iso", 2), ("day_first", 1), ("epoch_ms", 1), (None, 6)}
    only = stock.update_times(rows, {"day": stock.UPDATE_FORMATS["day_first"]})
    assert [r.last_update for r in only.where("format = 'day'").collect()] == ["05/01/2024"]


def test_refresh_twice_changes_nothing(spark, small_root):
    from shoplake.plans import refresh
    rows = refresh.run_repeatable_refresh(spark, small_root).collect()
    assert [sum(r.stage == s for r in rows) for s in ("land", "warehouse", "catalog")] == [5, 6, 10]
    assert all(r.status == "ok" and r.rows == r.rows_first > 0 for r in rows), rows


def test_refresh_isolates_a_failed_table(spark, small_root, monkeypatch):
    from shoplake.plans import landing, refresh
    from shoplake.session import fresh_work_dir
    from shoplake.sources.warehouse import WarehouseTarget
    land = landing.land_table

    def fail_for_orders(exports, table, lake):
        if table == "orders":
            raise OSError("made up")
        return land(exports, table, lake)

    monkeypatch.setattr(landing, "land_table", fail_for_orders)
    work = fresh_work_dir(spark, "refresh-test")
    exports = landing._exports(spark, small_root).where("source_table <> 'billing'")
    rows = refresh.repeatable_refresh(spark, exports, f"{work}/lake", WarehouseTarget(root=f"{work}/wh"), "refresh_test")
    status = {(stage, name): s for stage, name, s, _ in rows}
    failed = {name for (_, name), s in status.items() if s == "failed"}
    assert failed - {"Rejects"} == {"orders", "shop_orders", "Orders", "OrderProductos", "top_selling_products"}
    assert {name for (_, name), s in status.items() if s == "empty"} == {"billing", "Billing", "billing_status_summary"}
