"""Stock, tenant, buyer and catalog jobs: against DuckDB, or on small rows made up for the test."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import buyers, sales_fact, stock, tenants
from shoplake.plans import analytics
from shoplake.sources.catalog import publish_catalog
from shoplake.sources.export_values import tagged_values
from shoplake.sources.extracts import extract_counts, write_tenant_extracts
from shoplake.streaming import jobs, runner

from .compare import assert_same_rows, plain_rows, spark_rows

JOBS = {
    "low_stock": (analytics.run_low_stock_periods, stock.LOW_STOCK_PERIODS_SQL),
    "oversold": (analytics.run_oversold_orders, stock.OVERSOLD_ORDERS_SQL),
    "rollup": (analytics.run_tenant_rollup, tenants.TENANT_ROLLUP_SQL),
    "reported": (analytics.run_reported_vs_ordered_sales, tenants.REPORTED_VS_ORDERED_SQL),
    "cohorts": (analytics.run_cohort_retention, buyers.COHORT_RETENTION_SQL),
    "sales_fact": (analytics.run_build_sales_fact, sales_fact.SALES_FACT_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_equals_sql(spark, data_root, name):
    job, sql = JOBS[name]
    con = duckdb.connect()
    for table in [*schemas.LAKE_TABLES, "stock_readings"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(data_root, table)}.parquet'")
    expected = plain_rows(con.execute(sql).fetchall())
    assert expected
    assert_same_rows(spark_rows(job(spark, data_root)), expected)


def shuffled_rows(plan):
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_order_rows_are_dealt_into_small_partitions(spark, small_root):
    """Steps that sort and group order rows several times get partitions that Spark does not merge again."""
    tables = analytics.lake_tables(spark, small_root)
    readings = spark.read.parquet(os.path.join(small_root, "stock_readings.parquet"))
    for frame in (sales_fact.sales_fact(tables["shop_orders"], tables["products"]),
                  stock.oversold_orders(tables["shop_orders"], readings)):
        shuffles = shuffled_rows(frame._jdf.queryExecution().executedPlan().toString())
        assert any("(tenant_id" in line and ", 32), REPARTITION_BY_NUM" in line for line in shuffles)


def test_cube_shuffles_rows_once(spark):
    # Made-up sales: an order of two brands, one buyer in two tenants, an order without a buyer.
    fact = spark.createDataFrame(
        [(" T ", "o1", "u", "x", 1, 2), (" T ", "o1", "u", "y", 1, 3), ("s", "o1", "u", "x", 1, 5), ("t", "u", None, None, 1, 7)],
        "tenant_id string, order_id string, user_id string, brand string, units long, revenue int").selectExpr(
        "*", "DATE'2024-05-06' AS day").withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))
    cube = sales_fact.sales_cube(fact)
    rows = {tuple(r)[:3]: tuple(r)[4:] for r in cube.collect()}
    assert rows["all", None, None] == (3, 1, 4, 17)
    assert rows["tenant", "t", None] == (2, 1, 3, 12) and rows["brand", None, "x"] == (2, 1, 2, 7)
    assert rows["brand", None, None] == (1, 0, 1, 7) and rows["tenant+brand", "t", "y"] == (1, 1, 1, 3)
    assert len(shuffled_rows(cube._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1])) == 2
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()


def test_oversold_reads_across_days_and_ties(spark):
    day = 86_400_000
    item = ("p", 1)
    orders = spark.createDataFrame(
        [("o1", "t", None, None, [item] * 3, 5 * day), ("o1", "t", None, None, [item] * 3, 6 * day),
         ("o2", None, None, None, [item] * 3, 2 * day), ("o3", "t", None, None, [item], day - 1)],
        "order_id string, tenant_id string, user_id string, status string, "
        "items array<struct<product_id string, price int>>, created_at long")
    readings = spark.createDataFrame([(1, "p", 9.0, day), (2, "p", 2.0, 2 * day), (3, "p", 1.0, 2 * day),
                                      (4, "p", 0.0, 5 * day + 1)],
                                     "reading_no long, product_id string, stock_available double, created_at long")
    rows = {tuple(r) for r in stock.oversold_orders(orders, readings).collect()}
    assert rows == {("t", "o1", "p", 5 * day, 3, 1.0, 2 * day), (None, "o2", "p", 2 * day, 3, 1.0, 2 * day)}


def test_return_model_ranks_no_worse_than_order_counts(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "shop_orders.parquet"))
    scores = {r.user_id: r.p_return for r in analytics.run_buyer_return_model(spark, data_root).collect()}
    placed = buyers.buyer_orders(orders)
    counts = {r[0]: r[1] for r in placed.where(F.col("placed_at") < buyers.NOVEMBER_2024_MS).groupBy("user_id").count().collect()}
    later = {r[0] for r in placed.where(F.col("placed_at").between(buyers.NOVEMBER_2024_MS, 1735689599999)).select(
        "user_id").distinct().collect()}
    assert scores.keys() == counts.keys() and all(0 <= p <= 1 for p in scores.values())

    def area(value):
        yes, no = [value[u] for u in value if u in later], [value[u] for u in value if u not in later]
        con = duckdb.connect()
        con.execute("CREATE TABLE v AS SELECT unnest(?::DOUBLE[]) AS x, true AS y UNION ALL SELECT unnest(?::DOUBLE[]), false",
                    [yes, no])
        ranks = con.execute("SELECT sum(r) FROM (SELECT y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1)"
                            " / 2.0 AS r FROM v) WHERE y").fetchone()[0]
        return (ranks - len(yes) * (len(yes) + 1) / 2) / (len(yes) * len(no))

    assert area(scores) >= area(counts) - 0.02


def test_return_model_without_history_gives_one_half(spark):
    orders = spark.createDataFrame([("o", "t", "u", buyers.SEPTEMBER_2024_MS)],
                                   "order_id string, tenant_id string, user_id string, created_at long")
    assert buyers.train_return_model(orders) is None
    assert [tuple(r) for r in buyers.score_returns(None, orders).collect()] == [("u", 0.5)]


def test_every_tagged_value_is_listed():
    item = ('{"Item": {"a": {"M": {"b": {"L": [{"N": "1.50"}, {"NULL": true}, {"M": {}}]}}}, "s": {"SS": ["x", "\\u00e9"]},'
            ' "f": {"BOOL": false}, "e": {"L": []}, "m": {"S": "1", "N": "1e400"}}}')
    assert list(tagged_values(item)) == [
        ("a.b[0]", "N", "1.50"), ("a.b[1]", "NULL", None), ("a.b[2]", "M", None), ("s[0]", "SS", "x"), ("s[1]", "SS", "é"),
        ("f", "BOOL", "false"), ("e", "L", None), ("m", "S", "1"), ("m", "N", "1e400")]


def test_export_values_cover_every_attribute(spark, small_root):
    values = analytics.run_export_item_values(spark, small_root)
    top = values.select("source_table", F.regexp_extract("path", r"^[^.\[]+", 0).alias("attribute")).distinct()
    profile = analytics.read_table(spark, small_root, "kv_exports")
    from shoplake.plans.landing import export_attribute_profile
    expected = {(r.source_table, r.attribute) for r in export_attribute_profile(profile).collect()}
    assert {tuple(r) for r in top.collect()} == expected


def test_extracts_hold_every_row_once_and_are_replaced(spark, tmp_path):
    rows = spark.createDataFrame([(" T1", "a"), ("t1", "a"), ("007", "b"), ("  ", "c"), (None, "d")],
                                 "tenant_id string, report_id string")
    for _ in range(2):
        write_tenant_extracts({"reports": rows}, str(tmp_path))
        counts = extract_counts(spark, str(tmp_path), {"reports": rows.schema})
        assert {tuple(r) for r in counts.collect()} == {("t1", "reports", 2), ("007", "reports", 1), (None, "reports", 2)}


def test_catalog_outlasts_the_session_and_follows_the_lake(spark, small_root, tmp_path):
    folders = {}
    for name in schemas.LAKE_TABLES:
        folders[name] = str(tmp_path / name)
        analytics.read_lake(spark, small_root, name).write.parquet(folders[name])
    for _ in range(2):
        objects = publish_catalog(spark, folders, "published_lake")
    assert len(objects) == 10
    other = spark.newSession()
    for view, (table, report) in analytics_views().items():
        assert_same_rows(spark_rows(other.table(f"published_lake.{view}")),
                         spark_rows(report(analytics.read_lake(spark, small_root, table))))
    before = other.table("published_lake.products_by_tenant").count()
    analytics.read_lake(spark, small_root, "products").limit(3).write.mode("append").parquet(folders["products"])
    other.catalog.refreshTable("published_lake.products")
    assert other.table("published_lake.products_by_tenant").count() == before + 3


def analytics_views():
    from shoplake.plans.warehouse import VIEWS
    return VIEWS


def test_status_board_counts_orders_once_across_restarts(spark, small_root, tmp_path):
    versions = spark.read.parquet(os.path.join(small_root, "order_versions.parquet"))
    source, target, checkpoint = (str(tmp_path / n) for n in ("order_versions", "target", "checkpoint"))
    for part in range(3):
        versions.where(F.col("version_no") % 3 == part).coalesce(1).write.mode("append").parquet(source)
        stream = runner.table_stream(spark, str(tmp_path), "order_versions", versions.schema, 1)
        jobs.order_status_upserts(spark, stream, target, checkpoint)
    con = duckdb.connect()
    expected = con.execute(f"""
        SELECT tenant_id, upper(trim(status)), count(*) FROM (
          SELECT *, row_number() OVER (PARTITION BY tenant_id, order_id
                 ORDER BY created_at DESC NULLS LAST, version_no DESC) AS n
          FROM '{os.path.join(small_root, "order_versions.parquet")}') WHERE n = 1 GROUP BY ALL""").fetchall()
    assert_same_rows(spark_rows(jobs.order_status_board(spark, target)), plain_rows(expected))
