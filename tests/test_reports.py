"""The five reports against DuckDB running SQL that states the same results, plus edge cases and ordering."""

from decimal import Decimal

import pytest

from shoplake import schemas
from shoplake.operators import reports
from shoplake.plans import reporting

from .compare import assert_same_rows, plain_rows, spark_rows
from .conftest import duckdb_over

CASES = [
    (reporting.run_sales_by_tenant, reports.SALES_BY_TENANT_SQL),
    (reporting.run_low_inventory, reports.LOW_INVENTORY_SQL),
    (reporting.run_billing_by_status, reports.BILLING_BY_STATUS_SQL),
    (reporting.run_top_selling_products, reports.TOP_SELLING_PRODUCTS_SQL),
    (reporting.run_products_by_tenant, reports.PRODUCTS_BY_TENANT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, job, sql):
    actual = spark_rows(job(spark, data_root))
    expected = plain_rows(duckdb_over(data_root).execute(sql).fetchall())
    assert_same_rows(actual, expected, job.__name__)


def test_sales_by_tenant_order_and_nulls(spark):
    rows = [
        ("t1", "r1", (Decimal("5.00"), 1), None),
        ("t1", "r2", None, None),
        ("T1 ", "r3", (Decimal("9.00"), 2), None),
        (None, "r4", (None, None), None),
        ("t2", "r5", (Decimal("-1.00"), 3), None),
    ]
    df = spark.createDataFrame(rows, schemas.REPORTS)
    out = [tuple(r) for r in reports.sales_by_tenant(df).collect()]
    assert out == [("T1 ", Decimal("9.00"), 2), ("t1", Decimal("5.00"), 1),
                   ("t2", Decimal("-1.00"), 3), (None, None, None)]


def test_low_inventory_is_strict(spark):
    rows = [("p1", "t", "a", 49.0, "x", None), ("p2", "t", "b", 50.0, "x", None),
            ("p3", "t", "c", None, "x", None), ("p4", "t", "d", float("nan"), "x", None),
            ("p5", "t", "e", -3.5, "x", None), ("p5", "t", "e", -3.5, "x", None)]
    df = spark.createDataFrame(rows, schemas.INVENTORY)
    out = [r.stock_available for r in reports.low_inventory(df).collect()]
    assert out == [-3.5, -3.5, 49.0]


def item(product_id, price):
    return (product_id, None if price is None else Decimal(price))


def test_top_selling_counts_every_element(spark):
    rows = [
        ("o1", "t", "u", "PAID", [item("p1", "2"), item("p1", "3"), None, item(None, "4")], 1),
        ("o2", "t", "u", "PAID", [], 2),
        ("o3", "t", "u", "PAID", None, 3),
        ("o4", "t", "u", "PAID", [item("", "1"), item("p2", None)], 4),
    ]
    df = spark.createDataFrame(rows, schemas.SHOP_ORDERS)
    out = [tuple(r) for r in reports.top_selling_products(df).collect()]
    assert out == [("p1", 2, Decimal("5.00")), ("", 1, Decimal("1.00")),
                   ("p2", 1, None), (None, 0, Decimal("4.00"))]


def test_products_by_tenant_order(spark):
    rows = [("p1", None, "n", "d", 1.0, None, None), ("p2", "a", "n", "d", None, None, None),
            ("p3", "a", "n", "d", 5.0, None, None), ("p4", "b", "n", "d", 2.0, None, None)]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    out = [r.product_id for r in reports.products_by_tenant(df).collect()]
    assert out == ["p3", "p2", "p4", "p1"]


def test_report_plan_has_no_python_and_prunes(spark, data_root):
    df = reporting.run_top_selling_products(spark, data_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "ReadSchema: struct<items:array<struct<product_id:string,price:decimal(18,2)>>>" in plan
