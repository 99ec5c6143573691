"""Physical-plan properties: no Python evaluation in the relational jobs, pushed-down
filters, pruned scans, and no shuffle in landing."""

import pytest

from shoplake import schemas
from shoplake.plans import reporting
from shoplake.plans.landing import decode_table, export_lines
from shoplake.sources.tables import read_table


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_low_inventory_filter_reaches_the_scan(spark, small_root):
    plan = executed_plan(reporting.run_low_inventory(spark, small_root))
    assert "PushedFilters: [IsNotNull(stock_available), LessThan(stock_available,50.0)]" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = executed_plan(reporting.run_sales_by_tenant(spark, small_root))
    assert "ReadSchema: struct<tenant_id:string,data:struct<total_sales:decimal(18,2),total_items:bigint>>" in plan


def test_landing_decode_has_no_shuffle(spark, small_root):
    exports = read_table(spark, small_root, "kv_exports")
    for table in schemas.LANDED_TABLES:
        for frame in decode_table(export_lines(exports, table), table).values():
            assert "Exchange" not in executed_plan(frame)
