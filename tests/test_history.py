"""Change histories against DuckDB."""

import os

import duckdb
import pytest

from shoplake.operators import history
from shoplake.plans import analytics

from .compare import assert_same_rows, plain_rows, spark_rows

JOBS = [(analytics.run_order_status_transitions, "order_versions", history.ORDER_STATUS_TRANSITIONS_SQL),
        (analytics.run_stock_history_by_product, "stock_readings", history.STOCK_HISTORY_SQL)]


@pytest.mark.parametrize("job, table, sql", JOBS, ids=["transitions", "stock"])
def test_history_equals_sql(spark, data_root, job, table, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(data_root, table)}.parquet'")
    assert_same_rows(spark_rows(job(spark, data_root)), plain_rows(con.execute(sql).fetchall()))
