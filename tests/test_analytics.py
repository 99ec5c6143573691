"""Lake analytics against DuckDB running SQL that states the same results at two scales and on odd rows."""

import os

import pytest
from shoplake.plans import analytics

from .compare import assert_same_rows, plain_rows, spark_rows
from .conftest import duckdb_over


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
def test_latest_orders_keys_and_times(spark, root):
    df = analytics.run_latest_orders(spark, root).select("tenant_id", "order_id", "created_at")
    sql = ("SELECT tenant_id, order_id, MAX(created_at) FROM shop_orders GROUP BY 1, 2")
    assert_same_rows(spark_rows(df), plain_rows(duckdb_over(root).execute(sql).fetchall()))


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
def test_lake_rejects_reasons(spark, root):
    df = analytics.run_lake_rejects(spark, root).select("source", "record_key", "reason")
    sql = """
    SELECT 'reports', report_id, 'unparseable_payload' FROM reports WHERE data IS NULL
    UNION ALL SELECT 'billing', invoice_id, 'unparseable_payload' FROM billing WHERE payment_details IS NULL
    UNION ALL SELECT 'inventory', product_id, 'bad_number' FROM inventory WHERE stock_available IS NULL
    UNION ALL SELECT 'products', product_id, 'bad_number' FROM products WHERE price IS NULL
    UNION ALL SELECT 'shop_orders', order_id, 'items_not_array' FROM shop_orders WHERE items IS NULL
    UNION ALL SELECT 'shop_orders', o.order_id, 'invalid_item' FROM shop_orders o, UNNEST(o.items) AS u(x)
      WHERE NOT (u.x IS NOT NULL AND u.x.product_id IS NOT NULL AND u.x.product_id <> ''
                 AND u.x.price IS NOT NULL)
    """
    assert_same_rows(spark_rows(df), plain_rows(duckdb_over(root).execute(sql).fetchall()))


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
def test_invoice_latency_by_tenant(spark, root):
    import numpy as np
    sql = """
    WITH l AS (
      SELECT tenant_id, order_id, created_at FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, order_id ORDER BY created_at DESC NULLS LAST) rn
        FROM shop_orders) WHERE rn = 1 AND order_id IS NOT NULL AND created_at IS NOT NULL),
    p AS (SELECT order_id, MIN(created_at) AS paid_at FROM billing
          WHERE order_id IS NOT NULL AND upper(trim(status)) = 'PAID' AND created_at IS NOT NULL GROUP BY 1)
    SELECT l.tenant_id, CAST(date_trunc('week', epoch_ms(l.created_at)) AS DATE) AS week,
           CASE WHEN p.paid_at >= l.created_at THEN (p.paid_at - l.created_at) / 3600000.0 END AS hours
    FROM l LEFT JOIN p ON l.order_id = p.order_id
    """
    groups = {}
    for t, w, h in duckdb_over(root).execute(sql).fetchall():
        groups.setdefault((t, w), []).append(h)
    got = analytics.run_invoice_latency_by_tenant(spark, root).collect()
    assert {(r.tenant_id, r.week) for r in got} == set(groups)
    for r in got:
        hs = groups[(r.tenant_id, r.week)]
        vals = np.array([h for h in hs if h is not None], dtype=float)
        assert r.orders == len(hs) and r.paid_orders == len(vals)
        for q, v in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            if len(vals) == 0:
                assert v is None
                continue
            n = len(vals)
            assert (vals <= v + 1e-9).sum() >= q * n - 0.001 * n - 1e-9
            assert (vals < v - 1e-9).sum() <= q * n + 0.001 * n + 1e-9
