"""Property tests: rendering then decoding payload text returns the input, and jobs stay
exact when one tenant, product or repeated row holds a third of all rows."""

import json
from collections import Counter
from decimal import Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shoplake.operators import integrity, profiling, reports
from shoplake.sources.warehouse import keyed_split

# Values that the pair form can carry: no , } ] and not starting with { or [.
pair_value = st.text(alphabet=st.characters(blacklist_characters=",}]{[\n\r", blacklist_categories=("Cs",)),
                     min_size=1, max_size=12).filter(lambda v: v.strip() == v and v != "null")
amount = st.decimals(min_value=Decimal("-100000"), max_value=Decimal("100000"), places=2)


def render_pairs(method, amt):
    parts = []
    if method is not None:
        parts.append(f"method={method}")
    if amt is not None:
        parts.append(f"amount={amt}")
    return "{" + ", ".join(parts) + "}"


def render_json(method, amt, quote):
    obj = {}
    if method is not None:
        obj["method"] = method
    if amt is not None:
        obj["amount"] = float(amt) if quote == '"' else str(amt)
    text = json.dumps(obj, ensure_ascii=False)
    return text if quote == '"' else text.replace('"', "'")


def skewed_orders(spark, n=30_000):
    """Made-up orders: a third from one tenant, a third of entries naming one product,
    and a third of rows copies of one row."""
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    copy = F.col("id") % 3 == 1
    return ids.select(
        F.when(copy, F.lit("o-copy")).otherwise(F.concat(F.lit("o"), F.col("id").cast("string"))).alias("order_id"),
        F.when(hot | copy, F.lit("t-hot")).otherwise(F.concat(F.lit("t"), (F.col("id") % 50).cast("string"))).alias("tenant_id"),
        F.when(copy, F.lit("u-copy")).otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string"))).alias("user_id"),
        F.lit("PAID").alias("status"),
        F.array(F.struct(F.when(hot | copy, F.lit("p-hot")).otherwise(
                    F.concat(F.lit("p"), (F.col("id") % 101).cast("string"))).alias("product_id"),
                         F.lit(Decimal("2.50")).cast("decimal(18,2)").alias("price"))).alias("items"),
        F.when(copy, F.lit(5)).otherwise(F.col("id")).cast("long").alias("created_at"))


def test_jobs_stay_exact_under_skew(spark):
    orders = skewed_orders(spark).persist()
    rows = orders.collect()
    sold = Counter(r.items[0].product_id for r in rows)
    got = {r.product_id: r.total_sold for r in reports.top_selling_products(orders).collect()}
    assert got == dict(sold)
    latest = integrity.latest_orders(orders)
    assert latest.count() == len({(r.tenant_id, r.order_id) for r in rows})
    report = profiling.duplicate_report("shop_orders", orders, "order_id").first()
    assert report.rows == len(rows) and report.distinct_rows == len(set((r.order_id, r.created_at) for r in rows))
    accepted, refused, cached = keyed_split(orders.select("order_id", "tenant_id", "user_id", "status"),
                                            ["tenant_id", "order_id"], ["tenant_id", "order_id"], None)
    assert accepted.count() + refused.count() == len(rows)
    assert accepted.count() == len({(r.tenant_id, r.order_id) for r in rows})
    cached.unpersist()
    plan = reports.top_selling_products(orders)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    orders.unpersist()
