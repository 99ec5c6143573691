"""The sales fact table: units and revenue per order and product, with catalog attributes."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import items as it
from .integrity import ORDER_KEY
from .profiling import canonical_tenant
from .versions import dealt_out, product_lines

#: Parts into which the lines of one product are split for the catalog lookup.
PRODUCT_PARTS = 16


def latest_versions(orders: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
    """The rows of each order with its greatest created_at (null lowest), several where rows tie, with the ``wanted`` items.

    Other items are left out before the rows are shuffled.
    """
    orders = dealt_out(orders.withColumn("items", F.filter("items", wanted)), *ORDER_KEY)
    latest = F.max("created_at").over(Window.partitionBy(*ORDER_KEY))
    return orders.withColumn("latest", latest).where(F.col("created_at").eqNullSafe(F.col("latest"))).drop("latest")


def sales_fact(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order and product with valid items in the order's latest version.

    Where differing rows tie as latest, each column takes its greatest value among them.
    ``in_catalog``, ``list_price`` (greatest) and ``brand`` (least) come from all catalog
    rows with the product's id, whatever their tenant.
    """
    order = Window.partitionBy(*ORDER_KEY)
    headed = latest_versions(orders, it.is_valid_item).withColumns(
        {"user_id": F.max("user_id").over(order), "status": F.max("status").over(order)})
    lines = product_lines(headed, F.col("items")).groupBy(*ORDER_KEY, "product_id").agg(
        *[F.max(c).alias(c) for c in ("user_id", "status", "created_at", "units", "revenue")])
    price = F.when(~F.isnan("price"), F.col("price"))
    catalog = products.groupBy("product_id").agg(
        F.max(price).alias("list_price"), F.min("data.brand").alias("brand")).withColumn("in_catalog", F.lit(True))
    parts = F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_PARTS - 1)))
    split = lines.withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(PRODUCT_PARTS)).cast("int"))
    return split.join(catalog.withColumn("part", parts), ["product_id", "part"], "left").select(
        *ORDER_KEY, "product_id", "user_id", "status", it.utc_day("created_at").alias("day"), "units",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "list_price", "brand")


SALES_FACT_SQL = """
WITH ranked AS (
  SELECT row_number() OVER () AS n, *, rank() OVER (PARTITION BY tenant_id, order_id
         ORDER BY created_at DESC NULLS LAST) AS r FROM shop_orders),
latest AS (SELECT * FROM ranked WHERE r = 1),
heads AS (SELECT tenant_id, order_id, max(user_id) AS user_id, max(status) AS status, max(created_at) AS created_at
          FROM latest GROUP BY ALL),
per_row AS (
  SELECT n, tenant_id, order_id, u.x.product_id AS product_id, count(*) AS units, sum(u.x.price) AS revenue
  FROM latest, UNNEST(items) AS u(x) WHERE u.x.product_id <> '' AND u.x.price IS NOT NULL GROUP BY ALL),
lines AS (SELECT tenant_id, order_id, product_id, max(units) AS units, max(revenue) AS revenue FROM per_row GROUP BY ALL),
catalog AS (SELECT product_id, max(price) FILTER (NOT isnan(price)) AS list_price, min(data.brand) AS brand
            FROM products GROUP BY ALL)
SELECT l.tenant_id, l.order_id, l.product_id, h.user_id, h.status,
       make_timestamp(h.created_at * 1000)::DATE AS day, l.units, l.revenue,
       c.product_id IS NOT NULL AS in_catalog, c.list_price, c.brand
FROM lines l JOIN heads h ON l.tenant_id IS NOT DISTINCT FROM h.tenant_id AND l.order_id = h.order_id
LEFT JOIN catalog c ON l.product_id = c.product_id
"""


def sales_cube(fact: DataFrame) -> DataFrame:
    """Distinct orders and buyers, units and revenue of the sales fact for every combination of tenant, brand and month.

    One row per subset of the three (``level``) and combination of values; members outside
    the level are null. Tenants are taken without surrounding white space, in lower case.

    The rows are dealt out once, by buyer. An order has one buyer, tenant and month in the
    sales fact, so each task counts its own orders and buyers for all levels, and only
    these counts are added up across tasks.
    """
    members = ["tenant", "brand", "month"]
    totals = [F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    # Orders without a buyer are spread by their ids.
    owner = ["owner", "user_id"]
    rows = dealt_out(fact.select(
        F.coalesce("user_id", "order_id").alias("owner"), "user_id", canonical_tenant("tenant_id").alias("tenant"), "brand",
        F.trunc("day", "month").alias("month"), F.struct(*ORDER_KEY).alias("order"), "units", "revenue"), "owner")
    brands = rows.groupBy(*owner, *members, "order").agg(*totals)
    first = F.row_number().over(Window.partitionBy("owner", "order").orderBy("brand")) == 1
    cells = brands.withColumn("first", first.cast("int")).groupBy(*owner, *members).agg(
        F.count("*").alias("brand_orders"), F.sum("first").alias("orders"), *totals)
    # An order counts once for each of its brands where a level has brands, and else once.
    levels = F.array(*[F.struct(
        F.lit("+".join(level) or "all").alias("level"), *[F.when(F.lit(m in level), F.col(m)).alias(m) for m in members],
        F.col("brand_orders" if "brand" in level else "orders").alias("orders"))
        for size in range(len(members) + 1) for level in combinations(members, size)])
    per_buyer = cells.select(*owner, F.explode(levels).alias("at"), "units", "revenue").select(
        *owner, "at.*", "units", "revenue").groupBy(*owner, "level", *members).agg(F.sum("orders").alias("orders"), *totals)
    return per_buyer.groupBy("level", *members).agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


SALES_CUBE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
named AS (SELECT lower(trim(tenant_id)) AS tenant, brand, date_trunc('month', day)::DATE AS month,
                 * EXCLUDE (brand) FROM fact)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(tenant) = 0 THEN 'tenant' END, CASE WHEN grouping(brand) = 0 THEN 'brand' END,
                                 CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'all') AS level,
       tenant, brand, month, count(DISTINCT (tenant_id, order_id)) AS orders, count(DISTINCT user_id) AS buyers,
       sum(units)::BIGINT AS units, sum(revenue)::DECIMAL(38,2) AS revenue
FROM named GROUP BY CUBE (tenant, brand, month) HAVING count(*) > 0
"""
