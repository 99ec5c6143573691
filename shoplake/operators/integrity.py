"""Cross-table checks and version handling: latest versions, order/invoice matching,
catalog and stock gaps, price deviations and stock cover.

Ids compare exactly. Where one side is aggregated per key before a join (billing per
order, order entries per product), the join moves one row per key instead of every
row, and no side is broadcast unless Spark measures it small at run time (AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import items as it
from .reports import order_entries

ORDER_KEY = ["tenant_id", "order_id"]


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per (tenant_id, order_id): the version with the greatest created_at.

    NULL created_at ranks lowest. The pick is a ``max`` over a struct led by
    created_at, which aggregates map-side, so repeated landings collapse before the
    shuffle; among rows tied on created_at the greatest remaining struct wins.
    """
    latest = F.max(F.struct("created_at", "status", "user_id", "items")).alias("v")
    return (
        orders.groupBy(*ORDER_KEY).agg(latest)
        .select("order_id", "tenant_id", "v.user_id", "v.status", "v.items", "v.created_at")
    )


def paid_by_order(billing: DataFrame) -> DataFrame:
    """Per order id: distinct invoices and the paid amount over distinct billing rows.

    Exact repeats count once. De-duplication shuffles on the whole row and the
    per-order aggregate combines map-side, so an order id with a very large number of
    billing rows is still spread over many tasks.
    """
    is_paid = F.upper(F.trim(F.col("status"))) == F.lit("PAID")
    rows = billing.where(F.col("order_id").isNotNull()).dropDuplicates()
    return rows.groupBy("order_id").agg(
        F.countDistinct("invoice_id").alias("invoices"),
        F.sum(F.when(is_paid, F.col("payment_details.amount"))).alias("paid_total"),
    )


def order_invoice_reconciliation(orders: DataFrame, billing: DataFrame) -> DataFrame:
    """Each latest order's item total against what its invoices show as paid.

    state is unpaid (nothing paid), matched, underpaid or overpaid.
    """
    totals = (
        orders.where(F.col("order_id").isNotNull())
        .select(*ORDER_KEY, "created_at",
                F.coalesce(it.revenue(), F.lit(0).cast("decimal(38,2)")).alias("total"))
        .groupBy(*ORDER_KEY)
        .agg(F.max(F.struct("created_at", "total")).alias("v"))
        .select(*ORDER_KEY, F.col("v.total").cast("decimal(28,2)").alias("order_total"))
    )
    paid = paid_by_order(billing)
    joined = totals.join(paid, "order_id", "left")
    paid_total = F.col("paid_total")
    state = (F.when(paid_total.isNull(), "unpaid")
             .when(paid_total == F.col("order_total"), "matched")
             .when(paid_total < F.col("order_total"), "underpaid")
             .otherwise("overpaid"))
    return joined.select(
        "order_id", "tenant_id", "order_total",
        F.coalesce(F.col("invoices"), F.lit(0)).alias("invoices"),
        paid_total.cast("decimal(28,2)").alias("paid_total"), state.alias("state"))


def orders_without_invoice(orders: DataFrame, billing: DataFrame) -> DataFrame:
    """Distinct (tenant_id, order_id) pairs whose order id no billing row names."""
    # One row per order id on the probe side: a heavily repeated id collapses map-side
    # instead of landing in one task of the join.
    billed = billing.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (
        orders.where(F.col("order_id").isNotNull()).select("order_id", "tenant_id")
        .dropDuplicates().join(billed, "order_id", "left_anti")
    )


def invoices_without_order(billing: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (invoice_id, order_id) pairs with a NULL order id or one no order row has."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    invoices = billing.select("invoice_id", "order_id").dropDuplicates()
    named = invoices.where(F.col("order_id").isNotNull())
    # Invoices without an order id all miss; set aside, they do not meet in one task of the join.
    return invoices.where(F.col("order_id").isNull()).unionByName(
        named.join(known, "order_id", "left_anti").select("invoice_id", "order_id"))


def duplicate_invoices(billing: DataFrame) -> DataFrame:
    """Order ids billed by two or more distinct invoices, with their distinct statuses."""
    return (
        billing.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.countDistinct("invoice_id").alias("invoices"),
             F.array_sort(F.collect_set("status")).alias("statuses"))
        .where(F.col("invoices") >= 2)
    )


def catalog_inventory_gaps(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Catalog products with no stock row, and stock rows naming no catalog product."""
    catalog = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    stock = inventory.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (
        catalog.join(stock, "product_id", "left_anti").withColumn("side", F.lit("no_stock_row"))
        .unionByName(
            stock.join(catalog, "product_id", "left_anti").withColumn("side", F.lit("no_catalog_row")))
    )


def items_without_catalog_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids that order entries name but the catalog lacks, with entry and order counts."""
    entries = order_entries(orders, "order_id").where(
        F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    per_order = entries.groupBy("product_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    catalog = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    # One row per product before the join, so that a best-seller's orders do not meet in one task.
    return (
        per_order.groupBy("product_id")
        .agg(F.sum("n").alias("entries"), F.count("order_id").alias("orders"))
        .join(catalog, "product_id", "left_anti")
    )


def price_deviation_by_product(products: DataFrame, orders: DataFrame) -> DataFrame:
    """How often ordered prices differ from the catalog price, and their range, per product.

    Entries are first reduced to one row per (product, price) with a count, so the
    join with the catalog moves a few rows per product rather than every order line.
    """
    catalog = (
        products.where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max("price").alias("p"))
        .select("product_id",
                F.round(F.col("p").cast("decimal(38,10)"), 2).cast("decimal(18,2)").alias("catalog_price"))
    )
    prices = (
        order_entries(orders).where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        prices.join(catalog, "product_id")
        .groupBy("product_id", "catalog_price")
        .agg(F.sum("n").alias("entries"),
             F.sum(F.when(F.col("price") != F.col("catalog_price"), F.col("n")).otherwise(0)).alias("off_price"),
             F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    )


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Per non-NULL product id: the greatest created_at and the stock read then.

    Among readings tied on created_at the smallest non-NULL stock wins; stock is NULL
    only when all tied readings are NULL.
    """
    stock = F.col("stock_available")
    pick = F.max(F.struct(F.col("created_at"), stock.isNotNull().alias("has"), (-stock).alias("neg")))
    return (
        inventory.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(pick.alias("v"))
        .select("product_id", F.col("v.created_at").alias("created_at"),
                (-F.col("v.neg")).alias("stock"))
    )


def stock_cover(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest stock of each product against the units ordered; cover_ratio = stock / units."""
    sold = (
        order_entries(orders).where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("units_sold"))
    )
    joined = latest_stock(inventory).join(sold, "product_id", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0))
    return joined.select(
        "product_id", "stock", units.alias("units_sold"),
        F.when(F.col("stock").isNotNull() & (units > 0), F.col("stock") / units).alias("cover_ratio"))


# SQL stating the same results, for checking with DuckDB over tables registered under their lake names.
LATEST_ORDERS_SQL = """
SELECT order_id, tenant_id, user_id, status, items, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, order_id
                               ORDER BY created_at DESC NULLS LAST, status DESC NULLS LAST,
                                        user_id DESC NULLS LAST, items DESC NULLS LAST) AS rn
  FROM shop_orders) WHERE rn = 1
"""

ORDER_INVOICE_RECONCILIATION_SQL = """
WITH o AS (
  SELECT tenant_id, order_id, created_at,
         coalesce((SELECT SUM(u.x.price) FROM UNNEST(s.items) AS u(x)), 0) AS total
  FROM shop_orders s WHERE order_id IS NOT NULL),
t AS (
  SELECT tenant_id, order_id, MAX(total) AS order_total FROM (
    SELECT *, rank() OVER (PARTITION BY tenant_id, order_id ORDER BY created_at DESC NULLS LAST) AS r
    FROM o) WHERE r = 1 GROUP BY 1, 2),
b AS (SELECT DISTINCT * FROM billing WHERE order_id IS NOT NULL),
p AS (
  SELECT order_id, COUNT(DISTINCT invoice_id) AS invoices,
         SUM(CASE WHEN upper(trim(status)) = 'PAID' THEN payment_details.amount END) AS paid_total
  FROM b GROUP BY 1)
SELECT t.order_id, t.tenant_id, t.order_total, coalesce(p.invoices, 0) AS invoices, p.paid_total,
       CASE WHEN p.paid_total IS NULL THEN 'unpaid'
            WHEN p.paid_total = t.order_total THEN 'matched'
            WHEN p.paid_total < t.order_total THEN 'underpaid' ELSE 'overpaid' END AS state
FROM t LEFT JOIN p ON t.order_id = p.order_id
"""

ORDERS_WITHOUT_INVOICE_SQL = """
SELECT DISTINCT order_id, tenant_id FROM shop_orders s
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM billing b WHERE b.order_id = s.order_id)
"""

INVOICES_WITHOUT_ORDER_SQL = """
SELECT DISTINCT invoice_id, order_id FROM billing b
WHERE order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_orders s WHERE s.order_id = b.order_id)
"""

DUPLICATE_INVOICES_SQL = """
SELECT order_id, COUNT(DISTINCT invoice_id) AS invoices,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))),
                []::VARCHAR[]) AS statuses
FROM billing WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT invoice_id) >= 2
"""

CATALOG_INVENTORY_GAPS_SQL = """
SELECT DISTINCT product_id, 'no_stock_row' AS side FROM products p
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = p.product_id)
UNION ALL
SELECT DISTINCT product_id, 'no_catalog_row' AS side FROM inventory i
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

ITEMS_WITHOUT_CATALOG_PRODUCT_SQL = """
WITH e AS (
  SELECT o.order_id, u.x.product_id AS product_id FROM shop_orders o, UNNEST(o.items) AS u(x)
  WHERE u.x.product_id IS NOT NULL AND u.x.product_id <> '')
SELECT product_id, COUNT(*) AS entries, COUNT(DISTINCT order_id) AS orders FROM e
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id)
GROUP BY 1
"""

PRICE_DEVIATION_BY_PRODUCT_SQL = """
WITH c AS (
  SELECT product_id, round(CAST(MAX(price) AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS catalog_price
  FROM products WHERE price IS NOT NULL AND product_id IS NOT NULL GROUP BY 1),
e AS (
  SELECT u.x.product_id AS product_id, u.x.price AS price FROM shop_orders o, UNNEST(o.items) AS u(x)
  WHERE u.x.price IS NOT NULL)
SELECT c.product_id, c.catalog_price, COUNT(*) AS entries,
       COUNT(*) FILTER (WHERE e.price <> c.catalog_price) AS off_price,
       MIN(e.price) AS min_price, MAX(e.price) AS max_price
FROM c JOIN e ON c.product_id = e.product_id GROUP BY 1, 2
"""

STOCK_COVER_SQL = """
WITH r AS (
  SELECT product_id, stock_available, rank() OVER (PARTITION BY product_id
         ORDER BY created_at DESC NULLS LAST) AS rk
  FROM inventory WHERE product_id IS NOT NULL),
s AS (SELECT product_id, MIN(stock_available) AS stock FROM r WHERE rk = 1 GROUP BY 1),
u AS (SELECT u.x.product_id AS product_id, COUNT(*) AS units_sold
      FROM shop_orders o, UNNEST(o.items) AS u(x) WHERE u.x.product_id IS NOT NULL GROUP BY 1)
SELECT s.product_id, s.stock, coalesce(u.units_sold, 0) AS units_sold,
       CASE WHEN s.stock IS NOT NULL AND coalesce(u.units_sold, 0) > 0
            THEN s.stock / u.units_sold END AS cover_ratio
FROM s LEFT JOIN u ON s.product_id = u.product_id
"""


def first_paid_at(billing: DataFrame) -> DataFrame:
    """Per order id: the earliest created_at among its PAID invoices (status trimmed, upper-cased)."""
    paid = F.upper(F.trim(F.col("status"))) == F.lit("PAID")
    return (billing.where(F.col("order_id").isNotNull() & paid & F.col("created_at").isNotNull())
            .groupBy("order_id").agg(F.min("created_at").alias("paid_at")))


def invoice_latency_by_tenant(orders: DataFrame, billing: DataFrame) -> DataFrame:
    """Hours from an order's creation to its first PAID invoice, per tenant and ISO week.

    Orders are the latest versions (see ``latest_orders``) with a creation time; the
    week is the Monday (UTC) of the order's creation. ``paid_orders`` counts orders
    with a PAID invoice at or after their creation; the latency quantiles are
    approximate (rank error at most 1/1,000 of the group).
    """
    latest = (latest_orders(orders).where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
              .select("tenant_id", "order_id", "created_at"))
    joined = latest.join(first_paid_at(billing), "order_id", "left")
    day = it.utc_day("created_at")
    hours = (F.col("paid_at") - F.col("created_at")) / F.lit(3_600_000.0)
    valid = F.col("paid_at").isNotNull() & (F.col("paid_at") >= F.col("created_at"))
    latency = F.when(valid, hours)
    return (
        joined.select("tenant_id", F.next_day(F.date_sub(day, 7), "Mon").alias("week"),
                      latency.alias("hours"))
        .groupBy("tenant_id", "week")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("hours").alias("paid_orders"),
             F.percentile_approx("hours", 0.5, 1000).alias("median_hours"),
             F.percentile_approx("hours", 0.9, 1000).alias("p90_hours"))
    )


def refund_rate_by_product(orders: DataFrame, billing: DataFrame) -> DataFrame:
    """Share of each product's ordered units that sit in returned or refunded orders.

    Orders are the latest versions (see ``latest_orders``) with a non-NULL order id;
    an order counts as refunded when its latest status (trimmed, upper-cased) is
    RETURNED or when any billing row for its order id has status REFUNDED. Units are
    the elements with a non-empty product id.
    """
    latest = latest_orders(orders).where(F.col("order_id").isNotNull())
    refunded_ids = (billing.where(F.upper(F.trim(F.col("status"))) == F.lit("REFUNDED"))
                    .select("order_id").where(F.col("order_id").isNotNull()).distinct()
                    .withColumn("billed_refund", F.lit(True)))
    per_order = (latest.select("order_id", F.upper(F.trim(F.col("status"))).alias("s"),
                               F.explode(it.product_ids()).alias("product_id"))
                 .groupBy("order_id", "s", "product_id").agg(F.count(F.lit(1)).alias("n")))
    flagged = per_order.join(refunded_ids, "order_id", "left").withColumn(
        "refunded", (F.col("s") == F.lit("RETURNED")) | F.col("billed_refund").isNotNull())
    return (flagged.groupBy("product_id")
            .agg(F.sum("n").alias("units"),
                 F.sum(F.when(F.col("refunded"), F.col("n")).otherwise(0)).alias("refunded_units"))
            .withColumn("refund_rate", F.col("refunded_units") / F.col("units")))


REFUND_RATE_BY_PRODUCT_SQL = """
WITH l AS (
  SELECT order_id, status, items FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, order_id
                                 ORDER BY created_at DESC NULLS LAST, status DESC NULLS LAST,
                                          user_id DESC NULLS LAST, items DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1 AND order_id IS NOT NULL),
r AS (SELECT DISTINCT order_id FROM billing WHERE upper(trim(status)) = 'REFUNDED' AND order_id IS NOT NULL),
e AS (
  SELECT l.order_id, upper(trim(l.status)) AS s, u.x.product_id AS product_id
  FROM l, UNNEST(l.items) AS u(x) WHERE u.x.product_id IS NOT NULL AND u.x.product_id <> '')
SELECT product_id, COUNT(*) AS units,
       COUNT(*) FILTER (WHERE s = 'RETURNED' OR e.order_id IN (SELECT order_id FROM r)) AS refunded_units,
       (COUNT(*) FILTER (WHERE s = 'RETURNED' OR e.order_id IN (SELECT order_id FROM r)))::DOUBLE / COUNT(*)
         AS refund_rate
FROM e GROUP BY 1
"""
