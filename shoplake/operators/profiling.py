"""Data-quality profiles of the five lake tables: activity per tenant, repeated rows
and conflicting versions, NULL counts per column, and tenant-id spelling variants.

Each profile is one aggregation per table (no self-joins), so it costs a scan and at
most one shuffle of that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LAKE_KEYS

ACTIVITY_COLUMNS = {
    "shop_orders": "orders",
    "billing": "invoices",
    "products": "products",
    "inventory": "stock_rows",
    "reports": "reports",
}


def tenant_activity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per tenant id found in any lake table, with its row count in each."""
    counters = list(ACTIVITY_COLUMNS.values())
    parts = []
    for name, counter in ACTIVITY_COLUMNS.items():
        parts.append(tables[name].select(
            "tenant_id", *[F.lit(1 if c == counter else 0).cast("long").alias(c) for c in counters]))
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("tenant_id").agg(*[F.sum(c).alias(c) for c in counters])


def duplicate_report(name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct rows, distinct keys (NULL as one) and keys with several distinct rows.

    Distinct rows are found by shuffling on the whole row, and the per-key counts
    combine map-side, so a key with a very large share of the rows is never gathered
    in one task.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("versions") >= 2, True)).alias("conflicting_keys"),
    )


def lake_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [duplicate_report(name, tables[name], key) for name, key in LAKE_KEYS.items()])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULL count of every top-level column, one single-pass aggregate per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in df.columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                          for c in df.columns])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"),
                                   F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "rows", "nulls")


def canonical_tenant(col: str = "tenant_id"):
    """Tenant id with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def tenant_id_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Canonical tenant ids stored under two or more spellings, with all rows holding them."""
    spellings = (
        reduce(DataFrame.unionByName,
               [df.select("tenant_id").where(F.col("tenant_id").isNotNull()) for df in tables.values()])
        .groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy(canonical_tenant().alias("canonical"))
        .agg(F.array_sort(F.collect_list("tenant_id")).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.size("spellings") >= 2)
    )


# SQL stating the same results, for checking with DuckDB over tables registered under their lake names.
TENANT_ACTIVITY_SUMMARY_SQL = """
WITH u AS (
  SELECT tenant_id, 1 AS o, 0 AS i, 0 AS p, 0 AS s, 0 AS r FROM shop_orders
  UNION ALL SELECT tenant_id, 0, 1, 0, 0, 0 FROM billing
  UNION ALL SELECT tenant_id, 0, 0, 1, 0, 0 FROM products
  UNION ALL SELECT tenant_id, 0, 0, 0, 1, 0 FROM inventory
  UNION ALL SELECT tenant_id, 0, 0, 0, 0, 1 FROM reports)
SELECT tenant_id, SUM(o) AS orders, SUM(i) AS invoices, SUM(p) AS products,
       SUM(s) AS stock_rows, SUM(r) AS reports
FROM u GROUP BY 1
"""


def _duplicate_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {key} FROM {table})) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                             GROUP BY {key} HAVING COUNT(*) >= 2)) AS conflicting_keys
"""


LAKE_DUPLICATE_REPORT_SQL = " UNION ALL ".join(_duplicate_sql(t, k) for t, k in LAKE_KEYS.items())

TENANT_ID_VARIANTS_SQL = """
WITH u AS (
  SELECT tenant_id FROM shop_orders UNION ALL SELECT tenant_id FROM billing
  UNION ALL SELECT tenant_id FROM products UNION ALL SELECT tenant_id FROM inventory
  UNION ALL SELECT tenant_id FROM reports),
s AS (SELECT tenant_id, COUNT(*) AS n FROM u WHERE tenant_id IS NOT NULL GROUP BY 1)
SELECT lower(regexp_replace(tenant_id, '^\\s+|\\s+$', '', 'g')) AS canonical,
       list_sort(list(tenant_id)) AS spellings, SUM(n) AS rows
FROM s GROUP BY 1 HAVING COUNT(*) >= 2
"""


def _null_profile_sql() -> str:
    from ..schemas import LAKE_TABLES

    parts = []
    for table, schema in LAKE_TABLES.items():
        for column in schema.fieldNames():
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) FILTER (WHERE \"{column}\" IS NULL) AS nulls FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
