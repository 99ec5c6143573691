"""Expressions over an order's ``items`` array (ARRAY<STRUCT<product_id, price>>).

They use Spark's higher-order array functions, so per-order measures are computed
inside the row without exploding it and without leaving whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE_MONEY = DecimalType(38, 2)


def _items(items: str | Column) -> Column:
    return F.col(items) if isinstance(items, str) else items


def units(items: str | Column = "items") -> Column:
    """Elements whose product_id is non-NULL; 0 for a NULL or empty array."""
    return F.size(F.filter(F.coalesce(_items(items), F.array()), lambda x: x["product_id"].isNotNull()))


def revenue(items: str | Column = "items") -> Column:
    """Sum of the non-NULL element prices; NULL when there is none (or no array)."""
    priced = F.filter(_items(items), lambda x: x["price"].isNotNull())
    total = F.aggregate(priced, F.lit(0).cast(WIDE_MONEY),
                        lambda acc, x: (acc + x["price"]).cast(WIDE_MONEY))
    return F.when(F.size(priced) > 0, total)


def product_ids(items: str | Column = "items") -> Column:
    """Product ids of the elements whose id is non-NULL and non-empty, in element order."""
    ids = F.transform(_items(items), lambda x: x["product_id"])
    return F.filter(ids, lambda p: p.isNotNull() & (p != F.lit("")))


def basket(items: str | Column = "items") -> Column:
    """The distinct valid product ids of an order, ascending in binary order."""
    return F.array_sort(F.array_distinct(product_ids(items)))


def is_valid_item(item: Column) -> Column:
    """An order line is usable: element present, product_id non-empty, price present."""
    pid = item["product_id"]
    return (item.isNotNull() & pid.isNotNull() & (pid != F.lit("")) & item["price"].isNotNull())


MS_PER_DAY = 86_400_000


def utc_day(epoch_ms: str | Column) -> Column:
    """The UTC calendar date of an epoch-milliseconds value, whatever the session time zone."""
    col = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.date_from_unix_date(F.floor(col / F.lit(MS_PER_DAY)).cast("int"))
