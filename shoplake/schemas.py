"""Declared schemas of the lake, export, dump and warehouse tables.

Every job reads with one of these instead of inferring, which saves an inference
pass over the data and pins the types (money is DECIMAL(18,2), times are epoch ms).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ITEM = _struct(("product_id", StringType()), ("price", MONEY))
PAYMENT = _struct(("method", StringType()), ("amount", MONEY))
REPORT_DATA = _struct(("total_sales", MONEY), ("total_items", LongType()))
PRODUCT_SPEC = _struct(("color", StringType()), ("size", StringType()), ("weight_g", LongType()))
PRODUCT_DATA = _struct(("brand", StringType()), ("spec", PRODUCT_SPEC), ("tags", ArrayType(StringType())))

# The five lake tables, as the landing job writes them.
SHOP_ORDERS = _struct(
    ("order_id", StringType()), ("tenant_id", StringType()), ("user_id", StringType()),
    ("status", StringType()), ("items", ArrayType(ITEM)), ("created_at", LongType()),
)
BILLING = _struct(
    ("invoice_id", StringType()), ("tenant_id", StringType()), ("order_id", StringType()),
    ("status", StringType()), ("payment_details", PAYMENT), ("created_at", LongType()),
)
PRODUCTS = _struct(
    ("product_id", StringType()), ("tenant_id", StringType()), ("name", StringType()),
    ("description", StringType()), ("price", DoubleType()), ("data", PRODUCT_DATA),
    ("created_at", LongType()),
)
INVENTORY = _struct(
    ("product_id", StringType()), ("tenant_id", StringType()), ("product_name", StringType()),
    ("stock_available", DoubleType()), ("last_update", StringType()), ("created_at", LongType()),
)
REPORTS = _struct(
    ("tenant_id", StringType()), ("report_id", StringType()), ("data", REPORT_DATA),
    ("created_at", LongType()),
)

LAKE_TABLES = {
    "shop_orders": SHOP_ORDERS,
    "billing": BILLING,
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "reports": REPORTS,
}

# Key column of each lake table (not unique: repeats and versions exist).
LAKE_KEYS = {
    "shop_orders": "order_id",
    "billing": "invoice_id",
    "products": "product_id",
    "inventory": "product_id",
    "reports": "report_id",
}

# Raw inputs.
KV_EXPORTS = _struct(
    ("line_no", LongType()), ("source_table", StringType()), ("page_no", LongType()),
    ("item", StringType()),
)
RESULT_DUMPS = _struct(
    ("row_no", LongType()), ("source_table", StringType()),
    ("cells", MapType(StringType(), StringType())),
)

# Lake tables produced by landing the key-value export (one per source table name).
LANDED_ORDERS = _struct(
    ("order_id", StringType()), ("tenant_id", StringType()), ("user_id", StringType()),
    ("status", StringType()), ("items", ArrayType(ITEM)), ("is_gift", BooleanType()),
    ("created_at", LongType()),
)
LANDED_BILLING = BILLING
LANDED_PRODUCTS = _struct(
    ("product_id", StringType()), ("tenant_id", StringType()), ("name", StringType()),
    ("description", StringType()), ("price", DoubleType()), ("aliases", ArrayType(StringType())),
    ("thumb", BinaryType()), ("created_at", LongType()),
)
LANDED_PRODUCTS_DATA = _struct(
    ("product_id", StringType()), ("brand", StringType()), ("spec_color", StringType()),
    ("spec_size", StringType()), ("tags", ArrayType(StringType())),
)
LANDED_INVENTORY = _struct(
    ("product_id", StringType()), ("tenant_id", StringType()), ("product_name", StringType()),
    ("stock_available", DoubleType()), ("last_update", StringType()), ("created_at", LongType()),
)
LANDED_REPORTS = REPORTS

# The open ``data`` attribute of exported products, moved to a side table on landing.
EXPORT_PRODUCT_DATA = _struct(
    ("brand", StringType()),
    ("spec", _struct(("color", StringType()), ("size", StringType()))),
    ("tags", ArrayType(StringType())),
)

LANDED_TABLES = {
    "orders": LANDED_ORDERS,
    "billing": LANDED_BILLING,
    "products": LANDED_PRODUCTS,
    "inventory": LANDED_INVENTORY,
    "reports": LANDED_REPORTS,
}

# Warehouse tables, with their column order.
WH_REPORTS = _struct(
    ("tenant_id", StringType()), ("report_id", StringType()), ("total_sales", MONEY),
    ("total_items", LongType()),
)
WH_BILLING = _struct(
    ("invoice_id", StringType()), ("tenant_id", StringType()), ("order_id", StringType()),
    ("method", StringType()), ("amount", MONEY), ("status", StringType()),
)
WH_INVENTORY = _struct(
    ("product_id", StringType()), ("tenant_id", StringType()), ("stock_available", DoubleType()),
    ("last_update", StringType()),
)
WH_PRODUCTS = _struct(
    ("product_id", StringType()), ("tenant_id", StringType()), ("name", StringType()),
    ("price", DoubleType()), ("description", StringType()),
)
WH_ORDERS = _struct(
    ("order_id", StringType()), ("tenant_id", StringType()), ("user_id", StringType()),
    ("status", StringType()),
)
WH_ORDER_PRODUCTS = _struct(("order_id", StringType()), ("product_id", StringType()))
REJECTS = _struct(
    ("source", StringType()), ("record_key", StringType()), ("reason", StringType()),
    ("payload", StringType()),
)

# Warehouse table names in load order, and the keys a keyed load declares.
WAREHOUSE_ORDER = ["Reports", "Billing", "Inventory", "Orders", "OrderProductos", "Productos"]
WAREHOUSE_KEYS = {
    "Reports": ["report_id"],
    "Billing": ["invoice_id"],
    "Inventory": ["tenant_id", "product_id"],
    "Orders": ["tenant_id", "order_id"],
    "OrderProductos": ["order_id", "product_id"],
    "Productos": ["tenant_id", "product_id"],
}
