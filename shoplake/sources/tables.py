"""Reading the input tables.

Inputs live as one Parquet dataset per table under a root folder
(``{root}/{name}.parquet``). Reads select the declared columns so that Catalyst
prunes the scan to the columns a job uses, and a column missing from the files
becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, casting to the declared types; absent ones are NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` with its declared schema."""
    if schema is None:
        schema = {**schemas.LAKE_TABLES, "kv_exports": schemas.KV_EXPORTS,
                  "result_dumps": schemas.RESULT_DUMPS}.get(name)
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schema) if schema is not None else df


def read_lake(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the five typed lake tables (shop_orders, billing, products, inventory, reports)."""
    return read_table(spark, root, name, schemas.LAKE_TABLES[name])
