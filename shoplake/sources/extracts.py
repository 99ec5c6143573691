"""Extracts of the lake per tenant, for hand-over or offboarding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.profiling import canonical_tenant


def write_tenant_extracts(tables: dict[str, DataFrame], root: str) -> None:
    """Write each table to ``root/<table>/tenant=<canonical id>``, replacing earlier extracts.

    Rows keep all columns as stored. Rows whose tenant is null or blank belong to nobody and
    lie in the partition for null. Rows of a tenant are gathered into few files; a dominant
    tenant is split over several tasks.
    """
    for name, table in tables.items():
        tenant = F.nullif(canonical_tenant(), F.lit(""))
        table.withColumn("tenant", tenant).hint("rebalance", "tenant").write.partitionBy("tenant").mode(
            "overwrite").parquet(f"{root.rstrip('/')}/{name}")


def read_tenant_extracts(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The extracts of one table with their ``tenant`` column, always read as text."""
    with_tenant = StructType([*schema.fields, StructField("tenant", StringType())])
    return spark.read.schema(with_tenant).parquet(f"{root.rstrip('/')}/{name}")


def extract_counts(spark: SparkSession, root: str, schemas: dict[str, StructType]) -> DataFrame:
    """tenant, table_name and rows of every extract."""
    parts = [read_tenant_extracts(spark, root, name, schema).groupBy("tenant").agg(F.count("*").alias("rows")).select(
        "tenant", F.lit(name).alias("table_name"), "rows") for name, schema in schemas.items()]
    return reduce(DataFrame.unionByName, parts)
