import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from shoplake.schemas import LAKE_TABLES


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="shoplake-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shoplake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.01")


@pytest.fixture(scope="session")
def small_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.001")


def duckdb_over(root: str, names=None):
    """A DuckDB connection with the Parquet tables under ``root`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names or [*LAKE_TABLES, "kv_exports", "result_dumps"]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
