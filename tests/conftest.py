import os

import duckdb
import pytest

from quipu.session import build_session

RAW_TABLES = ["seismic_events", "road_accidents", "school_census", "power_billing"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_dir(), "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


def duckdb_over(folder: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def write_tables(spark, folder, tables: dict) -> str:
    """Write small raw tables (lists of tuples in the declared column order) as ``<folder>/<name>.parquet``."""
    from quipu.sources.tables import RAW_SCHEMAS
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
