"""Shared fixtures: a local session and the folder of sample tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 (and the
small odd-rows copy, odd).
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from pawhouse.session import build_session

TABLES = ["flat_sales", "flat_sales_late", "flat_csv_lines", "column_specs"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[4]", 4, checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
