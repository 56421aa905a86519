"""Shared fixtures: a local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and
the small ``odd`` copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["orders_raw", "customers_raw", "products_raw", "category_list"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(x):
    if isinstance(x, float):
        return ("f", "nan" if math.isnan(x) else round(x, 9))
    if x == "":
        return ("null", None)
    return (x is None, str(x))


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(actual, expected) -> None:
    a, b = as_multiset(actual), as_multiset(expected)
    if a != b:
        only_a = list((a - b).elements())[:3]
        only_b = list((b - a).elements())[:3]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(b.values())}; only ours {only_a}; only SQL {only_b}")
