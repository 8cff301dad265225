"""Shared fixtures: one local Spark session, DuckDB over the same Parquet files."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TINY = str(DATA_DIR / "sf0.001")
SMALL = str(DATA_DIR / "sf0.01")
ODD = str(DATA_DIR / "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("clubhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table in `folder`."""
    con = duckdb.connect()
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="session")
def duck_tiny():
    return duck_over(TINY)


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over(ODD)
