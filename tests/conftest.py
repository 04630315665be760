"""Shared fixtures: a local Spark session, the test tables and a DuckDB reference."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

# Collected timestamps are rendered in the process time zone; compare in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from tastemill.session import apply_recommended_conf

    session = (
        SparkSession.builder.master("local[*]")
        .appName("tastemill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tastemill-tests-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    folder = data_root() / "odd"
    if not folder.exists():
        pytest.skip("no dirty copy of the tables (odd) beside the scale folders")
    return str(folder)


TABLES = ["ratings", "rating_arrivals", "models", "user_factors", "product_factors", "param_grid", "tuning_results"]


def duck_rows(tables_dir: str, sql: str):
    """Run reference SQL in DuckDB with the folder's tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def normalised(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(df, tables_dir: str, sql: str):
    """The DataFrame holds exactly the reference query's rows (as a multiset)."""
    got = normalised([tuple(r) for r in df.collect()])
    want = normalised(duck_rows(tables_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs: {g} != {w}"
