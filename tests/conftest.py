"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (the small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["match_appearances", "quiz_appearances", "quiz_sessions", "answer_submissions",
          "hint_requests", "play_log", "issued_questions", "quiz_players"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roster-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("roster_analytics_tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    # Tests set their own checkpoint folder only when the session has none.
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def normalise(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df):
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def duck_columns(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [d[0] for d in con.execute(sql).description]


def assert_matches_sql(df, sql: str, data_dir: str):
    """The DataFrame has the SQL result's columns and exactly its rows (any order)."""
    assert df.columns == duck_columns(sql, data_dir)
    got, want = spark_rows(df), duck_rows(sql, data_dir)
    assert len(got) == len(want)
    assert got == want
