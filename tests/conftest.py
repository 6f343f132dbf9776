"""Shared fixtures: one local Spark session and helpers to compare results with DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

TABLES = ("topic_records", "uploads", "archive_lines", "dau_detail", "seen_devices", "option_weights", "events",
          "lineitem", "orders", "customer")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("activity-analytics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "America/New_York"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aa-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, repr(round(v, 9)))
    if isinstance(v, datetime):
        # Spark returns naive local times, DuckDB aware ones: compare the instants in UTC.
        aware = v.astimezone() if v.tzinfo is None else v
        return (1, aware.astimezone(timezone.utc).replace(tzinfo=None).isoformat())
    return (1, repr(v) if not isinstance(v, str) else v)


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalized(actual), normalized(expected)
    if a != e:
        sa, se = set(a), set(e)
        missing = [r for r in e if r not in sa][:5]
        extra = [r for r in a if r not in se][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
