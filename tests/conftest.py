"""Shared fixtures: one local Spark session, the table folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from aurum.schemas import RAW_PRICES
from aurum.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="aurum-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false"})
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="aurum-tests-")
        session.sparkContext.setCheckpointDir(scratch)
        session.conf.set("spark.checkpoint.dir", scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    odd_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-row tables next to the scale folders")
    return odd_dir


def duck(folder: str, sql: str):
    """Run SQL in DuckDB over a folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con.execute(sql).fetchall()


def ts(text: str) -> dt.datetime:
    """A UTC datetime from 'YYYY-MM-DD HH:MM[:SS[.ffffff]]' text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def canon(value):
    """A comparable form of a result value: instants as epoch micros, floats rounded."""
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        return None if value != value else round(value, 9) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return canon(tuple(value))
    return value


def same_rows(left, right) -> bool:
    """Equal as multisets of rows, after canonical forms."""
    key = lambda row: tuple((v is None, str(v)) for v in row)
    a = sorted((canon(tuple(r)) for r in left), key=key)
    b = sorted((canon(tuple(r)) for r in right), key=key)
    return a == b


def raw_frame(spark, rows):
    """A raw_prices DataFrame from (event_id, metal, price, ingestion time text) rows."""
    full = [(eid, metal, price, None, ts(t) if t else None, ts(t) if t else None, f"poll-{eid}")
            for eid, metal, price, t in rows]
    return spark.createDataFrame(full, RAW_PRICES)
