"""Shared fixtures: one local Spark session, the test tables and a DuckDB checker.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
(and the small ``odd`` folder with nulls and repeated keys) comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from tradesentry.session import build_session

    folder = tempfile.mkdtemp(prefix="tradesentry-tests-")
    session = build_session("local[4]", partitions=4, app="tradesentry-tests", checkpoints=os.path.join(folder, "ckpt"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tradesentry-scratch-")


@pytest.fixture(scope="session")
def tables_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd():
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str):
    """A DuckDB connection with one view per table of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def canonical(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return canonical(df.collect())


def duck_rows(tables_dir: str, sql: str) -> list:
    con = duck(tables_dir)
    try:
        return canonical(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(f"missing {missing}; unexpected {extra}")
