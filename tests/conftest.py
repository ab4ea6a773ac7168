"""Shared fixtures: one local Spark session, the test-data folders, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from shardfold.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session("shardfold-tests", cores=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shardfold-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``sf_dir`` registered as a view."""
    con = duckdb.connect()
    for path in sorted(Path(sf_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def multiset(rows) -> list[tuple]:
    normed = [tuple(normal(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((v is None, repr(v)) for v in r))


def assert_same_rows(df, sf_dir: str, sql: str) -> None:
    names, expected = duckdb_rows(sf_dir, sql)
    got = df.collect()
    assert df.columns == names, f"columns {df.columns} != {names}"
    got_rows, want_rows = multiset([tuple(r) for r in got]), multiset(expected)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows != {len(want_rows)}"
    for a, b in zip(got_rows, want_rows):
        assert a == b, f"first difference: {a} != {b}"
