"""Shared fixtures: one local Spark session and a comparison against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest

from partsledger.session import build_session

os.environ.setdefault("TZ", "UTC")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="partsledger-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="partsledger-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    """A comparable, hashable form of one cell from either engine."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", value.normalize())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", value)
    if isinstance(value, int):
        return ("num", decimal.Decimal(value).normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, dict):
        return tuple(sorted(((k, _norm(v)) for k, v in value.items()), key=repr))
    if hasattr(value, "asDict"):
        return tuple(sorted(((k, _norm(v)) for k, v in value.asDict().items()), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _sort_key(row):
    return tuple((v is None, f"{v[1]:.6g}" if _is_float(v) else repr(v)) for v in row)


def _is_float(v) -> bool:
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "float"


def _close(a, b) -> bool:
    """Equal, with floats compared to a relative tolerance of 1e-9."""
    if _is_float(a) and _is_float(b):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and not _is_float(a):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False, ignore: tuple[str, ...] = ()) -> None:
    """Spark result equals the DuckDB result: same columns, same multiset of rows.

    ``ordered`` also compares row order; ``ignore`` drops columns whose
    values depend only on an arbitrary but valid choice.
    """
    cols, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(_norm(r[i]) for i in keep) for r in df.collect()]
    want = [tuple(_norm(r[i]) for i in keep) for r in expected]
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
