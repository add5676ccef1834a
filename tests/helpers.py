"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if v is None:
        return ("", "")
    return ("v", v)


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} Spark rows vs {len(b)} SQL rows\nonly Spark: {only_a}\nonly SQL: {only_b}"
        )
