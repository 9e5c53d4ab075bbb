"""Shared fixtures: one local Spark session, the test-data folders, and a
comparison of a job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from climhaz.session import local_session

    scratch = tempfile.mkdtemp(prefix="climhaz-test-")
    session = local_session(extra={
        "spark.checkpoint.dir": scratch + "/ckpt",
        "climhaz.output.dir": scratch + "/out",
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_result(sql: str, base_dir: str):
    import duckdb

    con = duckdb.connect()
    for path in sorted(os.listdir(base_dir)):
        if path.endswith(".parquet"):
            con.execute(f"CREATE VIEW {path[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd_na():
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Timestamp":
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def pd_na():
    import pandas as pd

    return pd.NA


def _rows(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, base_dir: str, rel_tol: float = 1e-9):
    """The job's rows equal the reference SQL's rows as a multiset."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, base_dir)
    columns = list(got.columns)
    assert list(want.columns) == columns, (list(want.columns), columns)
    g = sorted(_rows(got, columns), key=_key)
    w = sorted(_rows(want, columns), key=_key)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            assert _same(x, y, rel_tol), (a, b)


def _same(x, y, rel_tol: float) -> bool:
    if isinstance(x, tuple) or isinstance(y, tuple):
        return (isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y)
                and all(_same(p, q, rel_tol) for p, q in zip(x, y)))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-8)
    if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
        return str(x)[:19] == str(y)[:19]
    return x == y
