"""Shared fixtures: one local Spark session, the test-data folders, DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from salesmart.session import build_session

TABLES = ["vendas", "metas", "metas_alteracoes", "arquivos_csv", "requisitos", "respostas"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    ckpt = tempfile.mkdtemp(prefix="salesmart-test-ckpt-")
    wh = tempfile.mkdtemp(prefix="salesmart-test-wh-")
    s = build_session(
        "local[8]",
        "salesmart-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": ckpt,
            "spark.sql.warehouse.dir": wh,
            "spark.driver.memory": "8g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else scale_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def rows_equal(got, want, rel=1e-9, abs_tol=1e-6) -> tuple[bool, str]:
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False, f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def assert_matches_sql(df, folder: str, sql: str, **tol):
    got = [tuple(r) for r in df.collect()]
    con = duck(folder)
    want = con.execute(sql).fetchall()
    ok, msg = rows_equal(got, want, **tol)
    assert ok, msg
    return got
