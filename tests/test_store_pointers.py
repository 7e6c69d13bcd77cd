"""Tables found by folder and name: later processes, crashes between two steps, several tables at once."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

from salesmart.operators.revenue import TARGET_ATTAINMENT_SQL
from salesmart.plans import jobs, store
from tests.conftest import assert_matches_sql, rows_equal

ROOT = Path(__file__).parents[1]


def _run(*args: str) -> str:
    """One process of its own: it starts, works and ends."""
    env = {**os.environ, "PYTHONPATH": str(ROOT)}
    return subprocess.run([sys.executable, "-m", "salesmart", *args], env=env, cwd=tempfile.mkdtemp(), capture_output=True, text=True, timeout=300, check=True).stdout


def test_report_is_read_by_a_later_process(spark, small, odd):
    storage = tempfile.mkdtemp(prefix="storage-")
    _run("report", "target_attainment", "--tables", odd, "--storage", storage, "--table", "vendas_agregadas", "--description", 'Primeira "versão"')
    first = store.read_stored(spark, storage, "vendas_agregadas")
    assert store.stored_description(spark, storage, "vendas_agregadas") == 'Primeira "versão"'
    _run("report", "target_attainment", "--tables", small, "--storage", storage, "--table", "vendas_agregadas", "--description", "Segunda\nversão")
    second = store.read_stored(spark, storage, "vendas_agregadas")
    assert_matches_sql(first, odd, TARGET_ATTAINMENT_SQL)  # a reader keeps the version it began with
    assert_matches_sql(second, small, TARGET_ATTAINMENT_SQL)
    shown = _run("show", "vendas_agregadas", "--storage", storage)
    assert "Segunda\nversão" in shown and "atingiu_meta" in shown


def test_report_read_later_equals_the_report(spark, odd):
    assert_matches_sql(jobs.read_report_later(spark, odd), odd, TARGET_ATTAINMENT_SQL)


def test_unknown_table_is_an_error(spark):
    with pytest.raises(LookupError):
        store.read_stored(spark, tempfile.mkdtemp(), "nada")


def test_several_tables_change_together(spark):
    storage = tempfile.mkdtemp(prefix="storage-")
    store.publish_all([store.write_version(spark.range(n), name, name, storage=storage) for n, name in ((1, "a"), (2, "b"))])
    fresh = [store.write_version(spark.range(n), name, None, storage=storage) for n, name in ((10, "a"), (20, "b"))]
    read = lambda: [store.read_stored(spark, storage, name).count() for name in "ab"]
    assert read() == [1, 2]
    store.publish_all(fresh)
    assert read() == [10, 20]
    assert store.stored_description(spark, storage, "a") is None


def test_catalog_follows_the_pointers_after_a_crash(spark, monkeypatch):
    name = f"apontada_{os.getpid()}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    store.store_table(spark.range(2), "t", "velha", name)
    # Made-up crash: the pointer file is written, the catalog is not reached any more.
    monkeypatch.setattr(store, "_point_catalog", lambda version: None)
    store.store_table(spark.range(6).selectExpr("id", "id % 2 AS mes"), "t", "nova", name, partition_by=["mes"])
    monkeypatch.undo()
    assert spark.table(f"{name}.t").count() == 2
    assert store.attach_tables(spark, name) == ["t"]
    assert rows_equal(spark.table(f"{name}.t").collect(), [(i, i % 2) for i in range(6)])[0]
    assert store.table_description(spark, "t", name) == "nova"
