"""Described tables: reruns, description refresh, failed writes keep the old version."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs
from salesmart.plans.store import append_table, store_table, table_description


@pytest.fixture()
def database(spark):
    name = f"store_{os.getpid()}_{abs(hash(tempfile.mkdtemp()))}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    return name


def test_materialize_twice_gives_same_rows_and_new_description(spark, small, database):
    first = sorted(map(tuple, jobs.materialize_model(spark, small, database, "primeira").collect()), key=repr)
    # Made-up description with quotes and a line break.
    text = 'Receita "total" por produto\ncom a meta; isn\'t it'
    second = sorted(map(tuple, jobs.materialize_model(spark, small, database, text).collect()), key=repr)
    assert first == second
    assert table_description(spark, "vendas_agregadas", database) == text
    assert sorted(map(tuple, spark.table(f"{database}.vendas_agregadas").collect()), key=repr) == first


def test_failed_write_keeps_old_rows_and_description(spark, database):
    store_table(spark.range(3), "t", "velha", database)
    broken = spark.range(5).select(F.assert_true(F.col("id") < 4).alias("x"))
    with pytest.raises(Exception):
        store_table(broken, "t", "nova", database)
    assert spark.table(f"{database}.t").count() == 3
    assert table_description(spark, "t", database) == "velha"


def test_schema_may_change_between_versions_and_append_adds(spark, database):
    store_table(spark.range(2), "m", None, database)
    store_table(spark.range(2).select(F.col("id").cast("string").alias("texto")), "m", "v2", database)
    assert spark.table(f"{database}.m").columns == ["texto"]
    append_table(spark.range(3).select(F.col("id").cast("string").alias("texto")), "m", database)
    assert spark.table(f"{database}.m").count() == 5


def test_partitioned_store_prunes_and_appends_by_name(spark, database):
    rows = spark.range(12).select(F.col("id"), (F.col("id") % 3).alias("mes"))
    store_table(rows, "p", "particionada", database, partition_by=["mes"])
    q = spark.table(f"{database}.p").where("mes = 1")
    assert q.count() == 4
    assert "PartitionFilters: [isnotnull(mes" in q._jdf.queryExecution().executedPlan().toString()
    store_table(rows.where("id < 6"), "p", "de novo", database, partition_by=["mes"])
    assert spark.table(f"{database}.p").count() == 6
    append_table(spark.range(3).select((F.lit(7)).cast("long").alias("mes"), F.col("id")), "p", database)
    got = sorted((r.id, r.mes) for r in spark.table(f"{database}.p").where("mes = 7").collect())
    assert got == [(0, 7), (1, 7), (2, 7)]
