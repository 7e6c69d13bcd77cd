"""Landing CSV files: line reader round trip, typed loads, quarantine, inference, drift, re-uploads."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

import pytest
from salesmart.plans import ingest
from salesmart.plans.store import table_description

INT = re.compile(r"-?[0-9]+")
MONEY = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _fields(line: str):
    csv.field_size_limit(1 << 30)
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=True))


def _fields_or_whole(line: str):
    try:
        return _fields(line)
    except csv.Error:
        return [line]


def _date(s):
    if not DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _int(s):
    if INT.fullmatch(s):
        v = int(s)
        if -(2**63) <= v < 2**63:
            return v
    return None


def _money(s):
    if MONEY.fullmatch(s):
        v = Decimal(s)
        if abs(v) < Decimal(10) ** 16:
            return v.quantize(Decimal("0.01"))
    return None


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_typed_rules_on_odd_files(spark):
    # Made-up landing files exercising every rule.
    root = tempfile.mkdtemp(prefix="landing-")
    _write(root, "vendas/d/ok.csv", "\n".join([
        "﻿produto,id,preco_unitario,data,quantidade,canal",
        '"a ""b"", c",1,1.5,2026-01-31,-2,loja',
        "NA,,,,,",
        "",
    ]))
    _write(root, "vendas/d/bad_date.csv", "id,data,produto,quantidade,preco_unitario\n1,2026-02-30,x,1,1.00")
    _write(root, "vendas/d/bad_price.csv", 'id,data,produto,quantidade,preco_unitario\n1,2026-02-03,x,1,"1,50"')
    _write(root, "vendas/d/missing.csv", "id,data,produto,quantidade\n1,2026-02-03,x,1")
    _write(root, "vendas/d/count.csv", "id,data,produto,quantidade,preco_unitario\n1,2026-02-03,x,1")
    _write(root, "metas/d/m.csv", "produto,meta_receita\nA,\nB,1.234,50\nC,mil\nD,10")
    db = f"landing_{os.getpid()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    res = ingest.ingest_sales(spark, root, db)
    got = sorted(tuple(r) for r in res.table.collect())
    assert got == sorted([
        ("vendas/d/ok.csv", 2, 1, dt.date(2026, 1, 31), 'a "b", c', -2, Decimal("1.50"), "loja", None),
        ("vendas/d/ok.csv", 3, None, None, "NA", None, None, None, None),
    ])
    reasons = {r.arquivo: r.motivo for r in res.rejected.collect()}
    assert reasons == {
        "vendas/d/bad_date.csv": "bad_data", "vendas/d/bad_price.csv": "bad_preco",
        "vendas/d/missing.csv": "missing_column", "vendas/d/count.csv": "field_count",
    }
    assert table_description(spark, "raw_vendas", db)
    q = ingest.quarantine_targets(spark, root, db)
    assert sorted((r.linha, r.motivo) for r in q.rejected.collect()) == [(3, "field_count"), (4, "bad_meta")]
    assert sorted((r.produto, r.meta_receita) for r in q.table.collect()) == [("A", None), ("D", Decimal("10.00"))]
    types = {(r.arquivo, r.coluna): r.tipo for r in ingest.infer_csv_types(spark, root).collect()}
    assert types[("vendas/d/ok.csv", "id")] == "bigint"
    assert types[("vendas/d/ok.csv", "preco_unitario")] == "double"
    assert types[("vendas/d/ok.csv", "data")] == "date"
    assert types[("vendas/d/ok.csv", "produto")] == "string"
    assert types[("vendas/d/bad_date.csv", "data")] == "string"
    assert types[("metas/d/m.csv", "meta_receita")] == "string"


def test_failed_load_keeps_previous_table(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _write(root, "vendas/d/a.csv", "id,data,produto,quantidade,preco_unitario\n1,2026-01-01,x,1,1.00")
    db = f"keep_{os.getpid()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    first = ingest.ingest_sales(spark, root, db).table.count()
    from salesmart.plans.store import store_table
    from pyspark.sql import functions as F

    broken = spark.range(5).select((F.lit(1) / (F.col("id") - 3)).cast("int").alias("x"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store_table(broken, "raw_vendas", "nova", db).collect()
    assert spark.table(f"{db}.raw_vendas").count() == first


def _files(rows):
    files = {}
    for a, n, x in rows:
        files.setdefault(a, {})[n] = x
    return files


def brute_force_types(rows):
    """Reference for type inference: (arquivo, posicao, coluna, tipo)."""
    number = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")
    out = []
    for a, lines in _files(rows).items():
        header = _fields_or_whole(lines[1].lstrip("﻿"))
        data = [_fields_or_whole(lines[n]) for n in sorted(k for k in lines if k > 1) if lines[n] != ""]
        for i, name in enumerate(header):
            values = [f[i] for f in data if i < len(f) and f[i] != ""]
            if not values:
                kind = "string"
            elif all(_int(v) is not None for v in values):
                kind = "bigint"
            elif all(number.fullmatch(v) for v in values):
                kind = "double"
            elif all(_date(v) is not None for v in values):
                kind = "date"
            else:
                kind = "string"
            out.append((a, i + 1, name, kind))
    return out


def test_flow_stops_on_a_failing_step_and_keeps_the_old_result(spark):
    from salesmart.plans import flow
    from salesmart.plans.models import RefusedSQL
    from salesmart.plans.store import table_description

    root = tempfile.mkdtemp(prefix="landing-")
    _write(root, "vendas/d/a.csv", "id,data,produto,quantidade,preco_unitario\n1,2026-01-01,x,2,5.00")
    _write(root, "metas/d/m.csv", "produto,meta_receita\nx,10.00")
    db = f"flow_{os.getpid()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    first = [tuple(r) for r in flow.run_flow(spark, root, db, description="primeira").result.collect()]
    assert first == [("x", 10.0, 10.0, "SIM")]
    with pytest.raises(RefusedSQL):
        flow.run_flow(spark, root, db, sql="DROP TABLE raw_vendas", description="segunda")
    assert [tuple(r) for r in spark.table(f"{db}.vendas_agregadas").collect()] == first
    assert table_description(spark, "vendas_agregadas", db) == "primeira"
    again = flow.run_flow(spark, root, db, sql="SELECT produto, COUNT(*) AS n FROM raw_vendas GROUP BY produto", description="modelo")
    assert [tuple(r) for r in again.result.collect()] == [("x", 1)]
