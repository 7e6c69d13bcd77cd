"""From a requirement or landing files to the stored report; failures leave every table as it was."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart.operators.prompts import reply_json
from salesmart.plans.flow import requirement_to_report, run_flow
from salesmart.plans.models import RefusedSQL
from salesmart.plans.store import table_description


@pytest.fixture()
def database(spark):
    folder = tempfile.mkdtemp(prefix="db-")
    name = os.path.basename(folder).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    return name


def test_requirement_becomes_a_described_table(spark, database):
    tables = {"raw_vendas": spark.range(4)}

    def ask(*choices):
        return requirement_to_report(spark, "Quantas vendas?", lambda: lambda prompt: list(choices), tables, database)

    # Made-up replies of a text generator.
    assert ask(reply_json("SELECT count(*) AS n FROM raw_vendas", "Número de\n'vendas'")).first().n == 4
    for choices, error in [((), ValueError), (("sem JSON",), ValueError), ((reply_json("DROP TABLE raw_vendas", "x"),), RefusedSQL), ((reply_json("SELECT nada FROM raw_vendas", "x"),), Exception)]:
        with pytest.raises(error):
            ask(*choices)
        assert spark.table(f"{database}.vendas_agregadas").first().n == 4
        assert table_description(spark, "vendas_agregadas", database) == "Número de\n'vendas'"
    assert ask(reply_json("SELECT max(id) AS n FROM raw_vendas", "Maior")).first().n == 3


def test_failing_model_replaces_no_table(spark, database):
    root = tempfile.mkdtemp(prefix="landing-")

    def land(name, text):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as file:
            file.write(text)

    land("vendas/d/a.csv", "id,data,produto,quantidade,preco_unitario\n1,2026-01-01,x,2,1.00")
    land("metas/d/m.csv", "produto,meta_receita\nx,2.00")
    assert [r.atingiu_meta for r in run_flow(spark, root, database).result.collect()] == ["SIM"]
    land("vendas/d/b.csv", "id,data,produto,quantidade,preco_unitario\n2,2026-01-01,x,1,1.00")
    for sql in ("DROP TABLE raw_vendas", "SELECT nada FROM raw_vendas", "SELECT raise_error('x') AS x FROM raw_vendas"):
        with pytest.raises(Exception):
            run_flow(spark, root, database, sql=sql)
        assert [spark.table(f"{database}.{name}").count() for name in ("raw_vendas", "raw_metas", "vendas_agregadas")] == [1, 1, 1]
    assert run_flow(spark, root, database).result.first().receita_total == 3.0
    assert spark.table(f"{database}.raw_vendas").count() == 2
