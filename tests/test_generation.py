"""Asking a text generator once per prompt, and running many models side by side."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from salesmart.operators.prompts import reply_json
from salesmart.plans import generation, store


@pytest.fixture()
def database(spark):
    name = f"modelos_{os.getpid()}_{abs(hash(tempfile.mkdtemp()))}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    return name


def _counting_generator(folder, reply):
    """A made-up generator that leaves one file per call, in whichever process it runs."""

    def ask(prompt):
        tempfile.mkstemp(dir=folder)
        return reply

    return lambda: ask


def test_no_prompt_is_asked_twice(spark, database):
    calls = tempfile.mkdtemp()
    prompts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "A"), (4, ""), (5, None)], "request_id long, prompt string")
    ask = lambda df, reply, **more: sorted(tuple(r) for r in generation.answer_once(spark, df, _counting_generator(calls, reply), database, **more).collect())
    assert ask(prompts.where("request_id = 5"), ["x"]) == [(5, None, 0)]
    assert ask(prompts.where("request_id = 2"), ["not a reply"]) == [(2, ["not a reply"], 1)]
    want = [(1, ["not a reply"], 1), (2, ["not a reply"], 1), (3, ["later"], 1), (4, ["later"], 1), (5, None, 0)]
    assert ask(prompts, ["later"], portion=1) == want
    assert ask(prompts, ["never"]) == want
    assert len(os.listdir(calls)) == 3


def test_replies_received_before_a_stop_are_kept(spark, database):
    calls, prompts = tempfile.mkdtemp(), spark.createDataFrame([(i, f"p{i}") for i in range(6)], "request_id long, prompt string")

    def failing():
        def ask(prompt):
            if len(os.listdir(calls)) >= 4:
                raise OSError("made-up loss of the connection")
            tempfile.mkstemp(dir=calls)
            return ["x"]

        return ask

    with pytest.raises(Exception, match="made-up loss"):
        generation.answer_once(spark, prompts, failing, database, portion=1)
    kept = store.read_table(spark, generation.REPLIES_BY_PROMPT, database).count()
    assert kept >= 1
    assert generation.answer_once(spark, prompts, _counting_generator(calls, ["y"]), database).where("choices[0] = 'x'").count() == kept


def _replies(spark, models):
    rows = [(i, 1, [reply_json(sql, f"texto {i}")]) for i, sql in enumerate(models)]
    return spark.createDataFrame(rows, "request_id long, tentativa int, choices array<string>")


def test_failing_models_stop_no_other_and_keep_their_table(spark, database):
    models = [
        "SELECT id AS Id, 1 AS id, NULL AS nada FROM raw_vendas", "SELECT id FROM raw_vendas -- um\n;", "SELECT nada FROM raw_vendas", "SELECT 1 / (id - 1) AS q FROM raw_vendas",
        "SELECT (SELECT id FROM raw_vendas) AS a", "SELEC 1", "SELECT id FROM raw_vendas -- um\n;", "WITH x AS (SELECT 1", "SELECT count(*) AS n FROM raw_vendas",
    ]
    requests = spark.createDataFrame([(i,) for i in range(len(models))], "request_id long")
    run = lambda rows: {r.request_id: tuple(r)[1:] for r in generation.rebuild_accepted_models(spark, requests, _replies(spark, models), {"raw_vendas": rows}, database).collect()}
    assert run(spark.range(10, 11))[3] == (1, "built", 1, ["q"])
    got = run(spark.range(3))
    failed = (1, "failed", None, None)
    assert got == {0: (1, "built", 3, ["Id", "id", "nada"]), 1: (1, "built", 3, ["id"]), 2: failed, 3: failed, 4: failed, 6: (1, "built", 3, ["id"]), 7: failed, 8: (1, "built", 1, ["n"])}
    stored = {r.request_id: r for r in store.read_table(spark, "modelos_atuais", database).collect()}
    assert stored[1].tabela == stored[6].tabela and stored[6].explanation == "texto 6"
    assert "DIVIDE_BY_ZERO" in stored[3].erro
    assert [r.q for r in store.read_table(spark, stored[3].tabela, database).collect()] == [1 / 9]  # the table of the first run
    assert store.read_table(spark, stored[0].tabela, database).columns == ["Id", "id_2", "nada"]


def test_errors_of_the_cluster_are_not_blamed_on_the_model(spark, database, monkeypatch):
    def full(*args, **kwargs):
        raise OSError("made-up full disk")

    monkeypatch.setattr(generation, "store_table", full)
    with pytest.raises(OSError):
        generation.run_models(spark, generation.parse_replies(_replies(spark, ["SELECT 1 AS a"])), {}, database)
    assert json.loads(reply_json("a", "b")) == {"sql": "a", "explanation": "b"}
