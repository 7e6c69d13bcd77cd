"""Generator replies, SQL guard, prompts and the generation flow."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from salesmart.functions.sql_text import sql_verdict
from salesmart.operators import prompts as pr
from salesmart.operators import replies as rp
from salesmart.plans import generation, jobs
from salesmart.plans.models import RefusedSQL, sql_model
from salesmart.sources import tables as t
from tests.conftest import assert_matches_sql

SQL_CASES = [
    (jobs.parse_replies, rp.PARSE_REPLIES_SQL),
    (jobs.reject_replies, rp.REJECT_REPLIES_SQL),
    (jobs.reply_outcomes_by_day, rp.REPLY_OUTCOMES_BY_DAY_SQL),
    (jobs.repeated_requirements, rp.REPEATED_REQUIREMENTS_SQL),
    (jobs.share_accepted_models, rp.SHARE_ACCEPTED_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_replies_match_reference_sql(spark, request, job, sql, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


def _replies(spark, choices_list):
    ts = dt.datetime(2026, 6, 1, 12, 0)
    return spark.createDataFrame(
        [(i, 1, c, ts) for i, c in enumerate(choices_list)], "request_id long, tentativa int, choices array<string>, recebido_em timestamp"
    )


def test_reply_cases(spark):
    # Made-up generator replies covering every validation branch.
    ok = json.dumps({"sql": "SELECT 1", "explanation": "um"})
    cases = [
        [ok],
        [json.dumps({"sql": "", "explanation": "", "extra": 1})],
        [],
        None,
        [None, ok],
        ["not json", ok],
        [json.dumps({"sql": 1, "explanation": "x"})],
        [json.dumps({"sql": None, "explanation": "x"})],
        [json.dumps({"explanation": "x"})],
        ["```json\n" + ok + "\n```"],
        ['{"sql": "SELECT \\u00e9", "explanation": "caf\\u00e9"}'],
        ['["sql", "explanation"]'],
    ]
    df = _replies(spark, cases)
    got = {r.request_id: r.reason for r in rp.reject_replies(df).collect()}
    assert got == {2: "no_choices", 3: "no_choices", 4: "no_content", 5: "invalid_contract", 6: "invalid_contract",
                   7: "invalid_contract", 8: "invalid_contract", 9: "invalid_contract", 11: "invalid_contract"}
    parsed = {r.request_id: (r.sql, r.explanation) for r in rp.parse_replies(df).collect()}
    assert parsed == {0: ("SELECT 1", "um"), 1: ("", ""), 10: ("SELECT é", "café")}
    assert rp.parse_replies(df).count() + rp.reject_replies(df).count() == df.count()


VERDICTS = [
    ("SELECT 1", "query"),
    ("  with x as (select 1) select * from x ;  ", "query"),
    ("select ';' as a -- trailing; comment\n", "query"),
    ("/* lead */ SELECT 1; /* tail */", "query"),
    ("SELECT 1; SELECT 2", "multiple_statements"),
    ("DROP TABLE raw_vendas", "not_a_query"),
    ("```sql\nSELECT 1\n```", "not_a_query"),
    ("-- only a comment", "empty"),
    ("", "empty"),
    ("  ;  ", "empty"),
    ("SELECT 'it''s; fine'", "query"),
    ("INSERT INTO t SELECT 1", "not_a_query"),
]


def test_sql_verdicts(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(s,) for s, _ in VERDICTS], "s string")
    got = [r.v for r in df.select(sql_verdict(F.col("s")).alias("v")).collect()]
    assert got == [v for _, v in VERDICTS]


def test_sql_model_refuses_commands_and_runs_queries(spark, small):
    tables = {"raw_vendas": t.sales(spark, small), "raw_metas": t.targets(spark, small)}
    for bad in ["DROP TABLE raw_vendas", "SELECT 1; SELECT 2", "-- nothing", "INSERT INTO raw_metas SELECT * FROM raw_metas"]:
        with pytest.raises(RefusedSQL):
            sql_model(spark, bad, tables)
    n = sql_model(spark, "WITH a AS (SELECT produto FROM raw_vendas) SELECT COUNT(*) AS n FROM a; -- done", tables).first().n
    assert n == t.sales(spark, small).count()


NOT_IN_CASES = [
    ("SELECT id FROM a WHERE id NOT IN (SELECT id FROM b WHERE id IS NOT NULL) ORDER BY (id)", [3]),
    ("SELECT id FROM a WHERE id not in\n( WITH c AS (SELECT id FROM b LIMIT 0) SELECT id FROM c -- ) NOT IN (SELECT\n)", [None, 1, 3]),
    ("SELECT id FROM a WHERE id NOT IN (SELECT id FROM b)", []),
    ("SELECT id FROM a WHERE id NOT IN (SELECT id FROM b WHERE b.id = a.id)", [None, 3]),
    ("SELECT id FROM a WHERE id NOT IN (1, 2) AND ') NOT IN (SELECT' <> ''", [3]),
    ("SELECT id FROM a WHERE map(1, id) IS NOT NULL AND (id, 1) NOT IN (SELECT id, 1 FROM b WHERE id > 1)", [1, 3]),
]


@pytest.mark.parametrize("sql,want", NOT_IN_CASES)
def test_not_in_keeps_its_answer(spark, sql, want):
    tables = {"a": spark.createDataFrame([(1,), (3,), (None,)], "id long"), "b": spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")}
    assert sorted((r.id for r in sql_model(spark, sql, tables).collect()), key=lambda v: (v is not None, v)) == want


def test_not_in_broadcasts_each_value_once(spark, capsys):
    tables = {"a": spark.range(3), "b": spark.range(1000).selectExpr("nullif(id % 2, 5) AS id")}
    sql_model(spark, "SELECT id FROM a WHERE id NOT IN (SELECT id FROM b)", tables).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan[plan.index("BroadcastExchange"):]


def test_prompts_hold_request_schema_and_rules(spark, small):
    got = {r.request_id: r.prompt for r in jobs.build_prompts(spark, small).collect()}
    reqs = {r.request_id: r.requisito for r in t.requests(spark, small).collect()}
    assert got.keys() == reqs.keys()
    for rid, text in reqs.items():
        if text is None:
            assert got[rid] is None
            continue
        p = got[rid]
        assert text in p and "raw_vendas(" in p and "raw_metas(" in p and "preco_unitario decimal(18,2)" in p
        assert "Spark SQL" in p and '"sql"' in p and '"explanation"' in p and "Markdown" in p


class EchoGenerator:
    """Test generator: a valid model for most prompts, a command or nothing for some."""

    def __call__(self, prompt):
        if "recusada" in prompt:
            return [pr.reply_json("SELECT COUNT(*) AS n FROM raw_metas", "Contagem de metas.")]
        if "comando" in prompt:
            return [pr.reply_json("DELETE FROM raw_vendas", "apaga")]
        if "vazio" in prompt:
            return []
        return [pr.reply_json("SELECT produto, COUNT(*) AS n FROM raw_vendas GROUP BY produto", "Linhas por produto.")]


def test_generation_flow_and_regeneration(spark, small):
    # Made-up requests for the test.
    requests = spark.createDataFrame(
        [(1, "linhas por produto"), (2, "um comando"), (3, "pedido vazio"), (4, None), (5, "linhas por produto")],
        "request_id long, requisito string",
    )
    tables = {"raw_vendas": t.sales(spark, small), "raw_metas": t.targets(spark, small)}
    db = f"gen_{os.getpid()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    out = {r.request_id: r for r in generation.requirements_to_models(spark, requests, tables, EchoGenerator, db).collect()}
    assert out[1].situacao == "stored" and out[1].tabela == out[5].tabela
    assert out[2].verdict == "not_a_query" and out[2].tabela is None
    assert out[3].desfecho == "no_choices" and out[4].desfecho == "no_choices"
    assert spark.table(f"{db}.{out[1].tabela}").count() == t.sales(spark, small).select("produto").distinct().count()
    replies = spark.table(f"{db}.respostas_geradas")
    again = generation.regenerate_rejected(spark, requests, replies, tables, EchoGenerator, rounds=2, database=db)
    final = {}
    for r in again.collect():
        final.setdefault(r.request_id, []).append((r.tentativa, r.desfecho, r.verdict))
    assert sorted(final[2]) == [(1, "accepted", "not_a_query"), (2, "accepted", "query")]
    assert sorted(final[3]) == [(1, "no_choices", None), (2, "accepted", "query")]
    assert final[1] == [(1, "accepted", "query")]
    later = generation.regenerate_rejected(spark, requests, replies, tables, EchoGenerator, rounds=2, database=db)
    settled = [(r.request_id, r.tentativa) for r in later.where("request_id <> 4").collect()]
    assert sorted(settled) == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (5, 1)]


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_guard_and_latest_model_match_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(jobs.guard_model_sql(spark, folder), folder, rp.GUARD_MODEL_SQL_SQL)
    assert_matches_sql(jobs.latest_accepted_model(spark, folder), folder, rp.LATEST_ACCEPTED_MODEL_SQL)


def test_guard_sql_in_duckdb_agrees_on_cases():
    import duckdb

    con = duckdb.connect()
    for text, verdict in VERDICTS:
        got = con.execute(f"SELECT {rp._VERDICT_SQL} FROM (SELECT ? AS sql)", [text]).fetchone()[0]
        assert got == verdict, (text, got)


def test_very_long_sql_texts_do_not_exhaust_the_stack(spark):
    from pyspark.sql import functions as F

    texts = [
        "SELECT '" + "a" * 200_000 + "' AS x",
        'SELECT "' + "b''" * 50_000 + '"',
        "SELECT 1 /* " + "c" * 200_000 + " */",
        "-- " + "d" * 100_000 + "\nSELECT 1",
        "SELECT '" + "e" * 100_000 + "'; DROP TABLE x",
    ]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r.v for r in df.select(sql_verdict(F.col("s")).alias("v")).collect()]
    assert got == ["query", "query", "query", "query", "multiple_statements"]


def test_generation_append_mode_accumulates(spark, small):
    tables = {"raw_vendas": t.sales(spark, small), "raw_metas": t.targets(spark, small)}
    db = f"gen_append_{os.getpid()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    # Made-up requests for the test.
    first = spark.createDataFrame([(1, "linhas por produto"), (2, "um comando")], "request_id long, requisito string")
    second = spark.createDataFrame([(3, "linhas por produto")], "request_id long, requisito string")
    a = generation.requirements_to_models(spark, first, tables, EchoGenerator, db, append=True)
    assert sorted(r.request_id for r in a.collect()) == [1, 2]
    b = generation.requirements_to_models(spark, second, tables, EchoGenerator, db, append=True)
    assert [r.request_id for r in b.collect()] == [3]
    assert sorted(r.request_id for r in spark.table(f"{db}.modelos").collect()) == [1, 2, 3]
    assert spark.table(f"{db}.respostas_geradas").count() == 3


def test_flagship_as_sql_model_equals_the_dataframe_flagship(spark, small):
    from salesmart.operators.revenue import target_attainment
    from salesmart.plans.models import TARGET_ATTAINMENT_MODEL_SQL

    tables = {"raw_vendas": t.sales(spark, small), "raw_metas": t.targets(spark, small)}
    a = sorted(map(tuple, sql_model(spark, TARGET_ATTAINMENT_MODEL_SQL, tables).collect()), key=repr)
    b = sorted(map(tuple, target_attainment(t.sales(spark, small), t.targets(spark, small)).collect()), key=repr)
    assert a == b and len(a) > 0


def test_sql_model_blocks_direct_file_reads_and_substitution(spark, small):
    tables = {"raw_vendas": t.sales(spark, small), "raw_metas": t.targets(spark, small)}
    path = os.path.join(small, "metas.parquet")
    with pytest.raises(Exception):
        sql_model(spark, f"SELECT * FROM parquet.`{path}`", tables)
    spark.conf.set("salesmart.test.table", "raw_metas")
    try:
        with pytest.raises(Exception):
            sql_model(spark, "SELECT * FROM ${salesmart.test.table}", tables)
    finally:
        spark.conf.unset("salesmart.test.table")
    assert spark.conf.get("spark.sql.runSQLOnFiles", "true") == "true"
    assert spark.sql(f"SELECT COUNT(*) AS n FROM parquet.`{path}`").first().n == t.targets(spark, small).count()
