"""Requests for SQL models and the text generator's replies.

A reply is accepted when its list of choices is non-empty and the *first*
choice is text holding one JSON object whose ``sql`` and ``explanation`` are
both JSON strings (empty strings and extra keys are fine).  Otherwise the
reason is ``no_choices`` (null or empty list), ``no_content`` (null first
choice) or ``invalid_contract``.  Validation uses Spark's variant type, so a
number is never silently read as a string and Markdown-fenced JSON fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.sql_text import sql_verdict
from salesmart.operators.audit import utc_date

ACCEPTED = "accepted"


def first_choice(choices: str | Column = "choices") -> Column:
    c = F.col(choices) if isinstance(choices, str) else choices
    return F.try_element_at(c, F.lit(1))


def _reply_json(choices: str | Column = "choices") -> Column:
    """The first choice as a variant; null unless the text is exactly one JSON value.

    The JSON reader stops after the first value and ignores what follows it.  So the
    text is read as the first element of a list that ends with the text's digest: the
    digest is only found in second place when nothing else stands in between.
    """
    text = first_choice(choices)
    digest = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest, F.try_variant_get(pair, "$[0]", "variant"))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING", F.lit(False))


def reply_outcome(choices: str | Column = "choices") -> Column:
    """'accepted', 'no_choices', 'no_content' or 'invalid_contract'."""
    c = F.col(choices) if isinstance(choices, str) else choices
    v = _reply_json(c)
    valid = (
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
        & _is_string(v, "$.sql")
        & _is_string(v, "$.explanation")
    )
    return (
        F.when(c.isNull() | (F.size(c) == 0), F.lit("no_choices"))
        .when(first_choice(c).isNull(), F.lit("no_content"))
        .when(valid, F.lit(ACCEPTED))
        .otherwise(F.lit("invalid_contract"))
    )


def with_outcome(replies: DataFrame) -> DataFrame:
    return replies.withColumn("desfecho", reply_outcome())


def parse_replies(replies: DataFrame, *more: str) -> DataFrame:
    """Accepted replies with the decoded ``sql`` and ``explanation`` and the columns ``more`` (one row per input row)."""
    v = _reply_json()
    return with_outcome(replies).where(F.col("desfecho") == ACCEPTED).select(
        "request_id",
        "tentativa",
        F.try_variant_get(v, "$.sql", "string").alias("sql"),
        F.try_variant_get(v, "$.explanation", "string").alias("explanation"),
        *more,
    )


def reject_replies(replies: DataFrame) -> DataFrame:
    """Replies that are not accepted, with the reason (exact complement of :func:`parse_replies`)."""
    return with_outcome(replies).where(F.col("desfecho") != ACCEPTED).select(
        "request_id", "tentativa", F.col("desfecho").alias("reason")
    )


def reply_outcomes_by_day(replies: DataFrame) -> DataFrame:
    """Replies per UTC arrival day and outcome, repeated deliveries counted each time."""
    return (
        with_outcome(replies)
        .groupBy(utc_date("recebido_em").alias("dia"), "desfecho")
        .agg(F.count(F.lit(1)).alias("respostas"))
    )


def guard_model_sql(replies: DataFrame) -> DataFrame:
    """For every accepted reply: may its SQL run ('query') or why not."""
    return parse_replies(replies).select("request_id", "tentativa", sql_verdict(F.col("sql")).alias("verdict"))


def latest_accepted_model(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per known request, the highest attempt whose reply is accepted and whose SQL may run.

    ``max`` over a struct led by the attempt number is a plain aggregation
    (map-side combined); repeated deliveries of one attempt are identical, so
    they collapse.
    """
    runnable = parse_replies(replies).where(sql_verdict(F.col("sql")) == "query")
    best = runnable.groupBy("request_id").agg(F.max(F.struct("tentativa", "sql", "explanation")).alias("_m"))
    known = requests.select("request_id")
    return best.join(known, on="request_id", how="left_semi").select(
        "request_id", "_m.tentativa", "_m.sql", "_m.explanation"
    )


def share_accepted_models(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """The model that serves each request: its own, else the newest of an equal request, else none.

    Requests are equal when their texts match after lower-casing, trimming and
    making white-space runs one space; null and blank texts equal nothing.
    """
    runnable = parse_replies(replies, "recebido_em").where(sql_verdict(F.col("sql")) == "query")
    own = runnable.groupBy("request_id").agg(F.max(F.struct("tentativa", "recebido_em", "sql", "explanation")).alias("own"))
    text = F.btrim(F.regexp_replace(F.lower("requisito"), r"\s+", " "))
    asked = requests.select("request_id", F.when(text != "", text).alias("pedido")).join(own, on="request_id", how="left")
    newest = F.max(F.struct("own.recebido_em", "request_id", "own.sql", "own.explanation")).alias("shared")
    models = asked.where(F.col("own").isNotNull() & F.col("pedido").isNotNull()).groupBy("pedido").agg(newest)
    has_own = F.col("own").isNotNull()
    return asked.join(models, on="pedido", how="left").select(
        "request_id",
        F.when(has_own, "own").when(F.col("shared").isNotNull(), "shared").otherwise("none").alias("fonte"),
        F.when(has_own, F.col("request_id")).otherwise(F.col("shared.request_id")).alias("origem_id"),
        F.when(has_own, F.col("own.sql")).otherwise(F.col("shared.sql")).alias("sql"),
        F.when(has_own, F.col("own.explanation")).otherwise(F.col("shared.explanation")).alias("explanation"),
    )


def repeated_requirements(requests: DataFrame) -> DataFrame:
    """Request texts asked two or more times (exact text), with their ids in order."""
    return (
        requests.where(F.col("requisito").isNotNull())
        .groupBy("requisito")
        .agg(F.count(F.lit(1)).alias("pedidos"), F.array_sort(F.collect_list("request_id")).alias("request_ids"))
        .where(F.col("pedidos") >= 2)
    )


_OUTCOME_SQL = """
CASE WHEN choices IS NULL OR len(choices) = 0 THEN 'no_choices'
     WHEN choices[1] IS NULL THEN 'no_content'
     WHEN CASE WHEN json_valid(choices[1]) THEN json_type(choices[1]) = 'OBJECT'
               AND coalesce(json_type(choices[1], '$.sql') = 'VARCHAR', false)
               AND coalesce(json_type(choices[1], '$.explanation') = 'VARCHAR', false) ELSE false END
     THEN 'accepted' ELSE 'invalid_contract' END
"""

PARSE_REPLIES_SQL = f"""
SELECT request_id, tentativa, json_extract_string(choices[1], '$.sql') AS sql,
       json_extract_string(choices[1], '$.explanation') AS explanation
FROM respostas WHERE ({_OUTCOME_SQL}) = 'accepted'
"""

REJECT_REPLIES_SQL = f"""
SELECT request_id, tentativa, ({_OUTCOME_SQL}) AS reason FROM respostas WHERE ({_OUTCOME_SQL}) <> 'accepted'
"""

REPLY_OUTCOMES_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', recebido_em) AS DATE) AS dia, ({_OUTCOME_SQL}) AS desfecho, COUNT(*) AS respostas
FROM respostas GROUP BY 1, 2
"""

DISTINCT_REPLY_OUTCOMES_SQL = f"""
SELECT DISTINCT request_id, tentativa, ({_OUTCOME_SQL}) AS desfecho FROM respostas
"""

REPEATED_REQUIREMENTS_SQL = """
SELECT requisito, COUNT(*) AS pedidos, list_sort(list(request_id)) AS request_ids
FROM requisitos WHERE requisito IS NOT NULL GROUP BY requisito HAVING COUNT(*) >= 2
"""

# The SQL-text rules in DuckDB: quoted literals are kept (quotes doubled
# inside these string literals), comments removed, then trim, one trailing
# semicolon dropped, trim; a semicolon left outside literals means several
# statements.
_DUCK_LITERAL = (
    "(''(?:[^''\\\\]|\\\\[\\s\\S]|'''')*''"
    + '|"(?:[^"\\\\]|\\\\[\\s\\S]|"")*"'
    + "|`(?:[^`]|``)*`)"
)
_DUCK_CLEAN = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(sql, '"
    + _DUCK_LITERAL
    + "|--[^\\n]*|/\\*[\\s\\S]*?(?:\\*/|$)', '\\1', 'g'), '^\\s+|\\s+$', '', 'g'), ';$', ''), '^\\s+|\\s+$', '', 'g')"
)
_VERDICT_SQL = f"""
CASE WHEN sql IS NULL OR {_DUCK_CLEAN} = '' THEN 'empty'
     WHEN strpos(regexp_replace({_DUCK_CLEAN}, '{_DUCK_LITERAL}', '', 'g'), ';') > 0 THEN 'multiple_statements'
     WHEN regexp_matches({_DUCK_CLEAN}, '(?i)^(select|with)\\b') THEN 'query'
     ELSE 'not_a_query' END
"""

GUARD_MODEL_SQL_SQL = f"""
WITH p AS ({PARSE_REPLIES_SQL})
SELECT request_id, tentativa, {_VERDICT_SQL} AS verdict FROM p
"""

LATEST_ACCEPTED_MODEL_SQL = f"""
WITH p AS ({PARSE_REPLIES_SQL}),
q AS (SELECT DISTINCT request_id, tentativa, sql, explanation FROM p
      WHERE {_VERDICT_SQL} = 'query' AND request_id IN (SELECT request_id FROM requisitos))
SELECT request_id, tentativa, sql, explanation FROM q
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tentativa DESC, sql DESC, explanation DESC) = 1
"""

SHARE_ACCEPTED_MODELS_SQL = f"""
WITH m AS ({LATEST_ACCEPTED_MODEL_SQL}),
a AS (SELECT DISTINCT request_id, tentativa, recebido_em FROM respostas),
q AS (SELECT r.request_id, nullif(trim(regexp_replace(lower(r.requisito), '\\s+', ' ', 'g')), '') AS pedido,
             m.request_id IS NOT NULL AS has_own, m.sql, m.explanation, a.recebido_em
      FROM requisitos r LEFT JOIN m ON m.request_id = r.request_id
      LEFT JOIN a ON a.request_id = m.request_id AND a.tentativa = m.tentativa),
b AS (SELECT * FROM q WHERE has_own AND pedido IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pedido ORDER BY recebido_em DESC, request_id DESC) = 1)
SELECT q.request_id, CASE WHEN q.has_own THEN 'own' WHEN b.request_id IS NOT NULL THEN 'shared' ELSE 'none' END AS fonte,
       CASE WHEN q.has_own THEN q.request_id ELSE b.request_id END AS origem_id,
       CASE WHEN q.has_own THEN q.sql ELSE b.sql END AS sql,
       CASE WHEN q.has_own THEN q.explanation ELSE b.explanation END AS explanation
FROM q LEFT JOIN b ON b.pedido = q.pedido
"""
