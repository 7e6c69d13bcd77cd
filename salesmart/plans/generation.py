"""Requests in, validated and stored SQL models out.

1. build one prompt per request from the real table schemas;
2. ask the caller's generator (``mapInPandas``) for every prompt without a stored reply,
   and store prompts and replies in portions, so neither later steps nor later
   runs, replays of a stream included, ask for the same prompt again;
3. validate the replies and guard their SQL;
4. run every distinct accepted query once and store it as a described table
   named after a hash of its text, so repeated requests share one model.

Spark plans SQL text on the driver, so step 4 submits the models from there, several
at once and each in a session of its own; the loop is over distinct accepted
queries, streamed with ``toLocalIterator``, never over data rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from salesmart.functions.sql_text import sql_verdict
from salesmart.operators.prompts import Generator, build_prompts, generate
from salesmart.operators.replies import latest_accepted_model, parse_replies, reply_outcome
from salesmart.plans.models import sql_model
from salesmart.plans.store import append_table, read_table, store_table, table_exists
from salesmart.session import freeze

REPLIES_BY_PROMPT = "respostas_por_prompt"
MODELS_AT_ONCE = 4


def answer_once(
    spark: SparkSession, prompts: DataFrame, generator_factory: Callable[[], Generator],
    database: str | None = None, table: str = REPLIES_BY_PROMPT, portion: int = 1000,
) -> DataFrame:
    """(request_id, choices, chamadas) of every prompt; only prompts without a stored reply are sent.

    Equal prompts share one reply, also a broken one.  Replies are stored after every ``portion`` of
    prompts, so a stop loses no more than that.  ``chamadas`` counts the replies stored for a
    prompt: 1, or 0 for a null prompt, which is never sent.
    """
    keyed = prompts.select("request_id", "prompt", F.sha2("prompt", 256).alias("chave"))
    waiting = keyed.where("prompt is not null").groupBy("chave").agg(F.min("prompt").alias("prompt"), F.min("request_id").alias("request_id"))
    if table_exists(spark, table, database):
        waiting = waiting.join(read_table(spark, table, database).select("chave"), on="chave", how="left_anti")
    waiting = freeze(waiting)
    portions = -(-waiting.count() // portion)
    for number in range(portions):
        part = waiting.where(F.pmod(F.xxhash64("chave"), F.lit(portions)) == number)
        replies = part.join(generate(part, generator_factory), on="request_id")
        append_table(replies.select("chave", "prompt", "choices", F.current_timestamp().alias("respondido_em")), table, database)
    if not table_exists(spark, table, database):
        return keyed.select("request_id", F.lit(None).cast("array<string>").alias("choices"), F.lit(0).cast("long").alias("chamadas"))
    stored = read_table(spark, table, database).groupBy("chave").agg(
        F.min_by("choices", "respondido_em").alias("choices"), F.count(F.lit(1)).alias("chamadas")
    )
    return keyed.join(stored, on="chave", how="left").select("request_id", "choices", F.coalesce("chamadas", F.lit(0)).alias("chamadas"))


def _stamp(replies: DataFrame, attempt) -> DataFrame:
    return replies.select(
        "request_id",
        (attempt if not isinstance(attempt, int) else F.lit(attempt)).cast("int").alias("tentativa"),
        "choices",
        F.current_timestamp().alias("recebido_em"),
    )


def model_key(sql: str = "sql"):
    """Name of the table that stores a model: a hash of its SQL text."""
    return F.concat(F.lit("modelo_"), F.sha2(F.col(sql), 256))


# Classes of SQL states that blame the text of a query or the values it meets, not the cluster.
SQL_FAULTS = re.compile(r"SQLSTATE: (0A|21|22|42|P0)")


@contextmanager
def _shared_views(tables: Mapping[str, DataFrame]) -> Iterator[dict[str, str]]:
    """Views of the ``tables`` that all sessions see while in use, by table name."""
    views = {name: f"modelo_{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        df.createGlobalTempView(views[name])
    try:
        yield views
    finally:
        for name, df in tables.items():
            df.sparkSession.catalog.dropGlobalTempView(views[name])


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings but with views and settings of its own from now on."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _storable(df: DataFrame) -> DataFrame:
    """The same rows as a table can hold them: repeated column names get a number, nulls without a type become text."""
    names: list[str] = []
    for name in df.columns:
        taken, number, free = {n.lower() for n in names}, 2, name
        while free.lower() in taken:
            free, number = f"{name}_{number}", number + 1
        names.append(free)
    untyped = [n for n, f in zip(names, df.schema.fields) if isinstance(f.dataType, NullType)]
    return df.toDF(*names).withColumns({n: F.lit(None).cast("string") for n in untyped})


def run_models(
    spark: SparkSession, accepted: DataFrame, tables: Mapping[str, DataFrame], database: str | None, at_once: int = MODELS_AT_ONCE,
) -> DataFrame:
    """Run each distinct runnable SQL text once and store it; return (tabela, situacao, erro, linhas, colunas).

    Up to ``at_once`` models run at the same time, each in a session of its own.  A model whose
    SQL cannot run is ``failed`` with its error, stops no other and keeps its old table.  Any other
    error, such as a full disk, is raised.
    """
    runnable = accepted.where(sql_verdict(F.col("sql")) == "query").withColumn("tabela", model_key())
    distinct = runnable.groupBy("tabela").agg(F.min("sql").alias("sql"), F.min("explanation").alias("explanation"))
    database = database or spark.catalog.currentDatabase()

    def build(row):
        session = _own_session(spark)
        try:
            model = sql_model(session, row.sql, {name: session.table(f"global_temp.{view}") for name, view in views.items()})
            stored = store_table(_storable(model), row.tabela, row.explanation, database)
            return row.tabela, "stored", None, stored.count(), model.columns
        except (PySparkException, Py4JJavaError) as error:
            if not SQL_FAULTS.search(str(error)):
                raise
            return row.tabela, "failed", str(error), None, None

    status = []
    with _shared_views(tables) as views, ThreadPoolExecutor(max_workers=at_once) as pool:
        for rows in batched(distinct.toLocalIterator(), 16 * at_once):
            status += pool.map(build, rows)
    return spark.createDataFrame(status, "tabela string, situacao string, erro string, linhas long, colunas array<string>")


def rebuild_accepted_models(
    spark: SparkSession, requests: DataFrame, replies: DataFrame, tables: Mapping[str, DataFrame],
    database: str | None = None, at_once: int = MODELS_AT_ONCE, table: str = "modelos_atuais",
) -> DataFrame:
    """Run every request's newest usable model again on the current ``tables``, without asking the generator.

    ``table`` gets one row per request: the table of its model, the explanation given with it, and
    the error if the model failed.  Returns (request_id, tentativa, situacao, linhas, colunas), where
    ``situacao`` is ``built`` or ``failed``.
    """
    current = freeze(latest_accepted_model(requests, replies).withColumn("tabela", model_key()))
    built = F.when(F.col("situacao") == "stored", "built").otherwise(F.col("situacao")).alias("situacao")
    models = current.join(run_models(spark, current, tables, database, at_once), on="tabela")
    models = models.select("request_id", "tentativa", built, "linhas", "colunas", "tabela", "explanation", "erro")
    stored = store_table(models, table, "Modelo atual de cada pedido: tabela, explicação e erro", database)
    return stored.select("request_id", "tentativa", "situacao", "linhas", "colunas")


def _save(df: DataFrame, table: str, description: str, database: str | None, append: bool) -> DataFrame:
    return append_table(df, table, database) if append else store_table(df, table, description, database)


def _models_of(spark: SparkSession, replies: DataFrame, tables: Mapping[str, DataFrame], database: str | None) -> tuple[DataFrame, DataFrame]:
    """The model of each reply, and the status of all models run."""
    accepted = parse_replies(replies)
    status = run_models(spark, accepted, tables, database)
    per_request = replies.select("request_id", reply_outcome().alias("desfecho")).join(
        accepted.select("request_id", sql_verdict(F.col("sql")).alias("verdict"), model_key().alias("tabela")),
        on="request_id",
        how="left",
    )
    out = per_request.join(status, on="tabela", how="left").select(
        "request_id", "desfecho", "verdict", F.when(F.col("verdict") == "query", F.col("tabela")).alias("tabela"), "situacao"
    )
    return out, status


def models_of_requests(
    spark: SparkSession, requests: DataFrame, tables: Mapping[str, DataFrame], generator_factory: Callable[[], Generator], database: str | None = None,
) -> DataFrame:
    """One row per request as in :func:`requirements_to_models`; running it again with the same requests changes nothing."""
    prompts = build_prompts(requests, {name: df.schema for name, df in tables.items()})
    replies = freeze(_stamp(answer_once(spark, prompts, generator_factory, database), 1))
    return _models_of(spark, replies, tables, database)[0]


def requirements_to_models(
    spark: SparkSession,
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    generator_factory: Callable[[], Generator],
    database: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Generate, validate and store a model per request; return one row per request of this run.

    Columns: request_id, desfecho (reply outcome), verdict (SQL guard, for
    accepted replies), tabela (model table) and situacao (stored / failed).
    The replies, run status and request-to-model tables are replaced, or with
    ``append`` extended by this run's rows.
    """
    prompts = build_prompts(requests, {name: df.schema for name, df in tables.items()})
    fresh = _stamp(answer_once(spark, prompts, generator_factory, database), 1)
    if append:
        fresh = store_table(fresh, "respostas_geradas_lote", "Respostas do gerador deste lote", database)
        _save(fresh, "respostas_geradas", "Respostas do gerador", database, append)
        replies = fresh
    else:
        replies = store_table(fresh, "respostas_geradas", "Respostas do gerador", database)
    out, status = _models_of(spark, replies, tables, database)
    _save(status, "modelos_execucao", "Execução dos modelos", database, append)
    if append:
        current = store_table(out, "modelos_lote", "Modelos dos pedidos deste lote", database)
        _save(current, "modelos", "Modelo gerado para cada pedido", database, append)
        return current
    return store_table(out, "modelos", "Modelo gerado para cada pedido", database)


# Added to the prompt of a request asked again, so the generator knows why.
RETRY_NOTE = "\n\nA resposta anterior foi recusada ({reason}). Responda de novo seguindo as regras acima."


def _status(replies: DataFrame) -> DataFrame:
    """Per request: whether any reply is accepted with runnable SQL, the last attempt and its reason."""
    v = reply_outcome()
    parsed = F.try_variant_get(F.try_parse_json(F.try_element_at("choices", F.lit(1))), "$.sql", "string")
    reason = F.when(v != "accepted", v).otherwise(sql_verdict(parsed))
    scored = replies.select("request_id", "tentativa", reason.alias("_reason"))
    return scored.groupBy("request_id").agg(
        F.bool_or(F.col("_reason") == "query").alias("_ok"),
        F.max(F.struct("tentativa", "_reason")).alias("_last"),
    )


def regenerate_rejected(
    spark: SparkSession,
    requests: DataFrame,
    replies: DataFrame,
    tables: Mapping[str, DataFrame],
    generator_factory: Callable[[], Generator],
    rounds: int = 2,
    database: str | None = None,
    table: str = "respostas_regeneradas",
) -> DataFrame:
    """Ask again, up to ``rounds`` times, for requests whose every reply was rejected or refused.

    Each round's replies are stored in ``table`` before they are read, and a later run
    starts from those already there, so settled requests are not asked again.  The
    result is all replies (old and new) with their outcome and SQL verdict.
    """
    schemas = {name: df.schema for name, df in tables.items()}
    current = replies.select("request_id", "tentativa", "choices", "recebido_em")
    if table_exists(spark, table, database):
        current = current.unionByName(read_table(spark, table, database).select(*current.columns))
    known = requests.select("request_id", "requisito")
    for _ in range(rounds):
        status = _status(current)
        pending = status.where(~F.col("_ok")).join(known, on="request_id", how="inner")
        if pending.isEmpty():
            break
        note = F.format_string(RETRY_NOTE.replace("{reason}", "%s"), F.col("_last._reason"))
        prompts = build_prompts(pending.select("request_id", F.concat(F.col("requisito"), note).alias("requisito")), schemas)
        attempts = pending.select("request_id", (F.col("_last.tentativa") + 1).alias("_next"))
        fresh = generate(prompts, generator_factory).join(attempts, on="request_id")
        stored = append_table(_stamp(fresh, F.col("_next")), table, database)
        current = replies.select(*current.columns).unionByName(stored.select(*current.columns))
    v = reply_outcome()
    parsed = F.try_variant_get(F.try_parse_json(F.try_element_at("choices", F.lit(1))), "$.sql", "string")
    return current.select(
        "request_id", "tentativa", v.alias("desfecho"), F.when(v == "accepted", sql_verdict(parsed)).alias("verdict")
    )
