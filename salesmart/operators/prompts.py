"""Prompts for the text generator and the batch generation step.

The prompt carries the request verbatim, the real schemas of the raw tables
(read from the tables themselves, so it never disagrees with what is
stored) and the reply rules.  Generation runs in ``mapInPandas``: each task
builds one generator from the caller's factory and sends its prompts, so the
number of concurrent calls is bounded by the number of partitions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROMPT_HEAD = (
    "Tarefa: escrever uma única consulta em Spark SQL (somente SELECT ou WITH) que atenda ao pedido abaixo.\n"
    "Pedido:\n"
)


def schema_text(tables: Mapping[str, T.StructType]) -> str:
    """One line per table: name(column type, ...), with the stored Spark types."""
    lines = []
    for name, schema in tables.items():
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        lines.append(f"- {name}({cols})")
    return "\n".join(lines)


def prompt_tail(tables: Mapping[str, T.StructType]) -> str:
    return (
        "\n\nTabelas disponíveis:\n"
        + schema_text(tables)
        + "\n\nResponda somente com um objeto JSON com dois campos de texto: "
        '"sql" (a consulta em Spark SQL) e "explanation" (o comentário, em português, que a tabela criada pela consulta vai receber). '
        "Não use blocos de código Markdown (```) nem texto fora do objeto JSON."
    )


def build_prompts(requests: DataFrame, tables: Mapping[str, T.StructType]) -> DataFrame:
    """(request_id, prompt); the prompt is null when the request text is null."""
    return requests.select(
        "request_id",
        F.concat(F.lit(PROMPT_HEAD), F.col("requisito"), F.lit(prompt_tail(tables))).alias("prompt"),
    )


# A generator takes a prompt and returns its list of candidate replies.
Generator = Callable[[str], Sequence[str | None] | None]


def generate(prompts: DataFrame, generator_factory: Callable[[], Generator], tasks: int | None = None) -> DataFrame:
    """(request_id, choices) for every prompt; a null prompt is not sent and gets null choices.

    Prompts are spread over ``tasks`` tasks, each with its own generator and one call at a
    time; by default as many as the cluster runs at once.

    Calls have side effects (cost, rate limits): store the result before
    reading it twice, since every action on this DataFrame calls the
    generator again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gen = generator_factory()
        for pdf in batches:
            out = []
            for prompt in pdf["prompt"]:
                if prompt is None or (isinstance(prompt, float) and pd.isna(prompt)):
                    out.append(None)
                else:
                    choices = gen(prompt)
                    out.append(None if choices is None else list(choices))
            yield pd.DataFrame({"request_id": pdf["request_id"], "choices": out})

    spread = prompts.select("request_id", "prompt").repartition(tasks or prompts.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, "request_id long, choices array<string>")


def reply_json(sql: str, explanation: str) -> str:
    """A well-formed reply choice."""
    return json.dumps({"sql": sql, "explanation": explanation}, ensure_ascii=False)
