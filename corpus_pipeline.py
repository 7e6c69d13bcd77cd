"""From raw documents to packed training sequences: quality, language, repeated lines, near-duplicates, packing.

Every stage is a function of (spark, docs, tables_dir).  ``run`` applies them in
order to the stored documents, writing each result as a table and reading it for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import jaccard, language, lines, packing, resampling
from salesmart.session import checkpoint_dir, freeze
from salesmart.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Share of its words that a language must be known to have; held-out texts of learned languages
# have over 0.6, and 95 % of texts in other languages have less than this.
FAMILIAR = 0.55
SHARED_BY = 10  # documents that make a line a repeated one


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled good."""
    scored = resampling.resample(docs.select(*COLUMNS), read_table(spark, tables_dir, "labels"))
    return scored.where("kept").select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the learned languages; ``lang`` is filled in where it was missing."""
    langs, model = language.learn_from_documents(docs)
    found = language.identify(docs.select(*COLUMNS), langs, model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5) & (F.col("familiar") >= FAMILIAR))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def _line_counts(docs: DataFrame) -> DataFrame:
    """(key, docs) of all lines, where a group of copies or near-duplicates counts as one document.

    Only documents with a line that enough distinct texts share are grouped; no other line can be frequent.
    """
    counts = freeze(lines.line_counts(docs.select("text").distinct()))
    named = docs.select(F.md5("text").alias("copy"), F.col("text").alias("whole"), "text")
    sharing = freeze(lines.drop_frequent_lines(named, min_docs=SHARED_BY, keep_text=False, counts=counts).where("n_dropped > 0").select("copy", "whole"))
    groups = jaccard.near_duplicates(sharing, "copy", "whole").select(F.col("doc_id").alias("id"), "component_id").distinct()
    held = lines.document_lines(sharing, "copy", "whole").distinct().join(groups, "id").select("key", "component_id").distinct()
    grouped = held.groupBy("key").agg(F.count("*").alias("groups"))
    return freeze(counts.join(grouped, "key", "left").select("key", F.when(F.col("docs") < SHARED_BY, F.col("docs")).otherwise(F.col("groups")).alias("docs")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; those left without text go.

    Copies and near-duplicates of one document count once, so they keep the lines that only
    they share and reach the next stage whole.
    """
    kept = lines.drop_frequent_lines(docs.select(*COLUMNS), min_docs=SHARED_BY, counts=_line_counts(docs)).where(F.col("text").rlike(r"(?U)\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Null ids come last; rows with the same id, or without one, are told apart by their text,
    and of those with the same text one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.md5("text").alias("copy"))
    named = docs.select(*COLUMNS, row.alias("row"))
    first = jaccard.near_duplicates(named, "row").where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    return named.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all remaining documents in training sequences."""
    return packing.pack(packing.measured(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of the stored documents; each stage's table is kept in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
