"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of ``ARCS`` arcs, and a
document belongs to the first point clockwise of its hash.  No shard takes more
than its even part of the documents: what overflows a full shard continues
clockwise to points of shards that still have room.  Only overflowing documents
leave the shard their hash names, so adding a shard moves few of the others.

All decisions are made on one count per arc, a table of fixed size.  A
document's place follows from its number within its arc, so the only work on
whole data is one thin window per arc.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.session import freeze
from salesmart.sources.tables import read_table

# Arcs of the ring; per-arc tables have this many rows at every data size.
ARCS = 1 << 16


def ring(spark: SparkSession, shards: int, points: int) -> DataFrame:
    """(arc, shard): the shard owning the first virtual node clockwise of each arc, at or after it."""
    # A node's place depends on its shard and number alone, so it stays when shards are added.
    node = (F.col("id") % shards).cast("int"), F.floor(F.col("id") / shards)
    nodes = spark.range(shards * points).select(node[0].alias("shard"), F.pmod(F.xxhash64(F.lit("node"), *node), F.lit(ARCS)).cast("int").alias("arc"))
    owners = nodes.groupBy("arc").agg(F.min("shard").alias("shard"))
    arcs = spark.range(ARCS).select(F.col("id").cast("int").alias("arc")).join(owners, "arc", "left")
    following = F.last("shard", ignorenulls=True).over(Window.orderBy(F.desc("arc")))
    # Past the last node the ring closes at the first one.
    first = F.broadcast(owners.agg(F.min_by("shard", "arc").alias("first")))
    return arcs.select("arc", following.alias("shard")).join(first, how="inner").select("arc", F.coalesce("shard", "first").alias("shard"))


def _until(column: str, order: Window) -> F.Column:
    """Running sum of ``column`` before the current row."""
    return F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def places(counts: DataFrame, shards: int, points: int) -> DataFrame:
    """Where the documents of each arc go, as runs of consecutive numbers within the arc.

    ``counts`` is (arc, n).  Returns (arc, runs) with ``runs`` an array of
    (start, shard, slot) sorted by ``start``: document number ``i`` of the arc takes slot
    ``slot + i - start`` of ``shard``, for the last run starting at or before ``i``.
    """
    spark = counts.sparkSession
    total = Window.partitionBy()
    loads = ring(spark, shards, points).join(counts, "arc", "left").select("arc", "shard", F.coalesce("n", F.lit(0)).alias("n"))
    # Even parts: the first (total mod shards) shards hold one more.
    everything = F.sum("n").over(total)
    room = F.floor(everything / shards) + (F.col("shard") < everything % shards).cast("long")
    in_shard = Window.partitionBy("shard").orderBy("arc")
    loads = loads.select("*", room.alias("room"), _until("n", in_shard).alias("before"))
    loads = loads.select("*", F.greatest(F.lit(0), F.least("n", F.col("room") - F.col("before"))).alias("kept"))
    loads = freeze(loads.select("*", (F.col("n") - F.col("kept")).alias("over")))

    # Shards with room left offer it at the arcs of their virtual nodes, in even parts.
    per_shard = Window.partitionBy("shard")
    offered = F.greatest(F.lit(0), F.col("room") - F.sum("n").over(per_shard))
    nth, arcs = F.row_number().over(in_shard) - 1, F.count("*").over(per_shard)
    loads = loads.select("*", (F.floor(offered * (nth + 1) / arcs) - F.floor(offered * nth / arcs)).alias("free"))
    # A shard without any arc offers its room at the ring's start.
    missing = spark.range(shards).select(F.col("id").cast("int").alias("shard")).join(loads.select("shard").distinct(), "shard", "left_anti")
    everything = loads.agg(F.sum("n").alias("t"))
    spare = missing.join(F.broadcast(everything), how="inner").select(
        F.lit(0).alias("arc"), "shard", (F.floor(F.col("t") / shards) + (F.col("shard") < F.col("t") % shards).cast("long")).alias("free"), F.lit(0).cast("long").alias("taken")
    )
    free = loads.select("arc", "shard", "free", F.least("room", F.sum("n").over(per_shard)).alias("taken")).unionByName(spare)

    # Walk clockwise from the arc after which overflow never runs out of takers behind it.
    balance = loads.groupBy("arc").agg(F.sum("over").alias("o")).join(free.groupBy("arc").agg(F.sum("free").alias("f")), "arc")
    balance = balance.select("arc", F.sum(F.col("o") - F.col("f")).over(Window.orderBy("arc")).alias("level"))
    cut = F.broadcast(balance.agg(F.max_by("arc", F.struct(-F.col("level"), "arc")).alias("cut")))
    lap = F.pmod(F.col("arc") - F.col("cut") - 1, F.lit(ARCS)).alias("lap")

    leaving = loads.where("over > 0").join(cut, how="inner").select("arc", "kept", "over", lap)
    leaving = leaving.select("arc", "kept", "over", _until("over", Window.orderBy("lap")).alias("at"))
    taking = free.where("free > 0").join(cut, how="inner").select("shard", "free", "taken", "arc", lap)
    taking = taking.select(
        "shard", _until("free", Window.orderBy("lap", "shard")).alias("at"),
        (F.col("taken") + _until("free", Window.partitionBy("shard").orderBy("lap"))).alias("slot"),
    )
    # The n-th overflowing document takes the n-th free place; a run ends where either side changes.
    starts = leaving.select("at", F.struct("arc", "kept", "at", "over").alias("source"), F.lit(None).cast("struct<shard:int,at:long,slot:long>").alias("goal"))
    ends = taking.select("at", F.lit(None).cast(starts.schema["source"].dataType).alias("source"), F.struct("shard", "at", "slot").cast("struct<shard:int,at:long,slot:long>").alias("goal"))
    steps = starts.unionByName(ends).groupBy("at").agg(F.max("source").alias("source"), F.max("goal").alias("goal"))
    so_far = Window.orderBy("at")
    steps = steps.select("at", F.last("source", True).over(so_far).alias("s"), F.last("goal", True).over(so_far).alias("g"))
    moved = steps.where(F.col("at") < F.col("s.at") + F.col("s.over")).select(
        "s.arc", (F.col("s.kept") + F.col("at") - F.col("s.at")).alias("start"), F.col("g.shard").alias("shard"), (F.col("g.slot") + F.col("at") - F.col("g.at")).alias("slot")
    )
    stayed = loads.where("kept > 0").select("arc", F.lit(0).cast("long").alias("start"), "shard", F.col("before").alias("slot"))
    runs = stayed.unionByName(moved).groupBy("arc")
    return runs.agg(F.sort_array(F.collect_list(F.struct("start", "shard", "slot"))).alias("runs"))


def shard_documents(df: DataFrame, shards: int = 40, points: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document a shard and a slot; shard sizes in rows differ by at most one.

    Returns (doc_id, size, text_crc32, law, shard, slot, grown_shard).  ``size`` is the
    UTF-8 length of the text plus 16; a null text counts as no bytes.  ``law`` is
    ``rows``: row counts are balanced exactly, so ``grown_shard`` (where the row
    would go with one more shard, if its id alone decided) is null.  Slots of a
    shard run from 0 without gaps.  Rows with a null id and repeated rows are
    placed like all others; an empty table gives an empty result.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    docs = df.select(
        F.col(id_col).alias("doc_id"), (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(id_col), F.lit(ARCS)).cast("int").alias("arc"),
    )
    # At most ARCS rows, whatever the number of documents.
    plan = F.broadcast(places(docs.groupBy("arc").agg(F.count("*").alias("n")), shards, points))
    number = F.row_number().over(Window.partitionBy("arc").orderBy("doc_id", "text_crc32", "size")) - 1
    placed = docs.withColumn("number", number.cast("long")).join(plan, "arc")
    run = F.element_at(F.filter("runs", lambda r: r["start"] <= F.col("number")), -1)
    placed = placed.withColumn("run", run)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("run.shard").alias("shard"),
        (F.col("run.slot") + F.col("number") - F.col("run.start")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of the stored documents."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
