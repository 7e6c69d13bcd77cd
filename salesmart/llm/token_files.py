"""Document lengths in flat token files that have no index.

A token file is a plain run of fixed-width ids in which a separator id ends each
document.  Files are read in blocks.  Each block finds its separators by one
vectorised comparison; a running maximum over the blocks of a file (a prefix scan)
then gives every block the last separator before it, which joins documents cut by a
block border.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_token_blocks(spark: SparkSession, path: str, width: int = 2, block_tokens: int = 1 << 19) -> DataFrame:
    """(file, block, last, data): consecutive blocks of all files in ``path``; ``last`` marks a file's final block.

    A task holds one whole file, so writers should roll files before they outgrow a task's memory.
    """
    size = width * block_tokens
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    blocks = F.ceil(F.col("length") / size).cast("int")
    cut = files.select(F.col("path").alias("file"), "content", blocks.alias("n"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    return cut.select("file", "block", (F.col("block") == F.col("n") - 1).alias("last"), F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("data"))


def document_lengths(blocks: DataFrame, separator: int, width: int = 2, block_tokens: int = 1 << 19) -> DataFrame:
    """One row per document: (file, document, start, n_tokens, ended).

    ``document`` counts from 0 in each file, ``start`` is the position of its first token,
    ``n_tokens`` leaves out the separator.  Two separators in a row enclose an empty document.
    Tokens after a file's last separator form a document with ``ended`` false.  Blocks with null or no data
    are skipped, as are bytes that do not fill a whole id; no blocks give no documents.
    """
    kind = {1: "<u1", 2: "<u2", 4: "<u4"}[width]

    def find(batches):
        for batch in batches:
            ends, open_ = [], []
            for block, last, data in zip(batch["block"].to_pylist(), batch["last"].to_pylist(), batch["data"]):
                ids = np.frombuffer(data.as_buffer(), kind, count=len(data.as_buffer()) // width) if data.is_valid else np.zeros(0, kind)
                found = np.flatnonzero(ids == separator) + block * block_tokens
                unfinished = bool(last and len(ids) and ids[-1] != separator)
                ends.append(np.append(found, block * block_tokens + len(ids)) if unfinished else found)
                open_.append(unfinished)
            yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], pa.array(ends, pa.list_(pa.int64())), pa.array(open_)], ["file", "block", "ends", "unfinished"])

    found = blocks.mapInArrow(find, "file string, block int, ends array<long>, unfinished boolean").where(F.size("ends") > 0)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file", "ends", "unfinished",
        F.coalesce(F.max(F.element_at("ends", -1)).over(earlier), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
    )
    each = stitched.select("file", "ends", "unfinished", "previous", "before", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("previous")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return each.select(
        "file", (F.col("before") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"),
        (~(F.col("unfinished") & (F.col("i") == F.size("ends") - 1))).alias("ended"),
    )
