"""Session construction and lineage checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on or benefits from.  AQE re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions;
# UTC keeps day boundaries independent of the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files written by freeze() are removed by Spark once the
    # frozen data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running sums, deduplication keys, latest changes) lives
    # in RocksDB off the JVM heap, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "salesmart", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; pass
    ``conf`` to size ``spark.sql.shuffle.partitions`` and
    ``spark.sql.files.maxPartitionBytes`` for the data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned intermediate tables.

    Uses the folder the session already names (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Only a local-mode session without one
    gets a fresh private folder; a cluster session without one is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        current = tempfile.mkdtemp(prefix="salesmart-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a plan contains a nondeterministic step (random numbers, range
    partitioning) that later branches must see identically, including after
    an executor is lost and its tasks rerun.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
