"""Bitmaps of hashes that every task can hold."""

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm.membership import bitmap_of, may_hold


def test_a_bitmap_needs_few_jobs_whatever_the_partitions(spark):
    held, other = (spark.range(start, start + 3000).select(F.xxhash64("id").alias("h")) for start in (0, 10_000))
    changed = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    spark.sparkContext.setJobGroup("bitmap", "build a bitmap")
    try:
        bitmap = bitmap_of(held).value
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("bitmap"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    hashes = lambda df: np.array([r.h for r in df.collect()], np.int64)
    assert may_hold(bitmap, hashes(held)).all() and may_hold(bitmap, hashes(other)).mean() < 0.1
    assert 0 < jobs < 10
