"""Broadcasting a small side only behind a check of its size.

Per-file and per-block tables of a landing load are small compared with the
lines, but Spark cannot tell their size before they are computed.  These helpers
measure (or bound) it and broadcast the table when it is within the session's own
``spark.sql.autoBroadcastJoinThreshold``; otherwise the join is left to Spark, whose
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
# Per-row overhead assumed on top of the measured values.
ROW_OVERHEAD_BYTES = 32


def size_in_bytes(text: str, default: int) -> int:
    """A Spark size setting such as '4194304', '4m' or '8MB' in bytes."""
    m = re.fullmatch(r"\s*(\d+)\s*([kmgt]?)b?\s*", str(text).lower())
    return int(m.group(1)) * _UNITS[m.group(2)] if m else default


def measured_bytes(small: DataFrame) -> int:
    """Size of ``small`` as the length of its rows in JSON plus a per-row overhead.

    Runs one aggregation over ``small``; persist it first when it is not cheap.
    """
    row = small.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.length(F.to_json(F.struct(*small.columns)))), F.lit(0)).alias("b"),
    ).first()
    return int(row.b) + ROW_OVERHEAD_BYTES * int(row.n)


def broadcast_if_within(small: DataFrame, size_bytes: int) -> DataFrame:
    """``small`` with a broadcast hint when ``size_bytes`` is within the session's threshold, else unchanged."""
    limit = size_in_bytes(small.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold"), -1)
    return F.broadcast(small) if size_bytes <= limit else small


def broadcast_if_small(small: DataFrame) -> DataFrame:
    """Measure ``small`` and hint a broadcast when it fits within the session's threshold."""
    return broadcast_if_within(small, measured_bytes(small))
