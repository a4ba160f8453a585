"""Broadcast a join side only after checking its size.

A side whose size does not grow with the fleet (a per-cycle table, a list of
hot series) is cheap to send to every task, but "does not grow" is a claim:
the row count is checked first, and above the limit the join stays a shuffle
join chosen by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_ROWS_CONF = "spark.fleetlife.broadcastRows"


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    limit = max_rows
    if limit is None:
        configured = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
        limit = int(configured) if configured else DEFAULT_BROADCAST_ROWS
    over = df.limit(limit + 1).count() > limit
    return df if over else F.broadcast(df)
