"""Window columns over each series, safe against one enormous series.

A series is ``(engine_id, dataset_split)`` ordered by ``cycle``.  Row-frame
windows need a series' rows in order, which Spark does inside one task per
window partition.  Ordinary series (a few hundred cycles) take that path with
a single exchange: readings are hash-partitioned by series once, the latest
version of each key is kept with a ranking window, and every feature window
reuses the same exchange and sort.

A series bigger than ``max_series_rows`` ("hot") would make one straggler
task, so its rows take a split path instead:

1. copies of a key are combined map-side (``max_by`` aggregate);
2. each row gets its exact position in the series from per-bucket row
   numbers plus a running sum of bucket sizes;
3. positions are cut into chunks of ``chunk_rows``; the last ``lookback``
   rows of each chunk are also sent to the next chunk as read-only context;
4. windows run per (series, chunk) and the context rows are dropped.

Frames count rows, so the context makes each chunk's results identical to
the whole-series window.  Series-wide values (the last cycle) come from an
aggregate joined back, which is broadcast because the number of hot series is
counted first and bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlife.config import GRAIN, SERIES_KEYS
from fleetlife.operators.dedupe import latest_by

DEFAULT_MAX_SERIES_ROWS = 2_000_000
DEFAULT_CHUNK_ROWS = 1_000_000
DEFAULT_BUCKET_CYCLES = 1_000_000
# Hot-series key lists up to this many rows are broadcast; beyond it they join by shuffle.
HOT_BROADCAST_LIMIT = 200_000

MAX_SERIES_ROWS_CONF = "spark.fleetlife.maxSeriesRows"
CHUNK_ROWS_CONF = "spark.fleetlife.seriesChunkRows"

ColumnsFn = Callable[[WindowSpec], Sequence[Column]]


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def series_window(*extra: str) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS, *extra).orderBy("cycle")


def split_hot_series(df: DataFrame, max_series_rows: int):
    """Split rows into (ordinary, hot, hot_count); ``hot`` is None when no series is hot.

    Series sizes come from a key-only aggregate; the hot list has at most
    rows / max_series_rows entries and is broadcast only under a checked limit.
    """
    sizes = df.groupBy(*SERIES_KEYS).count()
    hot = (sizes.where(F.col("count") > max_series_rows)
           .select(*SERIES_KEYS, F.lit(True).alias("_hot")))
    n_hot = hot.count()
    if n_hot == 0:
        return df, None, 0
    side = F.broadcast(hot) if n_hot <= HOT_BROADCAST_LIMIT else hot
    flagged = df.join(side, list(SERIES_KEYS), "left")
    ordinary = flagged.where(F.col("_hot").isNull()).drop("_hot")
    hot_rows = flagged.where(F.col("_hot")).drop("_hot")
    return ordinary, hot_rows, n_hot


def _ordinary_frames(df: DataFrame, columns: ColumnsFn, keep: Sequence[str],
                     with_max_cycle: bool) -> DataFrame:
    by_key = Window.partitionBy(*SERIES_KEYS, "cycle").orderBy(F.col("ingested_at").desc())
    w = series_window()
    latest = (df.repartition(*SERIES_KEYS)
              .withColumn("_rn", F.row_number().over(by_key))
              .where(F.col("_rn") == 1))
    out = [*GRAIN, *keep, *columns(w)]
    if with_max_cycle:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        out.append(F.max("cycle").over(whole).alias("max_cycle"))
    return latest.select(*out)


def _hot_frames(df: DataFrame, columns: ColumnsFn, keep: Sequence[str], lookback: int,
                with_max_cycle: bool, chunk_rows: int, bucket_cycles: int,
                broadcast_ok: bool) -> DataFrame:
    if lookback >= chunk_rows:
        raise ValueError("chunk_rows must exceed the window lookback")
    latest = latest_by(df, GRAIN, ["ingested_at"])
    latest = latest.withColumn("_bucket", F.floor(F.col("cycle") / F.lit(bucket_cycles)))
    in_bucket = Window.partitionBy(*SERIES_KEYS, "_bucket").orderBy("cycle")
    ranked = latest.withColumn("_rn", F.row_number().over(in_bucket) - 1)
    sizes = latest.groupBy(*SERIES_KEYS, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*SERIES_KEYS).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*SERIES_KEYS, "_bucket",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    placed = (ranked.join(starts, [*SERIES_KEYS, "_bucket"])
              .withColumn("_pos", F.col("_start") + F.col("_rn")))
    home = F.floor(F.col("_pos") / F.lit(chunk_rows))
    is_tail = F.pmod(F.col("_pos"), F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
    chunked = (placed
               .withColumn("_home", home)
               .withColumn("_chunk", F.explode(
                   F.when(is_tail, F.array(home, home + 1)).otherwise(F.array(home))))
               .withColumn("_context", F.col("_chunk") != F.col("_home")))
    w = series_window("_chunk")
    out = [*GRAIN, *keep, *columns(w)]
    result = (chunked.select(*out, "_context")
              .where(~F.col("_context")).drop("_context"))
    if with_max_cycle:
        last = latest.groupBy(*SERIES_KEYS).agg(F.max("cycle").alias("max_cycle"))
        last = F.broadcast(last) if broadcast_ok else last
        result = result.join(last, list(SERIES_KEYS))
    return result


def series_frames(raw: DataFrame, columns: ColumnsFn, lookback: int,
                  keep: Sequence[str] = (), with_max_cycle: bool = False,
                  max_series_rows: int | None = None, chunk_rows: int | None = None,
                  bucket_cycles: int = DEFAULT_BUCKET_CYCLES) -> DataFrame:
    """Latest version of each reading with per-series window columns.

    ``columns(w)`` builds the window columns from ``w``, a spec partitioned by
    series (and by chunk on the split path) and ordered by cycle; no frame may
    reach further back than ``lookback`` rows or look ahead.  Output: the
    grain, ``keep`` columns as stored, the window columns and optionally
    ``max_cycle``, the series' last cycle.
    """
    max_rows = max_series_rows or _conf_int(raw, MAX_SERIES_ROWS_CONF, DEFAULT_MAX_SERIES_ROWS)
    chunk = chunk_rows or _conf_int(raw, CHUNK_ROWS_CONF, DEFAULT_CHUNK_ROWS)
    needed = list(dict.fromkeys([*GRAIN, *keep, "ingested_at"]))
    src = raw.select(*needed)
    ordinary, hot, n_hot = split_hot_series(src, max_rows)
    result = _ordinary_frames(ordinary, columns, keep, with_max_cycle)
    if hot is not None:
        split = _hot_frames(hot, columns, keep, lookback, with_max_cycle, chunk,
                            bucket_cycles, n_hot <= HOT_BROADCAST_LIMIT)
        result = result.unionByName(split.select(*result.columns))
    return result
