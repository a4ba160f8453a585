"""Jobs over the stored readings: staging, rolling features, labels and summaries.

Each job takes the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the tables
(DuckDB dialect); the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import (GRAIN, INFORMATIVE_SENSORS, MEASURES, REPRODUCIBLE_BUILD_TS,
                              SERIES_KEYS)
from fleetlife.operators import features, labels, stats
from fleetlife.session import warehouse_dir
from fleetlife.sources.lookup import engine_rows, store_by_engine
from fleetlife.sources.warehouse import Warehouse, no_dictionary
from fleetlife.sources.warehouse import current_readings as _raw

TREND_SENSORS = ("s2", "s4", "s11")
_S = INFORMATIVE_SENSORS
_BUILD_TS_SQL = "TIMESTAMPTZ '" + REPRODUCIBLE_BUILD_TS.strftime("%Y-%m-%d %H:%M:%S") + "+00'"

# Readings reduced to the latest version of each key.
LATEST_READINGS_SQL = """
SELECT * FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY engine_id, cycle, dataset_split
                           ORDER BY ingested_at DESC) = 1
"""


def _with_latest(body: str) -> str:
    return f"WITH r AS ({LATEST_READINGS_SQL})\n{body}"


def _series_window(n: int | None) -> str:
    frame = f" ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW" if n else ""
    return f"(PARTITION BY engine_id, dataset_split ORDER BY cycle{frame})"


STAGE_READINGS_SQL = _with_latest(
    f"SELECT engine_id, cycle, dataset_split, {', '.join(_S)} FROM r")


def _rolling_sql(agg: str, prefix: str, n: int) -> str:
    cols = ", ".join(f"{agg}({s}) OVER {_series_window(n)} AS {prefix}_{s}_{n}" for s in _S)
    return _with_latest(f"SELECT engine_id, cycle, dataset_split, {cols} FROM r")


ROLLING_MEAN_5_SQL = _rolling_sql("avg", "rmean", 5)
ROLLING_STD_5_SQL = _rolling_sql("stddev_pop", "rstd", 5)
ROLLING_MEAN_20_SQL = _rolling_sql("avg", "rmean", 20)
ROLLING_STD_20_SQL = _rolling_sql("stddev_pop", "rstd", 20)
LAG_DELTA_SQL = _with_latest(
    "SELECT engine_id, cycle, dataset_split, "
    + ", ".join(f"{s} - lag({s}) OVER {_series_window(None)} AS delta_{s}" for s in _S)
    + " FROM r")

KPI_SENSOR_TREND_SQL = _with_latest(
    "SELECT engine_id, dataset_split, cycle, sensor, rolling_mean FROM (SELECT engine_id, "
    "dataset_split, cycle, "
    + ", ".join(f"avg({s}) OVER {_series_window(20)} AS {s}" for s in TREND_SENSORS)
    + " FROM r) UNPIVOT INCLUDE NULLS (rolling_mean FOR sensor IN ("
    + ", ".join(TREND_SENSORS) + "))")

BUILD_FEATURE_MART_SQL = _with_latest(
    "SELECT engine_id, cycle, dataset_split, " + ", ".join(_S) + ", "
    + ", ".join(
        f"{agg}({s}) OVER {_series_window(n)} AS {p}_{s}_{n}"
        for n in (5, 20) for agg, p in (("avg", "rmean"), ("stddev_pop", "rstd")) for s in _S)
    + ", " + ", ".join(f"{s} - lag({s}) OVER {_series_window(None)} AS delta_{s}" for s in _S)
    + f", {_BUILD_TS_SQL} AS created_at FROM r")

BUILD_RUL_LABELS_SQL = _with_latest(f"""
SELECT engine_id, cycle, dataset_split, max_cycle,
       least(max_cycle - cycle, 125) AS true_rul,
       CASE WHEN cycle = max_cycle THEN 1 ELSE 0 END AS failure_flag,
       {_BUILD_TS_SQL} AS created_at
FROM (SELECT *, max(cycle) OVER (PARTITION BY engine_id, dataset_split) AS max_cycle FROM r)
""")

FEATURES_WITH_LABELS_SQL = _with_latest(
    "SELECT engine_id, cycle, dataset_split, " + ", ".join(_S) + ", "
    + ", ".join(
        f"{agg}({s}) OVER {_series_window(n)} AS {p}_{s}_{n}"
        for n in (5, 20) for agg, p in (("avg", "rmean"), ("stddev_pop", "rstd")) for s in _S)
    + ", " + ", ".join(f"{s} - lag({s}) OVER {_series_window(None)} AS delta_{s}" for s in _S)
    + ", max_cycle, least(max_cycle - cycle, 125) AS true_rul, "
    "CASE WHEN cycle = max_cycle THEN 1 ELSE 0 END AS failure_flag FROM (SELECT *, max(cycle) "
    "OVER (PARTITION BY engine_id, dataset_split) AS max_cycle FROM r)")

SERIES_LAST_CYCLE_SQL = _with_latest("""
SELECT engine_id, dataset_split, max(cycle) AS max_cycle, min(cycle) AS min_cycle,
       count(*) AS rows
FROM r GROUP BY engine_id, dataset_split
""")

LAST_CYCLE_ROWS_SQL = _with_latest(
    f"SELECT engine_id, cycle, dataset_split, {', '.join(_S)} FROM r "
    "QUALIFY row_number() OVER (PARTITION BY engine_id, dataset_split ORDER BY cycle DESC) = 1")

ENGINE_HISTORY_SQL = _with_latest(
    f"SELECT engine_id, cycle, dataset_split, {', '.join(_S)} FROM r "
    "WHERE engine_id = 1 AND dataset_split = 'train' ORDER BY cycle")

SENSOR_VARIANCE_SQL = _with_latest(
    "SELECT sensor, non_null, std_pop, std_pop < 0.0001 AS constant FROM ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS sensor, count({m}) AS non_null, stddev_pop({m}) AS std_pop FROM r"
        for m in MEASURES) + ")")

INGEST_COUNTS_SQL = _with_latest("""
SELECT dataset_split, count(*) AS rows, count(DISTINCT engine_id) AS engines
FROM r GROUP BY ROLLUP (dataset_split)
""")

DUPLICATE_READINGS_REPORT_SQL = """
SELECT engine_id, cycle, dataset_split, count(*) AS copies,
       count(DISTINCT ingested_at) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM sensor_readings GROUP BY engine_id, cycle, dataset_split HAVING count(*) > 1
"""

LIFE_DISTRIBUTION_SQL = _with_latest("""
SELECT CAST(25 * floor(max_cycle / 25) AS INTEGER) AS band_start, count(*) AS engines,
       avg(max_cycle) AS mean_life
FROM (SELECT engine_id, max(cycle) AS max_cycle FROM r WHERE dataset_split = 'train'
      GROUP BY engine_id)
GROUP BY 1
""")

SENSOR_BY_RUL_SQL = _with_latest(
    "SELECT true_rul, count(*) AS rows, " + ", ".join(f"avg({s}) AS avg_{s}" for s in _S)
    + " FROM (SELECT *, least(max(cycle) OVER (PARTITION BY engine_id) - cycle, 125) AS true_rul"
    " FROM r WHERE dataset_split = 'train') GROUP BY true_rul")


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged view: latest version of each reading with keys and the 14 informative sensors."""
    return features.stage_readings(_raw(spark, data_dir))


def rolling_mean_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each informative sensor over the last 5 readings of its series."""
    return features.rolling_mean(_raw(spark, data_dir), 5)


def rolling_std_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population std of each informative sensor over the last 5 readings of its series."""
    return features.rolling_std(_raw(spark, data_dir), 5)


def rolling_mean_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each informative sensor over the last 20 readings of its series."""
    return features.rolling_mean(_raw(spark, data_dir), 20)


def rolling_std_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population std of each informative sensor over the last 20 readings of its series."""
    return features.rolling_std(_raw(spark, data_dir), 20)


def lag_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each informative sensor since the previous reading of its series."""
    return features.lag_delta(_raw(spark, data_dir))


def kpi_sensor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: 20-row rolling mean of s2, s4 and s11, one row per reading and sensor."""
    wide = features.rolling_mean(_raw(spark, data_dir), 20, sensors=TREND_SENSORS)
    renamed = wide.select(*SERIES_KEYS, "cycle",
                          *[F.col(f"rmean_{s}_20").alias(s) for s in TREND_SENSORS])
    return renamed.unpivot(["engine_id", "dataset_split", "cycle"], list(TREND_SENSORS),
                           "sensor", "rolling_mean")


def build_feature_mart(spark: SparkSession, data_dir: str, at=REPRODUCIBLE_BUILD_TS,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Feature mart, written in full as a new table version and read back."""
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    return wh.commit("features_engine_cycle", features.feature_mart(_raw(spark, data_dir, wh), at=at),
                     options=no_dictionary(features.window_feature_names()))


def build_rul_labels(spark: SparkSession, data_dir: str, at=REPRODUCIBLE_BUILD_TS,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Label mart, written in full as a new table version and read back."""
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    return wh.commit("labels_rul", labels.rul_labels(_raw(spark, data_dir, wh), at=at))


def features_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading: the rolling sensor features and the capped remaining life.

    Features and labels come from one pass over each series (one exchange,
    one sort), which is what model training reads.
    """
    frames = features.rolling_features(_raw(spark, data_dir), with_max_cycle=True)
    labelled = labels.with_labels(frames)
    return labelled.select(*GRAIN, *features.feature_names(), "max_cycle", "true_rul",
                           "failure_flag")


def series_last_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last and first observed cycle and reading count of each series."""
    return stats.series_last_cycle(_raw(spark, data_dir))


def last_cycle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' reading at its last observed cycle."""
    return stats.last_cycle_rows(_raw(spark, data_dir))


def engine_history(spark: SparkSession, data_dir: str, engine_id: int = 1,
                   split: str = "train", cycles: tuple[int, int] | None = None) -> DataFrame:
    """One engine's readings of one split in cycle order.

    Reads the copy laid out by engine if there is one of the current raw table,
    so only that engine's part of it.
    """
    wh = Warehouse(spark, warehouse_dir(spark))
    version = wh.current_version("sensor_readings")
    rows = None if version is None else engine_rows(wh, engine_id, version)
    return stats.engine_history(_raw(spark, data_dir, wh) if rows is None else rows, engine_id, split, cycles)


def organize_lookups(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> None:
    """Lay out a copy of the current raw table by engine, for ``engine_history``."""
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    store_by_engine(wh, _raw(spark, data_dir, wh), wh.current_version("sensor_readings") or 0)


def sensor_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of every measure, flagging constant ones."""
    return stats.sensor_variance(_raw(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of every measure."""
    return stats.approx_sensor_quantiles(_raw(spark, data_dir))


def approx_distinct_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct engines per stored split value."""
    return stats.approx_distinct_engines(_raw(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct engines per split, plus a total row."""
    return stats.ingest_counts(_raw(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys held by more than one row, with copies and versions."""
    return stats.duplicate_readings_report(_raw(spark, data_dir))


def life_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training series counted by observed life in bands of 25 cycles."""
    return stats.life_distribution(_raw(spark, data_dir))


def sensor_by_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each informative sensor per capped remaining life over training series."""
    return stats.sensor_by_rul(_raw(spark, data_dir))

