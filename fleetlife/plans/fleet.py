"""Fleet status jobs: each test engine at its last observed cycle, and the riskiest engines.

The snapshot needs the 20-row rolling means only at each series' last row,
so instead of the whole feature mart it keeps the last 20 latest readings of
each test series (a ranking filter Spark applies partially before the
shuffle) and averages them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.config import BOOSTED_VERSION, GRAIN, SERIES_KEYS
from fleetlife.operators.dedupe import latest_predictions, latest_readings
from fleetlife.sources import tables
from fleetlife.sources.warehouse import current_readings

SNAPSHOT_SENSORS = ("s2", "s4", "s11")
_WINDOW = 20

_LATEST_TEST = """(SELECT * FROM sensor_readings WHERE dataset_split = 'test' QUALIFY row_number()
  OVER (PARTITION BY engine_id, cycle, dataset_split ORDER BY ingested_at DESC) = 1)"""

ENGINE_HEALTH_SNAPSHOT_SQL = f"""
WITH f AS (SELECT engine_id, cycle, dataset_split, s2, s4, s11,
       avg(s2) OVER w AS rmean_s2_20, avg(s4) OVER w AS rmean_s4_20, avg(s11) OVER w AS rmean_s11_20,
       row_number() OVER (PARTITION BY engine_id, dataset_split ORDER BY cycle DESC) AS rk
  FROM {_LATEST_TEST}
  WINDOW w AS (PARTITION BY engine_id, dataset_split ORDER BY cycle
               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
p AS (SELECT engine_id, cycle, dataset_split, pred_rul FROM model_predictions
      WHERE model_version = '{BOOSTED_VERSION}'
      QUALIFY row_number() OVER (PARTITION BY engine_id, cycle, dataset_split ORDER BY id DESC) = 1)
SELECT f.engine_id, f.cycle, s2, rmean_s2_20, s4, rmean_s4_20, s11, rmean_s11_20, p.pred_rul
FROM f LEFT JOIN p USING (engine_id, cycle, dataset_split) WHERE rk = 1
"""

FLEET_RISK_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pred_rul, engine_id) AS INTEGER) AS rank, engine_id, cycle,
       pred_rul
FROM ({ENGINE_HEALTH_SNAPSHOT_SQL}) WHERE pred_rul IS NOT NULL
ORDER BY pred_rul, engine_id LIMIT 20
"""


def health_snapshot(raw: DataFrame, predictions: DataFrame, version: str = BOOSTED_VERSION,
                    sensors=SNAPSHOT_SENSORS, split: str = "test") -> DataFrame:
    """Each series of a split at its last cycle, with 20-row means and the latest prediction."""
    latest = latest_readings(raw.where(F.col("dataset_split") == split), [*GRAIN, *sensors])
    newest_first = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("cycle").desc())
    tail = latest.withColumn("_rk", F.row_number().over(newest_first)).where(
        F.col("_rk") <= _WINDOW)
    per_series = tail.groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct("cycle", *sensors), F.col("cycle")).alias("_last"),
        *[F.avg(s).alias(f"rmean_{s}_20") for s in sensors])
    preds = (latest_predictions(predictions.where(F.col("model_version") == version))
             .select(*GRAIN, "pred_rul"))
    at_last = per_series.select(
        *SERIES_KEYS, F.col("_last.cycle").alias("cycle"),
        *[F.col(f"_last.{s}").alias(s) for s in sensors],
        *[f"rmean_{s}_20" for s in sensors])
    cols = ["engine_id", "cycle"]
    for s in sensors:
        cols += [s, f"rmean_{s}_20"]
    return at_last.join(preds, list(GRAIN), "left").select(*cols, "pred_rul")


def engine_health_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test series at its last cycle with 20-row sensor means and its latest prediction."""
    return health_snapshot(current_readings(spark, data_dir), tables.predictions(spark, data_dir))


def fleet_risk_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k test engines with the smallest latest predicted remaining life (ties: smaller id)."""
    snapshot = engine_health_snapshot(spark, data_dir).where(F.col("pred_rul").isNotNull())
    top = snapshot.orderBy("pred_rul", "engine_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy("pred_rul", "engine_id")).cast("int"))
    return ranked.select("rank", "engine_id", "cycle", "pred_rul").orderBy("rank")
