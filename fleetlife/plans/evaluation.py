"""Model evaluation jobs: corrected labels, baseline, stored predictions and their errors.

Test series stop before failure, so their labels are corrected with the
truth table's offsets before any error is computed.  The ``*_SQL`` constants
state each deterministic result in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import (BASELINE_VERSION, BOOSTED_VERSION, GRAIN, PREDICTION_KEY, RUL_CAP,
                              SERIES_KEYS)
from fleetlife.operators import labels, metrics, upsert
from fleetlife.operators.dedupe import latest_by, latest_predictions, latest_readings
from fleetlife.operators.features import outdated_inputs
from fleetlife.operators.sizing import bounded_broadcast
from fleetlife.plans import ingest, marts
from fleetlife.session import warehouse_dir
from fleetlife.sources import tables
from fleetlife.sources.warehouse import Warehouse, current_readings

_LATEST_R = """(SELECT * FROM sensor_readings QUALIFY row_number() OVER (
  PARTITION BY engine_id, cycle, dataset_split ORDER BY ingested_at DESC) = 1)"""
_LABELS = f"""(SELECT engine_id, cycle, dataset_split,
  max(cycle) OVER (PARTITION BY engine_id, dataset_split) AS max_cycle FROM {_LATEST_R})"""
_TRUTH = """(SELECT engine_id, 'test' AS dataset_split, max(rul)::INTEGER AS rul_offset
  FROM rul_truth WHERE rul IS NOT NULL GROUP BY engine_id)"""

APPLY_RUL_OFFSET_SQL = f"""
SELECT engine_id, cycle, dataset_split, max_cycle, rul_offset,
       CASE WHEN rul_offset IS NOT NULL
            THEN least(max_cycle - cycle + rul_offset, {RUL_CAP}) END AS true_rul
FROM (SELECT l.*, CASE WHEN l.dataset_split = 'test' THEN t.rul_offset ELSE 0 END AS rul_offset
      FROM {_LABELS} l LEFT JOIN {_TRUTH} t USING (engine_id, dataset_split))
"""

_TRAIN_LABELS = f"""(SELECT cycle, least(max_cycle - cycle, {RUL_CAP}) AS true_rul FROM {_LABELS}
  WHERE dataset_split = 'train')"""

FIT_BASELINE_SQL = f"""
SELECT cycle, count(*) AS rows, avg(true_rul) AS mean_rul FROM {_TRAIN_LABELS}
GROUP BY ROLLUP (cycle)
"""

PREDICT_BASELINE_SQL = f"""
WITH m AS (SELECT cycle, avg(true_rul) AS mean_rul FROM {_TRAIN_LABELS} GROUP BY cycle)
SELECT r.engine_id, r.cycle, r.dataset_split, '{BASELINE_VERSION}' AS model_version,
       coalesce(m.mean_rul, (SELECT avg(true_rul) FROM {_TRAIN_LABELS})) AS pred_rul
FROM {_LATEST_R} r LEFT JOIN m USING (cycle) WHERE r.dataset_split = 'test'
"""

DEDUPE_PREDICTION_HISTORY_SQL = """
SELECT id, engine_id, cycle, dataset_split, model_version, pred_rul, prediction_ts
FROM model_predictions QUALIFY row_number() OVER (
  PARTITION BY engine_id, cycle, dataset_split, model_version ORDER BY id DESC) = 1
"""

PREDICTION_ERRORS_SQL = f"""
SELECT p.engine_id, p.cycle, p.dataset_split, p.model_version, p.pred_rul, c.true_rul,
       p.pred_rul - c.true_rul AS error
FROM ({DEDUPE_PREDICTION_HISTORY_SQL}) p
JOIN ({APPLY_RUL_OFFSET_SQL}) c USING (engine_id, cycle, dataset_split)
WHERE c.true_rul IS NOT NULL
"""

_ERRORS_WITH_MAX = PREDICTION_ERRORS_SQL.replace(
    "p.pred_rul - c.true_rul AS error", "p.pred_rul - c.true_rul AS error, c.max_cycle")

MODEL_ERROR_METRICS_SQL = f"""
SELECT model_version, count(*) AS rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM ({PREDICTION_ERRORS_SQL}) GROUP BY model_version
"""

MAE_IMPROVEMENT_SQL = f"""
WITH m AS ({MODEL_ERROR_METRICS_SQL}),
w AS (SELECT max(mae) FILTER (WHERE model_version = '{BASELINE_VERSION}') AS baseline_mae,
             max(mae) FILTER (WHERE model_version = '{BOOSTED_VERSION}') AS model_mae,
             max(rmse) FILTER (WHERE model_version = '{BASELINE_VERSION}') AS baseline_rmse,
             max(rmse) FILTER (WHERE model_version = '{BOOSTED_VERSION}') AS model_rmse FROM m)
SELECT baseline_mae, model_mae, baseline_rmse, model_rmse, baseline_mae - model_mae AS mae_delta,
       baseline_rmse - model_rmse AS rmse_delta,
       CASE WHEN baseline_mae <> 0 THEN 100 * (baseline_mae - model_mae) / baseline_mae END
         AS improvement_pct
FROM w
"""

METRICS_AT_LAST_CYCLE_SQL = f"""
SELECT model_version, count(*) AS rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM ({_ERRORS_WITH_MAX}) WHERE cycle = max_cycle GROUP BY model_version
"""

ERROR_BY_RUL_BAND_SQL = f"""
SELECT model_version, CAST(25 * floor(true_rul / 25) AS INTEGER) AS band_start, count(*) AS rows,
       avg(abs(error)) AS mae, avg(error) AS mean_error
FROM ({PREDICTION_ERRORS_SQL}) GROUP BY 1, 2
"""

ERROR_BY_PREDICTION_DAY_SQL = f"""
SELECT p.model_version, CAST(timezone('UTC', p.prediction_ts) AS DATE) AS day, count(*) AS rows,
       avg(abs(p.pred_rul - c.true_rul)) AS mae, avg(p.pred_rul - c.true_rul) AS mean_error
FROM model_predictions p JOIN ({APPLY_RUL_OFFSET_SQL}) c USING (engine_id, cycle, dataset_split)
WHERE c.true_rul IS NOT NULL
GROUP BY 1, 2
"""

KPI_PRED_VS_TRUE_SQL = f"""
SELECT engine_id, cycle, pred_rul, true_rul FROM ({PREDICTION_ERRORS_SQL})
WHERE model_version = '{BOOSTED_VERSION}'
"""

_RUN_SCORES = """(SELECT * FROM run_scores QUALIFY row_number() OVER (
  PARTITION BY {keys}engine_id, cycle, dataset_split, model_version ORDER BY id DESC) = 1)"""

# A score's inputs are its reading and up to 19 before it; ``times`` are their load times.
OUTDATED_SCORES_SQL = f"""
WITH f AS (SELECT engine_id, cycle, dataset_split, list(ingested_at) OVER (
             PARTITION BY engine_id, dataset_split ORDER BY cycle ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS times
           FROM ({ingest.UPSERT_READINGS_SQL}))
SELECT id, engine_id, cycle, dataset_split, model_version, pred_rul, prediction_ts, list_max(times) AS inputs_at,
       len(list_filter(times, lambda t: t > prediction_ts)) AS late_inputs
FROM {_RUN_SCORES.format(keys='')} JOIN f USING (engine_id, cycle, dataset_split)
WHERE list_max(times) > prediction_ts
"""

MODEL_DRIFT_BY_RUN_SQL = f"""
WITH m AS (SELECT run_id, s.model_version, any_value(r.start_ts) AS start_ts, count(*) AS scores,
                  avg(abs(pred_rul - true_rul)) AS mae, avg(pred_rul - true_rul) AS bias
           FROM {_RUN_SCORES.format(keys='run_id, ')} s JOIN run_log r USING (run_id)
           JOIN ({APPLY_RUL_OFFSET_SQL}) c USING (engine_id, cycle, dataset_split)
           WHERE true_rul IS NOT NULL GROUP BY run_id, s.model_version)
SELECT *, lag(run_id) OVER w AS prev_run_id, mae - lag(mae) OVER w AS mae_change,
       bias - lag(bias) OVER w AS bias_change
FROM m WINDOW w AS (PARTITION BY model_version ORDER BY run_id)
"""


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(spark, warehouse_dir(spark))


def corrected_labels(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Labels of the stored readings with test offsets applied.

    Given predictions (``scored``), only series that have some are labelled.
    """
    readings = current_readings(spark, data_dir)
    if scored is not None:
        series = scored.select(*SERIES_KEYS).distinct()
        readings = readings.join(bounded_broadcast(series), list(SERIES_KEYS), "left_semi")
    return labels.apply_rul_offset(labels.rul_labels(readings),
                                   labels.load_rul_truth(tables.rul_truth(spark, data_dir)))


def apply_rul_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with test series corrected by the truth offsets (NULL for a test engine without truth)."""
    return corrected_labels(spark, data_dir)


def save_baseline(spark: SparkSession, model: DataFrame, warehouse: Warehouse,
                  version: str = BASELINE_VERSION) -> DataFrame:
    """Store the per-cycle baseline as the named model and return it as read back."""
    return warehouse.commit(f"models/{version}", model)


def fit_baseline(spark: SparkSession, data_dir: str,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Baseline model from the training labels, saved as ``baseline_mean``."""
    wh = _wh(spark, warehouse)
    model = metrics.fit_baseline(labels.rul_labels(current_readings(spark, data_dir, wh)))
    return save_baseline(spark, model, wh)


def predict_baseline(spark: SparkSession, data_dir: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Every test reading scored with the saved per-cycle baseline."""
    model = fit_baseline(spark, data_dir, warehouse)
    test = latest_readings(current_readings(spark, data_dir, warehouse).where(
        F.col("dataset_split") == "test"), list(GRAIN))
    return metrics.predict_baseline(test, model)


def dedupe_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored prediction (highest id) per reading and model version."""
    return latest_predictions(tables.predictions(spark, data_dir))


def errors_with_last_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction errors that also carry each series' last cycle."""
    preds = latest_predictions(tables.predictions(spark, data_dir))
    return metrics.prediction_errors(preds, corrected_labels(spark, data_dir, preds))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored predictions paired with corrected true remaining life, with each error."""
    return errors_with_last_cycle(spark, data_dir).select(*metrics.ERROR_COLUMNS)


def model_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, MAE and RMSE of each model on the test split."""
    return metrics.error_metrics(prediction_errors(spark, data_dir))


def mae_improvement(spark: SparkSession, data_dir: str, baseline: str = BASELINE_VERSION,
                    model: str = BOOSTED_VERSION) -> DataFrame:
    """Baseline against boosted model: MAE and RMSE deltas and percentage MAE reduction."""
    return metrics.mae_improvement(model_error_metrics(spark, data_dir), baseline, model)


def metrics_at_last_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per model at each test series' last observed cycle only."""
    errors = errors_with_last_cycle(spark, data_dir)
    return metrics.error_metrics(errors.where(F.col("cycle") == F.col("max_cycle")))


def error_by_rul_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, MAE and signed mean error per model and band of 25 cycles of true remaining life."""
    return metrics.error_by_rul_band(prediction_errors(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per model."""
    return metrics.approx_error_quantiles(prediction_errors(spark, data_dir))


def kpi_pred_vs_true(spark: SparkSession, data_dir: str,
                     model: str = BOOSTED_VERSION) -> DataFrame:
    """Dashboard panel: predicted against true remaining life of one model on the test split."""
    errors = prediction_errors(spark, data_dir)
    return errors.where(F.col("model_version") == model).select(
        "engine_id", "cycle", "pred_rul", "true_rul")


def sample_pred_vs_true(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                        seed: int = 7, model: str = BOOSTED_VERSION) -> DataFrame:
    """A reproducible Bernoulli sample of the panel's rows, small enough to plot."""
    return metrics.bernoulli_sample(kpi_pred_vs_true(spark, data_dir, model), fraction, seed,
                                    ("engine_id", "cycle"))


def error_by_prediction_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the whole prediction history per model and UTC day it was scored.

    Every stored score counts (re-scorings included), so a change of model
    or data between scoring runs shows up as a change in error.
    """
    from fleetlife.operators.runlog import utc_day

    history = tables.predictions(spark, data_dir)
    errors = metrics.prediction_errors(history.withColumn("_day", utc_day(F.col("prediction_ts"))),
                                       corrected_labels(spark, data_dir, history))
    return errors.groupBy("model_version", F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("mean_error"))


def outdated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores with inputs that were loaded or corrected only after scoring.

    Inputs are the scored reading and those before it that its features use, as
    they stand once the update batch is merged.
    """
    columns = [*GRAIN, "ingested_at"]
    merged = upsert.upsert_readings(current_readings(spark, data_dir), tables.reading_updates(spark, data_dir), columns)
    scores = latest_predictions(tables.run_scores(spark, data_dir).drop("run_id"))
    return outdated_inputs(merged, scores)


def alert_threshold_curve(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Readings near failure that each model catches, and its false alarms, for every alert threshold.

    Helps to choose at which predicted remaining life an engine goes to
    maintenance.  The life that test engines really had left counts from the end of
    their complete series, so everything received is loaded first.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    told = labels.rul_labels(marts.load_received(spark, data_dir, wh)).where(F.col("dataset_split") == "test")
    truth = labels.load_rul_truth(tables.rul_truth(spark, data_dir))
    left = told.join(truth, list(SERIES_KEYS)).select(
        *GRAIN, (F.col("max_cycle") - F.col("cycle") + F.col("rul_offset")).alias("cycles_left"))
    stored = latest_predictions(tables.predictions(spark, data_dir).where(F.col("dataset_split") == "test"))
    return metrics.alert_curve(stored.join(left, list(GRAIN)))


def model_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's error and bias per run, and their change since the last run that scored the model."""
    scores = latest_by(tables.run_scores(spark, data_dir).where(F.col("run_id").isNotNull()),
                       ["run_id", *PREDICTION_KEY], ["id"]).withColumnRenamed("run_id", "_run_id")
    errors = metrics.prediction_errors(scores, corrected_labels(spark, data_dir, scores))
    return metrics.drift_by_run(errors.withColumnRenamed("_run_id", "run_id"), tables.run_log(spark, data_dir))
