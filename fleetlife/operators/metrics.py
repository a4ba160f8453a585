"""Baseline model, prediction errors and accuracy summaries.

The baseline predicts, for a reading at cycle c, the mean capped remaining
life of all training readings at cycle c, and the overall training mean for
a cycle never seen in training.  Errors pair the latest stored prediction per
reading and model with the offset-corrected true remaining life.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.config import BASELINE_VERSION, BOOSTED_VERSION, GRAIN, PREDICTION_KEY, RUL_CAP
from fleetlife.operators.sizing import bounded_broadcast


def fit_baseline(labels: DataFrame, split: str = "train") -> DataFrame:
    """Mean capped remaining life per cycle, plus a NULL-cycle row with the overall mean."""
    train = labels.where(F.col("dataset_split") == split)
    return (train.rollup("cycle")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("true_rul").alias("mean_rul")))


def predict_baseline(rows: DataFrame, model: DataFrame,
                     version: str = BASELINE_VERSION) -> DataFrame:
    """Score rows with the per-cycle baseline; unseen cycles get the overall mean.

    The per-cycle table grows only with the longest training life; it is
    broadcast when its checked size allows, and joined by shuffle otherwise.
    """
    per_cycle = model.where(F.col("cycle").isNotNull()).select(
        "cycle", F.col("mean_rul").alias("_by_cycle"))
    overall = model.where(F.col("cycle").isNull()).agg(F.max("mean_rul")).first()[0]
    scored = rows.join(bounded_broadcast(per_cycle), "cycle", "left")
    return scored.select(*GRAIN, F.lit(version).alias("model_version"),
                         F.coalesce(F.col("_by_cycle"), F.lit(overall).cast("double"))
                         .alias("pred_rul"))


def prediction_errors(predictions: DataFrame, corrected: DataFrame) -> DataFrame:
    """Predictions paired with corrected labels; rows without a label or with a NULL one drop out."""
    labelled = corrected.where(F.col("true_rul").isNotNull()).select(*GRAIN, "true_rul",
                                                                    "max_cycle")
    joined = predictions.join(labelled, list(GRAIN))
    extra = [c for c in predictions.columns if c.startswith("_")]
    return joined.select(*GRAIN, "model_version", "pred_rul", "true_rul",
                         (F.col("pred_rul") - F.col("true_rul")).alias("error"), "max_cycle",
                         *extra)


ERROR_COLUMNS = (*PREDICTION_KEY, "pred_rul", "true_rul", "error")


def error_metrics(errors: DataFrame, by: tuple[str, ...] = ("model_version",)) -> DataFrame:
    """Rows, mean absolute error and root mean squared error per group, in cycles."""
    return errors.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def mae_improvement(metrics: DataFrame, baseline: str = BASELINE_VERSION,
                    model: str = BOOSTED_VERSION) -> DataFrame:
    """MAE and RMSE of both versions, their deltas and the percentage MAE reduction."""
    def pick(version: str, col: str) -> F.Column:
        return F.max(F.when(F.col("model_version") == version, F.col(col)))

    one = metrics.agg(pick(baseline, "mae").alias("baseline_mae"),
                      pick(model, "mae").alias("model_mae"),
                      pick(baseline, "rmse").alias("baseline_rmse"),
                      pick(model, "rmse").alias("model_rmse"))
    delta = F.col("baseline_mae") - F.col("model_mae")
    return one.select("baseline_mae", "model_mae", "baseline_rmse", "model_rmse",
                      delta.alias("mae_delta"),
                      (F.col("baseline_rmse") - F.col("model_rmse")).alias("rmse_delta"),
                      F.try_divide(F.lit(100.0) * delta, F.col("baseline_mae"))
                      .alias("improvement_pct"))


def error_by_rul_band(errors: DataFrame, band: int = 25) -> DataFrame:
    banded = errors.withColumn("band_start",
                               (F.floor(F.col("true_rul") / band) * band).cast("int"))
    return banded.groupBy("model_version", "band_start").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("mean_error"))


def drift_by_run(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Error and bias of each model per logged run, and the change since the run before that scored it.

    Runs that didn't score a model are skipped, so a model's changes add up to its
    last value minus its first.
    """
    scored = errors.groupBy("run_id", "model_version").agg(
        F.count("*").alias("scores"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"))
    before = Window.partitionBy("model_version").orderBy("run_id")
    return scored.join(runs.select("run_id", "start_ts"), "run_id").select(
        "run_id", "model_version", "start_ts", "scores", "mae", "bias",
        F.lag("run_id").over(before).alias("prev_run_id"),
        *[(F.col(c) - F.lag(c).over(before)).alias(f"{c}_change") for c in ("mae", "bias")])


def alert_curve(scored: DataFrame, top: int = RUL_CAP - 1) -> DataFrame:
    """Per model and alert threshold from 0 to ``top``: readings near failure, alerts, and those that are both.

    ``scored`` holds ``model_version``, ``pred_rul`` and the uncapped
    ``cycles_left``.  A row counts from the first threshold that reaches it, so one
    aggregate of at most ``top + 2`` groups per model and kind gives all
    thresholds.  NaN and NULL predictions never raise an alert.
    """
    def first(value: Column) -> Column:
        bounded = F.least(F.greatest(value.cast("double"), F.lit(0.0)), F.lit(top + 1.0))
        return F.when(value.isNull(), top + 1).otherwise(F.ceil(bounded).cast("int"))

    near, alert = first(F.col("cycles_left")), first(F.col("pred_rul"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), at.alias("at")) for kind, at in (
        ("near_failure", near), ("alerts", alert), ("caught", F.greatest(near, alert)))])
    counted = scored.select("model_version", F.inline(kinds)).groupBy("model_version", "kind", "at").agg(
        F.count(F.lit(1)).alias("n"))
    models = counted.groupBy("model_version").agg(F.collect_list(F.struct("kind", "at", "n")).alias("steps"))
    curve = models.select("*", F.explode(F.sequence(F.lit(0), F.lit(top))).alias("threshold"))

    def reached(kind: str) -> Column:
        return F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + F.when(
            (s.kind == kind) & (s.at <= F.col("threshold")), s.n).otherwise(0)).alias(kind)

    return curve.select("model_version", "threshold", *map(reached, ("near_failure", "alerts", "caught"))).withColumns({
        "precision": F.try_divide("caught", "alerts"), "recall": F.try_divide("caught", "near_failure")})


def approx_error_quantiles(errors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of |error| per model (bounded sketch per group)."""
    q = F.percentile_approx(F.abs("error"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (errors.groupBy("model_version").agg(q.alias("_q"))
            .select("model_version", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     keys: tuple[str, ...]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the row's key and the seed, so the sample is
    the same however the input is partitioned or recomputed.
    """
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))
