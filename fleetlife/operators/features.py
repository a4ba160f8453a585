"""Rolling sensor features of each series.

All windows partition by series and order by cycle; frames count rows, not
cycles, so a gap in cycles does not shrink a frame.  There is no minimum
period: the first row's mean is its value and its population std is 0.  A
NULL reading takes a frame slot but is skipped by the aggregates.  Nothing
looks ahead.  Every column of the mart is built in one ``select`` so that all
of them share one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetlife.config import FEATURE_WINDOWS, GRAIN, INFORMATIVE_SENSORS
from fleetlife.functions.rul import audit_ts
from fleetlife.operators.dedupe import latest_readings
from fleetlife.operators.series import series_frames


def rolling_mean_columns(w: WindowSpec, sensors: Sequence[str], n: int) -> list[Column]:
    """``rmean_{s}_{n}``: mean of this row and up to n-1 rows before it."""
    frame = w.rowsBetween(-(n - 1), 0)
    return [F.avg(s).over(frame).alias(f"rmean_{s}_{n}") for s in sensors]


def rolling_std_columns(w: WindowSpec, sensors: Sequence[str], n: int) -> list[Column]:
    """``rstd_{s}_{n}``: population std (divide by the non-null count) on the same frame."""
    frame = w.rowsBetween(-(n - 1), 0)
    return [F.stddev_pop(s).over(frame).alias(f"rstd_{s}_{n}") for s in sensors]


def lag_delta_columns(w: WindowSpec, sensors: Sequence[str]) -> list[Column]:
    """``delta_{s}``: this reading minus the previous row's; NULL on a series' first row."""
    return [(F.col(s) - F.lag(s, 1).over(w)).alias(f"delta_{s}") for s in sensors]


def feature_columns(w: WindowSpec, sensors: Sequence[str] = INFORMATIVE_SENSORS,
                    windows: Sequence[int] = FEATURE_WINDOWS) -> list[Column]:
    """Raw sensors, then rolling mean and std per window, then deltas, in mart order."""
    cols: list[Column] = [F.col(s) for s in sensors]
    for n in windows:
        cols += rolling_mean_columns(w, sensors, n)
        cols += rolling_std_columns(w, sensors, n)
    cols += lag_delta_columns(w, sensors)
    return cols


def feature_names(sensors: Sequence[str] = INFORMATIVE_SENSORS,
                  windows: Sequence[int] = FEATURE_WINDOWS) -> list[str]:
    names = list(sensors)
    for n in windows:
        names += [f"rmean_{s}_{n}" for s in sensors]
        names += [f"rstd_{s}_{n}" for s in sensors]
    names += [f"delta_{s}" for s in sensors]
    return names


def window_feature_names(sensors: Sequence[str] = INFORMATIVE_SENSORS,
                         windows: Sequence[int] = FEATURE_WINDOWS) -> list[str]:
    """The computed feature columns (rolling statistics and deltas), without raw sensors."""
    return feature_names(sensors, windows)[len(sensors):]


def stage_readings(raw: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS) -> DataFrame:
    """Staged view: the latest version of each key with the keys and informative sensors.

    Projects and types only; no row is dropped or altered.
    """
    return latest_readings(raw, [*GRAIN, *sensors])


def rolling_mean(raw: DataFrame, n: int = 5, sensors: Sequence[str] = INFORMATIVE_SENSORS,
                 **kw) -> DataFrame:
    return series_frames(raw, lambda w: rolling_mean_columns(w, sensors, n),
                         lookback=n - 1, keep=sensors, **kw).select(
        *GRAIN, *[f"rmean_{s}_{n}" for s in sensors])


def rolling_std(raw: DataFrame, n: int = 5, sensors: Sequence[str] = INFORMATIVE_SENSORS,
                **kw) -> DataFrame:
    return series_frames(raw, lambda w: rolling_std_columns(w, sensors, n),
                         lookback=n - 1, keep=sensors, **kw).select(
        *GRAIN, *[f"rstd_{s}_{n}" for s in sensors])


def lag_delta(raw: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS, **kw) -> DataFrame:
    return series_frames(raw, lambda w: lag_delta_columns(w, sensors),
                         lookback=1, keep=sensors, **kw).select(
        *GRAIN, *[f"delta_{s}" for s in sensors])


def rolling_features(raw: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS,
                     windows: Sequence[int] = FEATURE_WINDOWS, with_max_cycle: bool = False,
                     **kw) -> DataFrame:
    """Grain plus the 6 x len(sensors) features (and ``max_cycle`` when asked)."""
    lookback = max(max(windows) - 1, 1)
    return series_frames(raw, lambda w: feature_columns(w, sensors, windows)[len(sensors):],
                         lookback=lookback, keep=sensors, with_max_cycle=with_max_cycle, **kw)


def feature_mart(raw: DataFrame, at=None, sensors: Sequence[str] = INFORMATIVE_SENSORS,
                 windows: Sequence[int] = FEATURE_WINDOWS, **kw) -> DataFrame:
    """The feature mart: grain, features in mart order and ``created_at``. One row per reading."""
    feats = rolling_features(raw, sensors, windows, **kw)
    return feats.select(*GRAIN, *feature_names(sensors, windows),
                        audit_ts(at).alias("created_at"))


def outdated_inputs(readings: DataFrame, scores: DataFrame, windows: Sequence[int] = FEATURE_WINDOWS,
                    **kw) -> DataFrame:
    """Scores whose features rest on readings loaded after ``prediction_ts``.

    Adds ``inputs_at``, the latest load time among a score's readings, and
    ``late_inputs``, how many of them came too late.  Scores without a reading are
    left out.  The load times of a frame are few, so each row carries them.
    """
    back = max(windows) - 1
    frames = series_frames(readings, lambda w: [
        F.collect_list("ingested_at").over(w.rowsBetween(-back, 0)).alias("_times")], lookback=back, **kw)
    late = F.size(F.filter("_times", lambda t: t > F.col("prediction_ts"))).cast("long")
    return scores.join(frames, list(GRAIN)).select(
        "id", *GRAIN, "model_version", "pred_rul", "prediction_ts", F.array_max("_times").alias("inputs_at"),
        late.alias("late_inputs")).where(F.col("late_inputs") > 0)
