"""Hand-worked cases for windows, labels, offsets, the baseline and the metrics."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlife.config import READINGS_SCHEMA
from fleetlife.operators import features, labels, metrics

T0 = datetime(2026, 3, 1)


def readings(spark, rows):
    """Rows of (engine_id, cycle, split, s2[, ingested offset]) as full raw readings."""
    full = []
    for r in rows:
        engine, cycle, split, s2 = r[:4]
        at = T0 + timedelta(seconds=r[4] if len(r) > 4 else 0)
        values = {m: 1.0 for m in READINGS_SCHEMA.fieldNames()[3:27]}
        values["s2"] = s2
        full.append((engine, cycle, split, *values.values(), at, "train_x.txt"))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def by_cycle(df, *cols):
    return {r["cycle"]: tuple(r[c] for c in cols) for r in df.collect()}


WARM_UP = [(1, c, "train", float(v)) for c, v in zip(range(1, 8), range(10, 24, 2))]


@pytest.mark.parametrize("split_rows", [None, 3])
def test_warm_up_and_sliding_frames(spark, split_rows):
    kw = {} if split_rows is None else {"max_series_rows": 2, "chunk_rows": split_rows + 20,
                                        "bucket_cycles": split_rows}
    out = by_cycle(features.rolling_features(readings(spark, WARM_UP), **kw),
                   "rmean_s2_5", "rstd_s2_5", "rmean_s2_20", "rstd_s2_20", "delta_s2")
    expected = {1: (10, 0, 10, 0, None), 2: (11, 1, 11, 1, 2), 3: (12, 1.632993, 12, 1.632993, 2),
                4: (13, 2.236068, 13, 2.236068, 2), 5: (14, 2.828427, 14, 2.828427, 2),
                6: (16, 2.828427, 15, 3.415650, 2), 7: (18, 2.828427, 16, 4, 2)}
    for cycle, values in expected.items():
        for got, want in zip(out[cycle], values):
            assert (got is None and want is None) or math.isclose(got, want, abs_tol=1e-6)


def test_labels_of_a_series(spark):
    out = by_cycle(labels.rul_labels(readings(spark, WARM_UP)), "true_rul", "failure_flag")
    assert out == {c: (7 - c, 1 if c == 7 else 0) for c in range(1, 8)}


def test_gap_in_cycles_counts_rows(spark):
    rows = [(1, 1, "train", 1.0), (1, 2, "train", 3.0), (1, 10, "train", 8.0)]
    raw = readings(spark, rows)
    out = by_cycle(features.rolling_features(raw), "rmean_s2_5", "delta_s2")
    assert out == {1: (1.0, None), 2: (2.0, 2.0), 10: (4.0, 5.0)}
    assert by_cycle(labels.rul_labels(raw), "true_rul") == {1: (9,), 2: (8,), 10: (0,)}


def test_null_reading_takes_a_slot(spark):
    rows = [(1, 1, "train", 1.0), (1, 2, "train", None), (1, 3, "train", 5.0)]
    out = by_cycle(features.rolling_features(readings(spark, rows)),
                   "rmean_s2_5", "rstd_s2_5", "delta_s2")
    assert out == {1: (1.0, 0.0, None), 2: (1.0, 0.0, None), 3: (3.0, 2.0, None)}


def test_nan_propagates(spark):
    rows = [(1, 1, "train", 1.0), (1, 2, "train", float("nan")), (1, 3, "train", 5.0)]
    out = by_cycle(features.rolling_features(readings(spark, rows)), "rmean_s2_5")
    assert out[1] == (1.0,) and math.isnan(out[2][0]) and math.isnan(out[3][0])


def test_single_row_and_cap(spark):
    single = by_cycle(features.rolling_features(readings(spark, [(5, 1, "test", 2.0)])),
                      "rstd_s2_5", "delta_s2")
    assert single == {1: (0.0, None)}
    capped = by_cycle(labels.rul_labels(readings(spark, [(1, c, "train", 1.0)
                                                          for c in range(1, 131)])), "true_rul")
    assert [capped[c][0] for c in (1, 5, 6, 130)] == [125, 125, 124, 0]


def test_engine_id_shared_across_splits(spark):
    rows = [(1, c, "train", float(c)) for c in range(1, 8)] + \
           [(1, c, "test", float(c)) for c in range(1, 4)]
    out = labels.rul_labels(readings(spark, rows)).collect()
    flags = {}
    for r in out:
        flags.setdefault(r["dataset_split"], []).append(r["failure_flag"])
        assert r["max_cycle"] == (7 if r["dataset_split"] == "train" else 3)
    assert sum(flags["train"]) == 1 and sum(flags["test"]) == 1
    deltas = features.rolling_features(readings(spark, rows)).where("cycle = 1").collect()
    assert all(r["delta_s2"] is None for r in deltas)


def test_latest_version_wins(spark):
    rows = [(1, 1, "train", 1.0, 0), (1, 1, "train", 9.0, 60), (1, 2, "train", 3.0, 0)]
    out = by_cycle(features.rolling_features(readings(spark, rows)), "rmean_s2_5")
    assert out == {1: (9.0,), 2: (6.0,)}


def test_test_offset(spark):
    rows = [(3, c, "test", 1.0) for c in range(1, 4)] + [(4, 1, "test", 1.0)]
    truth = spark.createDataFrame([(3, 124, "RUL.txt"), (3, 124, "RUL.txt"), (9, 5, "RUL.txt"),
                                   (4, None, "RUL.txt")], "engine_id int, rul int, source_file string")
    offsets = labels.load_rul_truth(truth)
    assert sorted((r.engine_id, r.rul_offset) for r in offsets.collect()) == [(3, 124), (9, 5)]
    corrected = labels.apply_rul_offset(labels.rul_labels(readings(spark, rows)), offsets)
    got = {(r.engine_id, r.cycle): r.true_rul for r in corrected.collect()}
    assert got == {(3, 1): 125, (3, 2): 125, (3, 3): 124, (4, 1): None}


def test_baseline(spark):
    lab = spark.createDataFrame(
        [(1, 1, "train", 1), (1, 2, "train", 0), (2, 1, "train", 3), (2, 2, "train", 2),
         (2, 3, "train", 1), (2, 4, "train", 0)],
        "engine_id int, cycle int, dataset_split string, true_rul int")
    model = metrics.fit_baseline(lab)
    fitted = {r.cycle: r.mean_rul for r in model.collect()}
    assert fitted == {1: 2.0, 2: 1.0, 3: 1.0, 4: 0.0, None: 7 / 6}
    rows = spark.createDataFrame([(9, 2, "test"), (9, 50, "test")],
                                 "engine_id int, cycle int, dataset_split string")
    preds = {r.cycle: r.pred_rul for r in metrics.predict_baseline(rows, model).collect()}
    assert preds == {2: 1.0, 50: pytest.approx(7 / 6)}


def test_metrics_and_improvement(spark):
    errors = spark.createDataFrame([("m", 10.0, 12), ("m", 20.0, 20), ("m", 30.0, 26)],
                                   "model_version string, pred_rul double, true_rul int")
    errors = errors.withColumn("error", F.col("pred_rul") - F.col("true_rul"))
    row = metrics.error_metrics(errors).first()
    assert row.mae == pytest.approx(2.0) and row.rmse == pytest.approx(2.581989, abs=1e-6)
    table = spark.createDataFrame([("baseline_mean", 10.0, 12.0), ("xgb_v1", 8.0, 9.0)],
                                  "model_version string, mae double, rmse double")
    assert metrics.mae_improvement(table).first().improvement_pct == pytest.approx(20.0)
    zero = spark.createDataFrame([("baseline_mean", 0.0, 0.0), ("xgb_v1", 8.0, 9.0)],
                                 "model_version string, mae double, rmse double")
    assert metrics.mae_improvement(zero).first().improvement_pct is None


def test_sample_is_reproducible_and_about_the_right_size(spark):
    rows = spark.range(20000).select(F.col("id").cast("int").alias("engine_id"),
                                     (F.col("id") % 7).cast("int").alias("cycle"))
    one = metrics.bernoulli_sample(rows, 0.1, 11, ("engine_id", "cycle"))
    again = metrics.bernoulli_sample(rows.repartition(5), 0.1, 11, ("engine_id", "cycle"))
    n = one.count()
    assert abs(n - 2000) <= 4 * math.sqrt(20000 * 0.1 * 0.9)
    assert one.exceptAll(again).count() == 0 and again.exceptAll(one).count() == 0
    assert one.exceptAll(rows).count() == 0
