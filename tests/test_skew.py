"""The split path for very large series gives exactly the single-task results."""

from __future__ import annotations

from fleetlife.operators import features, labels, series
from fleetlife.sources import tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_series_split_matches_whole_series(spark, sf001):
    raw = tables.readings(spark, sf001)
    whole = features.rolling_features(raw, with_max_cycle=True)
    split = features.rolling_features(raw, with_max_cycle=True, max_series_rows=400,
                                      chunk_rows=151, bucket_cycles=97)
    _same(whole, split)


def test_hot_series_are_detected_and_counted(spark, sf001):
    raw = tables.readings(spark, sf001).select("engine_id", "cycle", "dataset_split",
                                                "ingested_at")
    ordinary, hot, n_hot = series.split_hot_series(raw, 1000)
    assert n_hot >= 1
    assert hot.select("engine_id", "dataset_split").distinct().count() == n_hot
    assert ordinary.count() + hot.count() == raw.count()


def test_labels_split_matches_whole(spark, sf001):
    raw = tables.readings(spark, sf001)
    _same(labels.rul_labels(raw, at="2027-01-01 00:00:00"),
          labels.rul_labels(raw, at="2027-01-01 00:00:00", max_series_rows=300, chunk_rows=50,
                            bucket_cycles=31))
