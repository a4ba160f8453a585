"""Looking up one engine in the copy laid out by engine, the benchmark table and the alert curve."""

from __future__ import annotations

import math

import pytest

from fleetlife.config import READINGS_SCHEMA
from fleetlife.operators import metrics, stats
from fleetlife.plans import benchmark, evaluation, readings
from fleetlife.session import WAREHOUSE_CONF, scratch_dir
from fleetlife.sources import tables
from fleetlife.sources.lookup import engine_rows, store_by_engine
from fleetlife.sources.warehouse import Warehouse


def test_lookup_reads_few_files_and_the_same_rows(spark, sf001):
    wh = Warehouse(spark, scratch_dir(spark, "wh-lookup"))
    raw = tables.readings(spark, sf001)
    assert engine_rows(wh, 3) is None
    store_by_engine(wh, raw, raw_version=4, rows_per_bucket=500)
    assert engine_rows(wh, 3, raw_version=5) is None
    stored = spark.read.parquet(wh.current_path("readings_by_engine"))
    assert stored.count() == raw.count()
    for engine in (1, 3, -7):
        held = engine_rows(wh, engine, raw_version=4)
        assert stats.engine_history(held, engine, "test").collect() == stats.engine_history(raw, engine, "test").collect()
        assert len(held.inputFiles()) <= len(stored.inputFiles()) / 10


def test_a_very_long_engine_is_cut_into_files_by_cycle(spark):
    wh = Warehouse(spark, scratch_dir(spark, "wh-lookup"))
    raw = spark.range(4000).selectExpr("1 AS engine_id", "cast(id AS int) AS cycle", "'train' AS dataset_split")
    raw = tables.conform(raw.unionByName(raw.limit(1).selectExpr(
        "cast(NULL AS int) AS engine_id", "cycle", "dataset_split")), "sensor_readings")
    store_by_engine(wh, raw)
    held = engine_rows(wh, 1)
    assert held.schema == READINGS_SCHEMA and len(held.inputFiles()) > 8
    spans = held.selectExpr("input_file_name() AS f", "cycle").groupBy("f").agg({"cycle": "min"}).count()
    ends = held.selectExpr("input_file_name() AS f", "cycle").groupBy("f").agg({"cycle": "count"}).collect()
    assert spans == len(ends) and max(r[1] for r in ends) < 1000


def test_engine_history_uses_the_copy_of_the_current_table_only(spark, sf0001):
    wh = Warehouse(spark, scratch_dir(spark, "wh-lookup"))
    spark.conf.set(WAREHOUSE_CONF, wh.root)
    try:
        wh.commit("sensor_readings", tables.readings(spark, sf0001))
        plain = readings.engine_history(spark, sf0001)
        readings.organize_lookups(spark, sf0001)
        found = readings.engine_history(spark, sf0001)
        assert found.collect() == plain.collect()
        assert all("readings_by_engine" in f for f in found.inputFiles())
        wh.commit("sensor_readings", tables.readings(spark, sf0001))
        assert not any("readings_by_engine" in f for f in readings.engine_history(spark, sf0001).inputFiles())
    finally:
        spark.conf.unset(WAREHOUSE_CONF)


def test_benchmark_report_fills_every_metric(spark, sf0001):
    found = {r.metric: r for r in benchmark.benchmark_report(spark, sf0001).collect()}
    assert found["rows_ingested"].value == readings.stage_readings(spark, sf0001).count()
    assert found["rows_ingested"].met is None and found["lookup_indexed"].met is None
    assert found["feature_build"].met == (found["feature_build"].elapsed_ms < 30_000)
    assert found["validation_pass_rate"].met == (found["validation_pass_rate"].value >= 1)
    assert {k for k, r in found.items() if r.elapsed_ms is not None} == {
        "feature_build", "lookup_unindexed", "lookup_indexed"}
    assert len(found) == 7


def test_alert_curve_against_counting_each_threshold(spark):
    rows = [("a", 0, 0.0), ("a", 3, 2.5), ("a", 3, math.nan), ("a", 200, 1.0), ("a", 5, None), ("a", 7, -4.0),
            ("a", 9, math.inf), ("b", 300, 400.0), (None, 1, 1.0)]
    scored = spark.createDataFrame(rows, "model_version string, cycles_left int, pred_rul double")
    found = metrics.alert_curve(scored, top=10).collect()
    assert len(found) == 3 * 11
    for r in found:
        own = [(left <= r.threshold, p is not None and p <= r.threshold) for m, left, p in rows if m == r.model_version]
        near, alerts, caught = sum(n for n, _ in own), sum(a for _, a in own), sum(n and a for n, a in own)
        assert (r.near_failure, r.alerts, r.caught) == (near, alerts, caught)
        assert r.precision == (pytest.approx(caught / alerts) if alerts else None)
        assert r.recall == (pytest.approx(caught / near) if near else None)


def test_alert_threshold_curve_covers_all_thresholds(spark, sf0001):
    found = evaluation.alert_threshold_curve(spark, sf0001).orderBy("model_version", "threshold").collect()
    models = {r.model_version for r in found}
    assert models and len(found) == 125 * len(models)
    for a, b in zip(found, found[1:]):
        if a.model_version == b.model_version:
            assert a.near_failure <= b.near_failure and a.alerts <= b.alerts and a.caught <= b.caught
