"""Loading datasets apart, refreshing the marts after a load, and judging models on held-out engines."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlife.config import GRAIN, LINES_SCHEMA, MEASURES
from fleetlife.operators import features
from fleetlife.operators.asof import last_before
from fleetlife.plans import datasets, evaluation
from fleetlife.session import scratch_dir
from fleetlife.sources import tables, telemetry
from fleetlife.sources.warehouse import Warehouse

DAY = datetime(2026, 3, 1)


def same(a, b):
    columns = sorted(a.columns)
    a, b = a.select(columns), b.select(columns)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def line(engine, cycle, value):
    return " ".join([str(engine), str(cycle), *[str(value)] * len(MEASURES)])


def test_equal_keys_in_two_datasets_stay_apart(spark):
    lines = [("train_FX1_a.txt", 1, line(1, 1, 1.5), DAY), ("in/train_FX1_b.txt", 1, line(1, 1, 2.5), DAY),
             ("train_FX2.txt", 1, line(1, 1, 3.5), DAY), ("test_fx2.txt", 1, line(1, 1, 4.5), DAY),
             ("train_FX2.txt", 2, "1 2 x", DAY), ("other_FX2.txt", 1, line(9, 9, 9), DAY)]
    parsed = telemetry.tokenize(spark.createDataFrame(lines, LINES_SCHEMA).withColumn(
        "dataset", telemetry.dataset_from_name(F.col("source_file"))))
    found = {(r.dataset, r.dataset_split, r.engine_id, r.cycle): r.s2 for r in datasets.dataset_rows(parsed).collect()}
    assert found == {("FX1", "train", 1, 1): 1.5 + ("train_FX1_a.txt" < "in/train_FX1_b.txt"),
                     ("FX2", "train", 1, 1): 3.5, ("fx2", "test", 1, 1): 4.5}


def test_one_dataset_is_replaced_alone(spark, sf0001):
    wh = Warehouse(spark, scratch_dir(spark, "wh-datasets"))
    everything = datasets.load_datasets(spark, sf0001, warehouse=wh)
    keys = ["dataset", *GRAIN]
    assert everything.count() == everything.select(keys).distinct().count() > 0
    names = sorted(r[0] for r in everything.select("dataset").distinct().collect())
    one = datasets.load_datasets(spark, sf0001, names[0], Warehouse(spark, scratch_dir(spark, "wh-datasets")))
    same(one, everything.where(F.col("dataset") == names[0]))
    same(datasets.load_datasets(spark, sf0001, names[0], wh), one)
    same(datasets.load_datasets(spark, sf0001, warehouse=wh), everything)
    received = datasets.received_lines(spark, sf0001, wh)
    same(wh.read("dataset_rejects").drop("dataset"), telemetry.reject_lines(received))
    loads = {r.dataset: r.rows_ingested for r in wh.read("dataset_loads").collect()}
    assert sorted(loads) == names and sum(loads.values()) == everything.count()
    assert datasets.load_datasets(spark, sf0001, "no such", wh).isEmpty()


def test_scores_are_outdated_by_any_late_input(spark):
    rows = [(1, c, "test", DAY + timedelta(days=9 if c == 5 else 0)) for c in range(1, 41)]
    readings = spark.createDataFrame(rows, "engine_id int, cycle int, dataset_split string, ingested_at timestamp")
    scores = spark.createDataFrame([(c, 1, c, "test", "m", 1.0, DAY + timedelta(days=9 if c == 7 else 1))
                                    for c in (4, 5, 7, 24, 25, 99)], tables.TABLE_SCHEMAS["model_predictions"])
    for limits in ({}, {"max_series_rows": 10, "chunk_rows": 23, "bucket_cycles": 7}):
        found = features.outdated_inputs(readings, scores, **limits).collect()
        assert {(r.cycle, r.late_inputs, r.inputs_at) for r in found} == {
            (c, 1, DAY + timedelta(days=9)) for c in (5, 24)}


def test_drift_adds_up_to_last_minus_first(spark, sf0001):
    rows = evaluation.model_drift_by_run(spark, sf0001).orderBy("run_id").collect()
    for version in {r.model_version for r in rows}:
        own = [r for r in rows if r.model_version == version]
        assert sum(r.mae_change or 0 for r in own) == pytest.approx(own[-1].mae - own[0].mae)
        assert [r.prev_run_id for r in own] == [None, *[r.run_id for r in own[:-1]]]


@pytest.mark.parametrize("hours", [[], [5], [5, 5, 6, 200, 201, 201]])
def test_events_get_the_last_mark_before_them(spark, hours):
    def at(hour):
        return DAY + timedelta(hours=hour)

    marks = spark.createDataFrame([(i, at(h)) for i, h in enumerate(hours)] + [(99, None)], "run long, since timestamp")
    events = spark.createDataFrame([(h, at(h)) for h in range(0, 300, 5)] + [(-1, None)], "hour int, time timestamp")
    found = {r.hour: r.run for r in last_before(events, "time", marks, "since", "run").collect()}
    assert found == {h: max(((m, i) for i, m in enumerate(hours) if m <= h), default=(0, None))[1]
                     for h in range(0, 300, 5)}
