"""Each quality rule against small made-up rows that break it in known ways."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlife.config import MEASURES, READINGS_SCHEMA
from fleetlife.operators import quality
from fleetlife.plans.quality import run_custom_tests

T0 = datetime(2026, 4, 1)
BOUNDS = {m: (0.0, 1000.0) for m in MEASURES}


def rows(spark, spec):
    """(engine_id, cycle, split, s2, source_file, seconds) rows with other measures at 1.0."""
    out = []
    for engine, cycle, split, s2, source, sec in spec:
        values = {m: 1.0 for m in MEASURES}
        values["s2"] = s2
        out.append((engine, cycle, split, *values.values(), T0 + timedelta(seconds=sec), source))
    return spark.createDataFrame(out, READINGS_SCHEMA)


def test_each_rule_counts_its_rows(spark):
    # made-up readings: clean, NULL sensor, out of range, NaN, odd split, bad keys, repeats
    raw = rows(spark, [
        (1, 1, "train", 5.0, "a", 0),
        (1, 2, "train", None, "a", 0),
        (1, 3, "train", 2000.0, "b", 0),
        (1, 4, "train", float("nan"), "b", 0),
        (2, 1, "dev", 5.0, None, 0),
        (0, 0, "test", 5.0, None, 0),
        (3, 5, "train", 5.0, "c", 0),
        (3, 5, "train", 6.0, "c", 9),
        (3, 5, "Train", 5.0, "c", 0),
    ])
    nn = {r.column_name: r.failed_rows for r in quality.check_not_null(raw).collect()}
    assert nn["s2"] == 1 and nn["engine_id"] == 0 and sum(nn.values()) == 1
    assert quality.check_accepted_values(raw).first().failed_rows == 2
    uniq = {r.scope: (r.duplicate_keys, r.failed_rows) for r in quality.check_unique_grain(raw).collect()}
    assert uniq == {"all": (1, 2), "train": (1, 2)}
    bounds = {r.sensor: r.failed_rows for r in quality.check_between(raw, BOUNDS).collect()}
    assert bounds["s2"] == 2 and bounds["s3"] == 0
    mins = {r.column_name: (r.observed_min, r.failed_rows, r.success)
            for r in quality.check_min_keys(raw).collect()}
    assert mins == {"engine_id": (0, 1, False), "cycle": (0, 1, False)}
    count = quality.check_row_count(raw, 1, 5, F.col("dataset_split") == "train").first()
    assert (count.row_count, count.success) == (6, False)

    reasons = {(r.engine_id, r.cycle, r.dataset_split, r.ingested_at): r.reasons
               for r in quality.quarantine(raw, BOUNDS).collect()}
    assert reasons[(1, 2, "train", T0)] == ["null_measure"]
    assert reasons[(1, 3, "train", T0)] == ["out_of_bounds"]
    assert reasons[(1, 4, "train", T0)] == ["out_of_bounds"]
    assert reasons[(2, 1, "dev", T0)] == ["bad_split"]
    assert reasons[(0, 0, "test", T0)] == ["bad_key"]
    assert reasons[(3, 5, "train", T0)] == ["duplicate_key"]
    assert reasons[(3, 5, "Train", T0)] == ["bad_split"]
    assert (1, 1, "train", T0) not in reasons

    summary, detail = quality.validation_suite(raw, BOUNDS, 1, 5)
    s = summary.first()
    assert s.checks == detail.count() == 55
    # NULL, two out of range, bad keys, two train repeats; split values are not a suite rule
    assert s.failed_rows == 6 and not s.success
    by_file = {r.source_file: (r.rows, r.failed_rows) for r in quality.quality_by_file(raw, BOUNDS).collect()}
    assert by_file == {"a": (2, 1), "b": (2, 2), None: (2, 2), "c": (3, 3)}


def test_length_limits_count_characters(spark):
    df = spark.createDataFrame([("é" * 10,), ("x" * 11,), (None,)], "dataset_split string")
    row = quality.check_length(df, "sensor_readings", [("dataset_split", 10)]).first()
    assert (row.failed_rows, row.success) == (1, False)


def test_callers_tests_count_false_rows_only_and_stop_the_run(spark, sf0001):
    rows = spark.createDataFrame([(1, 2.0), (2, None), (2, -1.0), (3, 0.0)], "a int, b double")
    tests = [("positive", "t", "b > 0"), ("not positive", "t", ~(F.col("b") > 0)), ("small", "u", "a < 9")]
    found = {r.test: (r.relation, r.rows, r.failures, r.success)
             for r in quality.custom_tests({"t": rows, "u": rows.limit(2)}, tests).collect()}
    assert found == {"positive": ("t", 4, 2, False), "not positive": ("t", 4, 1, False), "small": ("u", 2, 0, True)}
    with pytest.raises(quality.ValidationError, match="never$"):
        run_custom_tests(spark, sf0001, [("ever", "raw", "true"), ("never", "raw", "false")], fail_on_error=True)
