"""Small hand-made cases: odd telemetry lines, notes, versions and loads on one lasting warehouse."""

from __future__ import annotations

from pyspark.sql import functions as F
from fleetlife.operators.runlog import parsed_notes
from fleetlife.plans import quality, readings
from fleetlife.session import scratch_dir
from fleetlife.sources import telemetry
from fleetlife.sources.warehouse import Warehouse

LINE = "1 2 " + " ".join(["1.5"] * 24)


def _lines(spark, lines):
    return spark.createDataFrame([("train_a.txt ", i, line) for i, line in enumerate(lines)],
                                 "source_file string, line_no long, line string").withColumn(
        "received_at", F.lit("2026-01-01").cast("timestamp"))


def test_only_one_carriage_return_is_dropped(spark):
    lines = _lines(spark, [LINE + "\r", LINE + "\r\r", LINE + "\r ", LINE + " \r", LINE + "\n"])
    assert {r.line_no for r in telemetry.parse_lines(lines).collect()} == {0, 3}
    assert {(r.line_no, r.reason) for r in telemetry.reject_lines(lines).collect()} == {
        (1, "not_numeric"), (2, "not_numeric"), (4, "not_numeric")}


def test_numbers_out_of_range_are_rejected(spark):
    lines = _lines(spark, ["99999999999" + LINE[1:], LINE[:-3] + "1e999", LINE[:-3] + "NaN", LINE[:-4]])
    assert [r.reason for r in telemetry.reject_lines(lines).orderBy("line_no").collect()] == [
        "not_numeric", "not_numeric", "not_numeric", "field_count"]


def test_notes_with_text_after_the_json_are_not_json(spark):
    notes = ['{"mae_improvement_pct": 1.5, "validation_passed": true}', '{"validation_passed": true}}',
             '{"validation_passed": true} junk', "Task failed: load", None]
    runs = spark.createDataFrame([(i, n) for i, n in enumerate(notes)], "run_id long, notes string")
    found = {r.run_id: (r.note_kind, r.validation_passed) for r in parsed_notes(runs).collect()}
    assert found == {0: ("json", True), 1: ("other", None), 2: ("other", None), 3: ("failure", None),
                     4: ("null", None)}


def test_versions_beyond_six_digits_are_read(spark):
    wh = Warehouse(spark, scratch_dir(spark, "versions"))
    spark.range(1).write.parquet(wh.version_path("t", 999_999))
    wh.commit("t", spark.range(2))
    assert wh.current_version("t") == 1_000_000
    assert wh.read("t").count() == 2


def test_validation_keeps_each_check(spark, sf0001):
    wh = Warehouse(spark, scratch_dir(spark, "checks"))
    quality.validate_raw_readings(spark, sf0001, warehouse=wh)
    assert wh.read("validation_checks").count() == 55
