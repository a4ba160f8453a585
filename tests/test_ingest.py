"""Telemetry parsing, rejects, staging CSV, upsert laws and the line load."""

from __future__ import annotations

from datetime import datetime

from fleetlife.config import LINES_SCHEMA
from fleetlife.sources import tables, telemetry

GOOD = "1 7 -0.0007 -0.0004 100.0 518.67 641.82 1589.70 1400.60 14.62 21.61 554.36 2388.06 " \
       "9046.19 1.30 47.47 521.66 2388.02 8138.62 8.4195 0.03 392 2388 100.00 39.06 23.4190"
ARRIVED = datetime(2026, 5, 1, 12, 0)


def lines_df(spark, rows):
    return spark.createDataFrame([(f, n, text, ARRIVED) for f, n, text in rows], LINES_SCHEMA)


def test_dirty_lines_are_parsed_or_rejected_once(spark):
    # Made-up telemetry lines, one per kind of dirt.
    rows = [
        ("train_a.txt", 1, GOOD + "  \r"),
        ("train_a.txt", 2, "\t" + GOOD.replace(" ", "  ")),
        ("train_a.txt", 3, "   "),
        ("train_a.txt", 4, ""),
        ("train_a.txt", 5, "1 8 0.1"),
        ("train_a.txt", 6, GOOD.replace("641.82", "NaN")),
        ("train_a.txt", 7, GOOD.replace("641.82", "1.2.3")),
        ("train_a.txt", 8, GOOD.replace("641.82", "Infinity")),
        ("train_a.txt", 9, " ".join(["engine_id", "cycle"] + [f"c{i}" for i in range(24)])),
        ("train_a.txt", 10, GOOD.replace("1 7", "99999999999 7", 1)),
        ("other_b.txt", 1, GOOD),
        ("test_c.txt", 1, GOOD.replace("1 7", "+3 9", 1)),
        ("train_a.txt", 11, GOOD.replace("641.82", "1e400")),
    ]
    lines = lines_df(spark, rows)
    parsed = {(r.source_file, r.line_no): r for r in telemetry.parse_lines(lines).collect()}
    rejects = {(r.source_file, r.line_no): r.reason for r in telemetry.reject_lines(lines).collect()}
    assert set(parsed) == {("train_a.txt", 1), ("train_a.txt", 2), ("test_c.txt", 1)}
    assert parsed[("train_a.txt", 1)].s2 == 641.82 and parsed[("train_a.txt", 1)].dataset_split == "train"
    assert parsed[("test_c.txt", 1)].engine_id == 3 and parsed[("test_c.txt", 1)].dataset_split == "test"
    assert rejects == {("train_a.txt", 5): "field_count", ("train_a.txt", 6): "not_numeric",
                       ("train_a.txt", 7): "not_numeric", ("train_a.txt", 8): "not_numeric",
                       ("train_a.txt", 9): "not_numeric", ("train_a.txt", 10): "not_numeric",
                       ("other_b.txt", 1): "bad_prefix", ("train_a.txt", 11): "not_numeric"}
    quality = {r.source_file: (r.valid, r.rejected, r.skipped)
               for r in telemetry.line_quality(lines).collect()}
    assert quality["train_a.txt"] == (2, 7, 2)
