"""Truth text files, schema conforming, lineage stamps, split stacking and materialization."""

from __future__ import annotations

from datetime import datetime

from fleetlife.config import READINGS_SCHEMA
from fleetlife.session import scratch_dir
from fleetlife.sources import tables, telemetry
from fleetlife.sources.truth import read_rul_truth_text
from fleetlife.sources.warehouse import Warehouse

AT = datetime(2026, 2, 1)


def test_truth_text_line_number_is_engine(spark):
    path = scratch_dir(spark, "truth")
    spark.createDataFrame([("112\n98\r\n\n69\n",)], "value string").coalesce(1) \
        .write.text(path)
    rows = sorted((r.engine_id, r.rul) for r in read_rul_truth_text(spark, path).collect())
    assert rows == [(1, 112), (2, 98), (4, 69)]


def test_conform_orders_casts_and_fills(spark):
    df = spark.createDataFrame([(2, "1", "train", 5.5)],
                               "cycle int, engine_id string, dataset_split string, s2 double")
    out = tables.conform(df, "sensor_readings", at=AT)
    assert out.schema.fieldNames() == READINGS_SCHEMA.fieldNames()
    row = out.first()
    assert (row.engine_id, row.cycle, row.s2, row.s3, row.ingested_at) == (1, 2, 5.5, None, AT)


def test_text_files_keep_line_numbers_and_lineage(spark):
    path = scratch_dir(spark, "text")
    # made-up telemetry text with a trailing newline
    spark.createDataFrame([("a 1\nb 2\n",)], "value string").coalesce(1).write.text(path)
    lines = telemetry.read_telemetry_text(spark, path).collect()
    # the text writer ends each row with a newline, so the file ends with an empty line
    assert [(r.line_no, r.line) for r in lines] == [(1, "a 1"), (2, "b 2"), (3, "")]
    stamped = tables.stamp_lineage(spark.read.text(path), at=AT).first()
    assert stamped.source_file.startswith("part-") and stamped.ingested_at == AT


def test_combine_and_filter_splits(spark):
    a = spark.createDataFrame([(1,)], "engine_id int")
    both = tables.combine_splits(a, a)
    assert sorted(r.dataset_split for r in both.collect()) == ["test", "train"]
    assert tables.filter_split(both, "test").count() == 1


def test_materialize_kinds(spark):
    wh = Warehouse(spark, scratch_dir(spark, "wh-mat"))
    df = spark.range(3)
    wh.materialize(df, "three_rows", "view")
    assert spark.table("three_rows").count() == 3
    assert wh.materialize(df, "three_rows", "table").count() == 3
    assert wh.current_version("three_rows") == 1
