"""Versioned and generation tables: what readers see after writes and interrupted writes."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlife.session import scratch_dir
from fleetlife.sources.warehouse import Warehouse


def test_generations_replace_only_their_buckets(spark):
    wh = Warehouse(spark, scratch_dir(spark, "wh-gen"))
    first = spark.createDataFrame([(b, f"v1-{b}") for b in range(4)], "b int, value string")
    wh.write_generation("t", first, "b")
    second = spark.createDataFrame([(1, "v2-1"), (3, "v2-3")], "b int, value string")
    wh.write_generation("t", second, "b")
    got = {r.b: r.value for r in wh.read_buckets("t", "b").collect()}
    assert got == {0: "v1-0", 1: "v2-1", 2: "v1-2", 3: "v2-3"}
    assert wh.bucket_generations("t") == {0: 1, 1: 2, 2: 1, 3: 2}
    only = {r.b for r in wh.read_buckets("t", "b", [2, 3]).collect()}
    assert only == {2, 3}


def test_uncommitted_generation_is_ignored(spark):
    wh = Warehouse(spark, scratch_dir(spark, "wh-gen"))
    wh.write_generation("t", spark.createDataFrame([(0, "old")], "b int, value string"), "b")
    broken = wh.path("t", "generation_000002")
    (spark.createDataFrame([(0, "half-written")], "b int, value string")
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("b").parquet(broken))
    assert [r.value for r in wh.read_buckets("t", "b").collect()] == ["old"]
    assert wh.write_generation("t", spark.createDataFrame([(0, "new")], "b int, value string"),
                               "b") == 3
    assert [r.value for r in wh.read_buckets("t", "b").collect()] == ["new"]
    assert wh.exists(broken)


def test_versions_keep_history(spark):
    wh = Warehouse(spark, scratch_dir(spark, "wh-ver"))
    wh.commit("t", spark.range(3))
    latest = wh.commit("t", spark.range(5).where(F.col("id") > 2))
    assert sorted(r.id for r in latest.collect()) == [3, 4]
    assert wh.current_version("t") == 2 and wh.exists(wh.version_path("t", 1))
