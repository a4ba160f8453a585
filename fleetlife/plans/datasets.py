"""Load the raw tables of several datasets that use the same engine numbers.

A file's name tells its dataset: ``train_FX7_02.txt`` belongs to ``FX7``.  The
readings of all datasets lie in one table whose parts are the datasets, so
loading one of them replaces its part and leaves the others alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import DATASET_READINGS_SCHEMA, GRAIN
from fleetlife.operators.dedupe import latest_by
from fleetlife.plans.archives import extract_archive_lines
from fleetlife.session import warehouse_dir
from fleetlife.sources import tables, telemetry
from fleetlife.sources.warehouse import Warehouse

TABLE = "dataset_readings"


def received_lines(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Lines of received files and of archive members, each with its dataset.

    ``source_file`` is the file's name, or the archive's path, ``!`` and the member.
    """
    arrived = tables.archives(spark, data_dir).select(
        F.col("path").alias("archive_path"), F.col("modification_time").alias("received_at"))
    unpacked = extract_archive_lines(spark, data_dir, warehouse).join(arrived, "archive_path").select(
        F.concat_ws("!", "archive_path", "member").alias("source_file"), "line_no", "line", "received_at")
    files = tables.reading_lines(spark, data_dir).withColumn(
        "source_file", telemetry.file_name(F.col("source_file")))
    return files.unionByName(unpacked).withColumn(
        "dataset", telemetry.dataset_from_name(F.col("source_file")))


def dataset_rows(parsed: DataFrame) -> DataFrame:
    """One reading per dataset and key: latest arrival, then greatest file name, then line number."""
    valid = telemetry.parse_lines(parsed, extra=("dataset", "received_at"))
    best = latest_by(valid.withColumn("ingested_at", F.col("received_at")), ["dataset", *GRAIN],
                     ["received_at", "source_file", "line_no"])
    return best.select(*DATASET_READINGS_SCHEMA.fieldNames())


def load_datasets(spark: SparkSession, data_dir: str, dataset: str | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Build the raw table of one dataset, or of all, from everything received; return what was loaded.

    Lines that can't be parsed go to the table ``dataset_rejects``, and the rows
    taken in per dataset to ``dataset_loads``.  A dataset without valid lines
    gives no rows and keeps what was loaded before.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    lines = received_lines(spark, data_dir, wh)
    if dataset is not None:
        lines = lines.where(F.col("dataset") == dataset)
    parsed = telemetry.tokenize(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = telemetry.reject_lines(parsed)
        wh.commit("dataset_rejects", rejected.withColumn(
            "dataset", telemetry.dataset_from_name(F.col("source_file"))))
        wh.replace_parts(TABLE, dataset_rows(parsed), "dataset")
    finally:
        parsed.unpersist()
    loaded = wh.read_parts(TABLE, "dataset", DATASET_READINGS_SCHEMA, dataset)
    wh.commit("dataset_loads", loaded.groupBy("dataset").agg(F.count("*").alias("rows_ingested")))
    return loaded.select(*DATASET_READINGS_SCHEMA.fieldNames())
