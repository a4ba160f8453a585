"""Scans of the warehouse's Parquet tables with fixed, explicit schemas.

Nothing is inferred: every table has a declared schema, so a scan reads
only the columns a plan asks for and pushes its filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named tables under ``data_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def reading_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_updates")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archives")


def rul_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rul_truth")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def sensor_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_limits")


def conform(df: DataFrame, table: str, at=None, defaults: dict | None = None) -> DataFrame:
    """Rows shaped to a table's schema: its columns in order, cast to its types.

    A column the rows lack takes its default (``ingested_at`` and
    ``created_at`` the load time, others from ``defaults``) or NULL.
    """
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    fill = {"ingested_at": stamp, "created_at": stamp, **{k: F.lit(v) for k, v in (defaults or {}).items()}}
    cols = []
    for field in TABLE_SCHEMAS[table].fields:
        if field.name in df.columns:
            value = F.col(field.name)
        else:
            value = fill.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stamp_lineage(df: DataFrame, at=None) -> DataFrame:
    """Add ``source_file`` (the file each row was read from) and ``ingested_at`` (load time)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("source_file", F.col("_metadata.file_name")).withColumn("ingested_at", stamp)


def combine_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Tag two inputs with their split and stack them, keeping every row."""
    return (train.withColumn("dataset_split", F.lit("train"))
            .unionByName(test.withColumn("dataset_split", F.lit("test"))))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Rows of one split, compared exactly."""
    return df.where(F.col("dataset_split") == split)
