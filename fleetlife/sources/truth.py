"""The remaining-life truth file: one integer per line, line n for test engine n."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_rul_truth_text(spark: SparkSession, path: str) -> DataFrame:
    """Truth rows ``(engine_id, rul, source_file)`` from text files.

    Each file is read whole so a value keeps its line number, which is the
    engine id; blank lines are dropped and a non-integer value reads as NULL.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("source_file"), "value")
    lines = files.select("source_file", F.posexplode(F.split("value", "\n")).alias("i", "text"))
    text = F.trim(F.regexp_replace("text", r"\r\z", ""))
    return (lines.where(text != "")
            .select((F.col("i") + 1).cast("int").alias("engine_id"),
                    text.try_cast(T.IntegerType()).alias("rul"), "source_file"))
