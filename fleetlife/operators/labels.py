"""Remaining-useful-life labels and their correction for test series.

Each reading is labelled with the cycles left until its series' last
observed cycle, capped at 125.  Training series run to failure, so that is
their true remaining life.  Test series stop early: the truth table says how
many cycles each had left after its last observed one, and that offset is
added before capping when test labels are used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.config import GRAIN, RUL_CAP, SERIES_KEYS
from fleetlife.functions.rul import audit_ts, capped_rul, failure_flag, raw_rul
from fleetlife.operators.series import series_frames

LABEL_COLUMNS = (*GRAIN, "max_cycle", "true_rul", "failure_flag", "created_at")


def with_labels(frames: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Add ``true_rul`` and ``failure_flag`` to rows that carry ``max_cycle``."""
    return (frames
            .withColumn("true_rul", capped_rul(raw_rul(F.col("max_cycle"), F.col("cycle")), cap))
            .withColumn("failure_flag", failure_flag(F.col("cycle"), F.col("max_cycle"))))


def rul_labels(raw: DataFrame, cap: int = RUL_CAP, at=None, **kw) -> DataFrame:
    """Label mart: one row per latest reading with max_cycle, true_rul, failure_flag, created_at."""
    frames = series_frames(raw, lambda w: [], lookback=0, with_max_cycle=True, **kw)
    return (with_labels(frames, cap)
            .select(*GRAIN, "max_cycle", "true_rul", "failure_flag",
                    audit_ts(at).alias("created_at")))


def load_rul_truth(truth: DataFrame) -> DataFrame:
    """One offset per test engine: rows with a NULL ``rul`` are dropped, repeats collapse.

    Engines without readings are kept; the truth table is the authority for
    what it lists.
    """
    return (truth.where(F.col("rul").isNotNull())
            .groupBy("engine_id").agg(F.max("rul").alias("rul_offset"))
            .select("engine_id", F.lit("test").alias("dataset_split"),
                    F.col("rul_offset").cast("int").alias("rul_offset")))


def apply_rul_offset(labels: DataFrame, offsets: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Corrected labels: ``least(max_cycle - cycle + rul_offset, cap)``.

    The offset applies to rows whose split is exactly ``'test'``; other
    splits get 0 and a test engine without truth gets NULL (so its label is
    NULL rather than the cap).
    """
    joined = labels.join(offsets.select(*SERIES_KEYS, F.col("rul_offset").alias("_truth")),
                         list(SERIES_KEYS), "left")
    offset = F.when(F.col("dataset_split") == "test", F.col("_truth")).otherwise(F.lit(0))
    return (joined.withColumn("rul_offset", offset.cast("int"))
            .withColumn("true_rul", capped_rul(
                raw_rul(F.col("max_cycle"), F.col("cycle")) + F.col("rul_offset"), cap))
            .select(*GRAIN, "max_cycle", "rul_offset", "true_rul"))
