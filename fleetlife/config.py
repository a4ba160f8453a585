"""Column names, table schemas and defaults shared by every job.

The telemetry is a panel of multivariate time series: one series per
``(engine_id, dataset_split)``, ordered by the integer ``cycle``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

SERIES_KEYS = ("engine_id", "dataset_split")
GRAIN = ("engine_id", "cycle", "dataset_split")
PREDICTION_KEY = GRAIN + ("model_version",)

# Operating settings and the 21 sensor channels of a reading, in file order.
SETTINGS = ("op1", "op2", "op3")
SENSORS = tuple(f"s{i}" for i in range(1, 22))
MEASURES = SETTINGS + SENSORS

# The 14 informative sensors used for features; the other seven sensors and
# the three settings are constant or nearly so on this fleet.
INFORMATIVE_SENSORS = (
    "s2", "s3", "s4", "s7", "s8", "s9", "s11",
    "s12", "s13", "s14", "s15", "s17", "s20", "s21",
)

# Rolling window sizes, in readings, of the feature mart.
FEATURE_WINDOWS = (5, 20)

# Remaining useful life is capped (piecewise-linear target): early cycles of
# a long life all count as "healthy" at this value.
RUL_CAP = 125

ACCEPTED_SPLITS = ("train", "test")

BASELINE_VERSION = "baseline_mean"
BOOSTED_VERSION = "xgb_v1"

# Declared character widths of string columns in the warehouse tables.
COLUMN_WIDTHS = (
    ("sensor_readings", "dataset_split", 10),
    ("sensor_readings", "source_file", 50),
    ("model_predictions", "model_version", 50),
    ("run_log", "dag_run_id", 100),
    ("run_log", "status", 20),
)

# Default build stamp for reproducible rebuilds of the marts; jobs that run
# on a schedule pass their own run time instead.
REPRODUCIBLE_BUILD_TS = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


_MEASURE_FIELDS = [(m, T.DoubleType()) for m in MEASURES]

READINGS_SCHEMA = T.StructType(
    _fields(
        ("engine_id", T.IntegerType()),
        ("cycle", T.IntegerType()),
        ("dataset_split", T.StringType()),
        *_MEASURE_FIELDS,
        ("ingested_at", T.TimestampType()),
        ("source_file", T.StringType()),
    )
)

# Readings of several datasets, which use the same engine numbers.
DATASET_READINGS_SCHEMA = T.StructType([T.StructField("dataset", T.StringType(), True), *READINGS_SCHEMA])

LINES_SCHEMA = T.StructType(
    _fields(
        ("source_file", T.StringType()),
        ("line_no", T.LongType()),
        ("line", T.StringType()),
        ("received_at", T.TimestampType()),
    )
)

ARCHIVES_SCHEMA = T.StructType(
    _fields(
        ("path", T.StringType()),
        ("modification_time", T.TimestampType()),
        ("length", T.LongType()),
        ("content", T.BinaryType()),
    )
)

TRUTH_SCHEMA = T.StructType(
    _fields(
        ("engine_id", T.IntegerType()),
        ("rul", T.IntegerType()),
        ("source_file", T.StringType()),
    )
)

PREDICTIONS_SCHEMA = T.StructType(
    _fields(
        ("id", T.LongType()),
        ("engine_id", T.IntegerType()),
        ("cycle", T.IntegerType()),
        ("dataset_split", T.StringType()),
        ("model_version", T.StringType()),
        ("pred_rul", T.DoubleType()),
        ("prediction_ts", T.TimestampType()),
    )
)

RUN_LOG_SCHEMA = T.StructType(
    _fields(
        ("run_id", T.LongType()),
        ("dag_run_id", T.StringType()),
        ("start_ts", T.TimestampType()),
        ("end_ts", T.TimestampType()),
        ("rows_ingested", T.IntegerType()),
        ("rows_failed_validation", T.IntegerType()),
        ("transform_runtime_s", T.DoubleType()),
        ("model_mae", T.DoubleType()),
        ("status", T.StringType()),
        ("notes", T.StringType()),
        ("created_at", T.TimestampType()),
    )
)

# Like the predictions, with the run that made each of them.
RUN_SCORES_SCHEMA = T.StructType(
    [PREDICTIONS_SCHEMA["id"], T.StructField("run_id", T.LongType(), True), *PREDICTIONS_SCHEMA.fields[1:]]
)

LIMITS_SCHEMA = T.StructType(
    _fields(
        ("sensor", T.StringType()),
        ("lower", T.DoubleType()),
        ("upper", T.DoubleType()),
        ("informative", T.BooleanType()),
        ("unit", T.StringType()),
    )
)

# Parsed telemetry: the line's identity followed by the 26 typed fields.
PARSED_SCHEMA = T.StructType(
    _fields(
        ("source_file", T.StringType()),
        ("line_no", T.LongType()),
        ("engine_id", T.IntegerType()),
        ("cycle", T.IntegerType()),
        ("dataset_split", T.StringType()),
        *_MEASURE_FIELDS,
    )
)

TABLE_SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "reading_updates": READINGS_SCHEMA,
    "reading_lines": LINES_SCHEMA,
    "archives": ARCHIVES_SCHEMA,
    "rul_truth": TRUTH_SCHEMA,
    "model_predictions": PREDICTIONS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "run_scores": RUN_SCORES_SCHEMA,
    "sensor_limits": LIMITS_SCHEMA,
}
