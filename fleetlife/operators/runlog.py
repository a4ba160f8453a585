"""The run log: one row per run of the end-to-end job, and the views on it.

Success rows carry the stage results and JSON notes
``{"mae_improvement_pct": x, "validation_passed": b}``; failure rows carry the
run's id and times, status ``'failed'`` and ``Task failed: <task key>``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import GRAIN, RUN_LOG_SCHEMA
from fleetlife.operators.asof import last_before

FAILURE_PREFIX = "Task failed: "
RUN_COLUMNS = RUN_LOG_SCHEMA.fieldNames()
#: Readings whose keys one task compares, so that its memory doesn't grow with the table.
ROWS_PER_PART = 250_000


def runtime_s(start: Column, end: Column) -> Column:
    """Elapsed seconds, rounded half-even to 2 decimals; NULL if either end is NULL."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.bround(micros / F.lit(1_000_000.0), 2)


def run_notes(pct: Column, passed: Column) -> Column:
    """JSON object text with both keys; a missing value is written as null."""
    return F.to_json(F.struct(pct.cast("double").alias("mae_improvement_pct"),
                              passed.cast("boolean").alias("validation_passed")),
                     {"ignoreNullFields": "false"})


def failure_note(task: Column) -> Column:
    return F.concat(F.lit(FAILURE_PREFIX), F.coalesce(task, F.lit("")))


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def next_run_id(runs: DataFrame) -> int:
    """Largest stored run_id plus one (1 for an empty log); a one-value aggregate."""
    return int(runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]) + 1


def success_row(spark: SparkSession, runs: DataFrame, *, dag_run_id: str, start_ts: datetime,
                end_ts: datetime, rows_ingested: int | None, failed: int | None = 0,
                transform_runtime_s: float | None = 0.0, metrics: dict[str, float] | None = None,
                mae_improvement_pct: float | None = None,
                validation_passed: bool | None = None, model: str = "xgb_v1") -> DataFrame:
    """The success row of a finished run, ready to append.

    ``model_mae`` is the named model's MAE (NULL when it has none), even when
    the baseline did better.
    """
    params = spark.createDataFrame(
        [(next_run_id(runs), dag_run_id, start_ts, end_ts, rows_ingested,
          0 if failed is None else failed,
          0.0 if transform_runtime_s is None else float(transform_runtime_s),
          (metrics or {}).get(model), mae_improvement_pct, validation_passed)],
        "run_id long, dag_run_id string, start_ts timestamp, end_ts timestamp, "
        "rows_ingested int, rows_failed_validation int, transform_runtime_s double, model_mae double, "
        "_pct double, _passed boolean")
    return params.select(
        "run_id", "dag_run_id", "start_ts", "end_ts", "rows_ingested", "rows_failed_validation",
        "transform_runtime_s", "model_mae", F.lit("success").alias("status"),
        run_notes(F.col("_pct"), F.col("_passed")).alias("notes"),
        F.col("end_ts").alias("created_at"))


def failure_row(spark: SparkSession, runs: DataFrame, *, end_ts: datetime,
                dag_run_id: str | None = None, start_ts: datetime | None = None,
                task_key: str | None = None) -> DataFrame:
    """The failure row: the run's id or 'unknown', its start or NULL, NULL counts and metrics."""
    params = spark.createDataFrame(
        [(next_run_id(runs), dag_run_id if dag_run_id is not None else "unknown", start_ts,
          end_ts, task_key)],
        "run_id long, dag_run_id string, start_ts timestamp, end_ts timestamp, _task string")
    return params.select(
        "run_id", "dag_run_id", "start_ts", "end_ts",
        F.lit(None).cast("int").alias("rows_ingested"),
        F.lit(None).cast("int").alias("rows_failed_validation"),
        F.lit(None).cast("double").alias("transform_runtime_s"),
        F.lit(None).cast("double").alias("model_mae"), F.lit("failed").alias("status"),
        failure_note(F.col("_task")).alias("notes"), F.col("end_ts").alias("created_at"))


def latest_run(runs: DataFrame) -> DataFrame:
    """The row with the largest run_id (a distributed top-1)."""
    return runs.orderBy(F.col("run_id").desc()).limit(1)


def parsed_notes(runs: DataFrame) -> DataFrame:
    """Each run with ``note_kind``, the typed JSON fields and the failed task key."""
    notes = F.col("notes")
    # inside an array, text after the object makes the whole invalid
    alone = F.json_array_length(F.concat(F.lit("["), notes, F.lit("]"))) == 1
    is_object = F.json_object_keys(notes).isNotNull() & F.coalesce(alone, F.lit(False))
    kind = (F.when(notes.isNull(), F.lit("null"))
            .when(is_object, F.lit("json"))
            .when(notes.startswith(FAILURE_PREFIX), F.lit("failure"))
            .otherwise(F.lit("other")))
    pct = F.get_json_object(notes, "$.mae_improvement_pct").try_cast("double")
    passed = F.get_json_object(notes, "$.validation_passed").try_cast("boolean")
    return runs.select(
        "*", kind.alias("note_kind"),
        F.when(is_object, pct).alias("mae_improvement_pct"),
        F.when(is_object, passed).alias("validation_passed"),
        F.when(kind == "failure", F.substring(notes, len(FAILURE_PREFIX) + 1, 1 << 30))
        .alias("failed_task"))


def run_health(runs: DataFrame) -> DataFrame:
    """Last run's status and rows ingested, validation pass rate over runs, run count.

    One aggregate: the last run's fields are taken with ``max_by`` on run_id.
    """
    notes = parsed_notes(runs)
    return notes.agg(
        F.max("run_id").alias("last_run_id"),
        F.max_by("status", "run_id").alias("last_status"),
        F.max_by("rows_ingested", "run_id").alias("last_rows_ingested"),
        F.try_divide(F.count_if(F.col("validation_passed")).cast("double"),
                     F.count("validation_passed").cast("double")).alias("validation_pass_rate"),
        F.count(F.lit(1)).alias("runs"))


def daily_summary(runs: DataFrame) -> DataFrame:
    return runs.groupBy(utc_day(F.col("start_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.count_if(F.col("status").isNull() | ~F.col("status").isin("success", "failed"))
        .alias("other"),
        F.avg("model_mae").alias("mean_mae"),
        F.avg("transform_runtime_s").alias("mean_runtime_s"))


def ordered_runs(runs: DataFrame, value: str, *extra: str) -> DataFrame:
    return (runs.where(F.col(value).isNotNull()).select("run_id", *extra, value)
            .orderBy("run_id"))


def load_audit(runs: DataFrame, readings: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Keys and corrections that each run brought into the raw table, beside the count it logged.

    Versions are counted per load time before they meet the runs, so a load that
    brought a large share of all rows is a single row by then.  A row without run
    holds what was loaded before the first one, if anything was.  Readings are dealt out
    by key once, to as many tasks as the table's size asks for.
    """
    parts = max(1, -(-readings.count() // rows_per_part))
    readings = readings.select(*GRAIN, "ingested_at").repartition(parts, *GRAIN)
    versions = readings.distinct().groupBy("ingested_at").agg(
        F.count("*").alias("versions"), F.lit(0).cast("long").alias("new_keys"))
    added = readings.groupBy(*GRAIN).agg(F.min("ingested_at").alias("ingested_at")).groupBy("ingested_at").agg(
        F.lit(0).cast("long").alias("versions"), F.count("*").alias("new_keys"))
    loads = versions.unionByName(added).groupBy("ingested_at").agg(
        F.sum("versions").alias("versions"), F.sum("new_keys").alias("new_keys"))
    found = last_before(loads, "ingested_at", runs, "start_ts", "run_id").groupBy("run_id").agg(
        F.sum("new_keys").alias("new_keys"), (F.sum("versions") - F.sum("new_keys")).alias("corrections"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_keys", "corrections")]
    logged = runs.select("run_id", "start_ts", "rows_ingested").join(found, "run_id", "left")
    before = found.where(F.col("run_id").isNull()).select(
        "run_id", F.lit(None).cast("timestamp").alias("start_ts"), F.lit(None).cast("int").alias("rows_ingested"),
        *counts)
    return logged.select("run_id", "start_ts", "rows_ingested", *counts).unionByName(before)
