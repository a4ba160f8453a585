"""Run-log jobs: record runs, and the dashboard views over the log.

The warehouse keeps the log as a versioned table; appending a run writes a
new version holding the old rows plus the new one (the log has one row per
run, so this stays small).  The ``*_SQL`` constants state each deterministic
view in plain SQL over the delivered log.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import BOOSTED_VERSION, RUN_LOG_SCHEMA
from fleetlife.operators import quality, runlog, stats
from fleetlife.session import warehouse_dir
from fleetlife.sources import tables
from fleetlife.sources.warehouse import Warehouse, current_readings

log = logging.getLogger(__name__)

LATEST_RUN_SQL = "SELECT * FROM run_log ORDER BY run_id DESC LIMIT 1"

_KIND = """CASE WHEN notes IS NULL THEN 'null'
     WHEN json_valid(notes) AND json_type(notes::JSON) = 'OBJECT' THEN 'json'
     WHEN starts_with(notes, 'Task failed: ') THEN 'failure' ELSE 'other' END"""

PARSE_RUN_NOTES_SQL = f"""
SELECT run_id, status, kind AS note_kind,
       CASE WHEN kind = 'json' THEN TRY_CAST(notes::JSON ->> 'mae_improvement_pct' AS DOUBLE) END
         AS mae_improvement_pct,
       CASE WHEN kind = 'json' THEN TRY_CAST(notes::JSON ->> 'validation_passed' AS BOOLEAN) END
         AS validation_passed,
       CASE WHEN kind = 'failure' THEN substr(notes, 14) END AS failed_task
FROM (SELECT *, {_KIND} AS kind FROM run_log)
"""

RUN_DURATIONS_SQL = """
SELECT run_id, status,
       round_even((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0, 2)::DOUBLE AS runtime_s
FROM run_log
"""

KPI_RUN_HEALTH_SQL = f"""
WITH n AS ({PARSE_RUN_NOTES_SQL}), last AS ({LATEST_RUN_SQL})
SELECT (SELECT run_id FROM last) AS last_run_id, (SELECT status FROM last) AS last_status,
       (SELECT rows_ingested FROM last) AS last_rows_ingested,
       count(*) FILTER (WHERE validation_passed) / count(validation_passed) AS validation_pass_rate,
       count(*) AS runs
FROM n
"""

KPI_MAE_BY_RUN_SQL = """
SELECT run_id, start_ts, model_mae FROM run_log WHERE model_mae IS NOT NULL ORDER BY run_id
"""

KPI_BUILD_RUNTIME_SQL = """
SELECT run_id, status, transform_runtime_s FROM run_log
WHERE transform_runtime_s IS NOT NULL ORDER BY run_id
"""

DAILY_RUN_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('success', 'failed')) AS other,
       avg(model_mae) AS mean_mae, avg(transform_runtime_s) AS mean_runtime_s
FROM run_log GROUP BY 1
"""

# Each version of a reading counts for the last run started by then; NULL stands for the time before all runs.
RUN_LOAD_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT engine_id, cycle, dataset_split, ingested_at FROM sensor_readings),
k AS (SELECT ingested_at, ingested_at = min(ingested_at) OVER (
        PARTITION BY engine_id, cycle, dataset_split) AS is_first FROM v),
starts AS (SELECT start_ts, max(run_id) AS run_id FROM run_log WHERE start_ts IS NOT NULL GROUP BY start_ts),
c AS (SELECT s.run_id, count(*) FILTER (WHERE is_first) AS new_keys,
             count(*) FILTER (WHERE NOT is_first) AS corrections
      FROM k ASOF LEFT JOIN starts s ON k.ingested_at >= s.start_ts GROUP BY s.run_id)
SELECT r.run_id, r.start_ts, r.rows_ingested, coalesce(new_keys, 0) AS new_keys,
       coalesce(corrections, 0) AS corrections
FROM run_log r LEFT JOIN c USING (run_id)
UNION ALL SELECT NULL, NULL, NULL, new_keys, corrections FROM c WHERE run_id IS NULL
"""


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.run_log(spark, data_dir)


class RunLog:
    """The warehouse's run log, seeded from the delivered log on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse):
        self.spark, self.data_dir, self.warehouse = spark, data_dir, warehouse

    def current(self) -> DataFrame:
        stored = self.warehouse.read("run_log", RUN_LOG_SCHEMA)
        return stored if stored is not None else _runs(self.spark, self.data_dir)

    def append(self, row: DataFrame) -> DataFrame:
        """Write the log plus ``row`` as a new version; return the appended row as stored."""
        written = self.warehouse.commit("run_log", self.current().unionByName(row))
        run_id = row.select("run_id").first()[0]
        return written.where(F.col("run_id") == run_id)

    def record_success(self, **stage_results) -> DataFrame:
        return self.append(runlog.success_row(self.spark, self.current(), **stage_results))

    def record_failure(self, **context) -> DataFrame | None:
        """Append a failure row; a failure to write is logged, never raised."""
        try:
            return self.append(runlog.failure_row(self.spark, self.current(), **context))
        except Exception as exc:
            log.warning("could not write the failed run to the run log: %s", exc)
            return None


class StepLog:
    """Finished steps of runs, each with the facts that later steps of its run need."""

    SCHEMA = "dag_run_id string, step string, facts string, finished_ns long"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def record(self, dag_run_id: str, step: str, facts: dict) -> None:
        self.warehouse.append("run_steps", self.warehouse.spark.createDataFrame(
            [(dag_run_id, step, json.dumps(facts), time.time_ns())], self.SCHEMA))

    def finished(self, dag_run_id: str, last: str = "report_metrics") -> dict[str, dict]:
        """Facts of the run's finished steps; none once its ``last`` step is finished, so it starts anew."""
        steps = self.warehouse.read_log("run_steps", self.SCHEMA)
        rows = [] if steps is None else steps.where(F.col("dag_run_id") == dag_run_id).orderBy("finished_ns").collect()
        found: dict[str, dict] = {}
        for row in rows:
            found[row["step"]] = json.loads(row["facts"])
            if row["step"] == last:
                found = {}
        return found


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent run-log row."""
    return runlog.latest_run(_runs(spark, data_dir))


def parse_run_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's notes read into kind, improvement, validation flag and failed task."""
    return runlog.parsed_notes(_runs(spark, data_dir)).select(
        "run_id", "status", "note_kind", "mae_improvement_pct", "validation_passed", "failed_task")


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed seconds of each run."""
    runs = _runs(spark, data_dir)
    return runs.select("run_id", "status",
                       runlog.runtime_s(F.col("start_ts"), F.col("end_ts")).alias("runtime_s"))


def kpi_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last run's status and rows ingested, validation pass rate and run count."""
    return runlog.run_health(_runs(spark, data_dir))


def kpi_mae_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged model MAE over runs, in run order."""
    return runlog.ordered_runs(_runs(spark, data_dir), "model_mae", "start_ts")


def kpi_build_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature build time of each run, in run order."""
    return runlog.ordered_runs(_runs(spark, data_dir), "transform_runtime_s", "status")


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: runs, outcomes, mean MAE and mean build time."""
    return runlog.daily_summary(_runs(spark, data_dir))


def run_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the rows it logged as ingested beside the keys it really added and the corrections it brought.

    A reading's version belongs to the last run started by the time it was loaded.
    """
    return runlog.load_audit(_runs(spark, data_dir), tables.readings(spark, data_dir))


def _now() -> datetime:
    return datetime.now(timezone.utc)


def record_success_run(spark: SparkSession, data_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Log a run over the stored tables: ingest counts, validation, and stored-model accuracy.

    The run's stages are the jobs that need no training: the latest-reading
    count, the raw-table suite, and the error metrics of the stored
    predictions (with the boosted model's improvement over the baseline).
    """
    from fleetlife.plans import evaluation

    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    start = _now()
    raw = current_readings(spark, data_dir, wh)
    rows_ingested = stats.ingest_counts(raw).where(F.col("dataset_split").isNull()).first()["rows"]
    bounds = quality.limits_map(tables.sensor_limits(spark, data_dir))
    summary = quality.validation_suite(raw, bounds)[0].first()
    per_model = {r["model_version"]: r["mae"]
                 for r in evaluation.model_error_metrics(spark, data_dir).collect()}
    improvement = evaluation.mae_improvement(spark, data_dir).first()["improvement_pct"]
    end = _now()
    return RunLog(spark, data_dir, wh).record_success(
        dag_run_id=f"manual__{start.isoformat()}", start_ts=start, end_ts=end,
        rows_ingested=rows_ingested, failed=summary["failed_rows"], transform_runtime_s=0.0,
        metrics=per_model, mae_improvement_pct=improvement,
        validation_passed=summary["success"], model=BOOSTED_VERSION)


def run_logged(spark: SparkSession, data_dir: str, steps: list[tuple[str, Callable[[], object]]],
               dag_run_id: str, warehouse: Warehouse) -> DataFrame | None:
    """Run steps in order; on the first failure append a failure row naming the step.

    Returns the failure row, or None when every step succeeded.
    """
    start = _now()
    for key, step in steps:
        try:
            step()
        except Exception:
            log.exception("step %s failed", key)
            return RunLog(spark, data_dir, warehouse).record_failure(
                end_ts=_now(), dag_run_id=dag_run_id, start_ts=start, task_key=key)
    return None


def record_failed_run(spark: SparkSession, data_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Gate the stored readings with the raw-table suite and log the run if the gate stops it."""
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    bounds = quality.limits_map(tables.sensor_limits(spark, data_dir))

    def validate():
        summary = quality.validation_suite(tables.readings(spark, data_dir), bounds)[0].first()
        quality.gate(summary, True, "raw-table validation")

    failed = run_logged(spark, data_dir, [("validate_raw_readings", validate)],
                        f"manual__{_now().isoformat()}", wh)
    if failed is not None:
        return failed
    return spark.createDataFrame([], RUN_LOG_SCHEMA)

