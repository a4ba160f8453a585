"""Run-log rows for success and failure, and the failure handler never raising."""

from __future__ import annotations

import contextlib
import io
import json
from datetime import datetime, timezone

from fleetlife.operators import runlog
from fleetlife.plans import runs
from fleetlife.session import scratch_dir
from fleetlife.sources import tables
from fleetlife.sources.warehouse import Warehouse

START = datetime(2026, 6, 1, 10, 0, tzinfo=timezone.utc)
END = datetime(2026, 6, 1, 10, 5, tzinfo=timezone.utc)


def test_success_row(spark, sf0001):
    log = tables.run_log(spark, sf0001)
    top = log.agg({"run_id": "max"}).first()[0]
    row = runlog.success_row(spark, log, dag_run_id="manual__x", start_ts=START, end_ts=END,
                             rows_ingested=10, failed=None, transform_runtime_s=None,
                             metrics={"baseline_mean": 9.0}, mae_improvement_pct=None,
                             validation_passed=True).first()
    assert row.run_id == top + 1 and row.status == "success"
    assert row.model_mae is None and row.rows_failed_validation == 0
    assert json.loads(row.notes) == {"mae_improvement_pct": None, "validation_passed": True}
    assert row.created_at == row.end_ts


def test_failure_row_without_context(spark, sf0001):
    log = tables.run_log(spark, sf0001)
    row = runlog.failure_row(spark, log, end_ts=END).first()
    assert (row.dag_run_id, row.start_ts, row.status, row.notes) == \
        ("unknown", None, "failed", "Task failed: ")
    assert row.rows_ingested is None and row.model_mae is None


def test_failed_step_is_logged_and_later_steps_skipped(spark, sf0001):
    wh = Warehouse(spark, scratch_dir(spark, "wh-runs"))
    ran = []

    def boom():
        raise RuntimeError("made-up failure for the test")

    row = runs.run_logged(spark, sf0001, [("first", lambda: ran.append(1)), ("second", boom),
                                          ("third", lambda: ran.append(3))], "manual__t", wh)
    assert ran == [1]
    stored = row.first()
    assert stored.notes == "Task failed: second" and stored.status == "failed"
    assert wh.read("run_log").count() == tables.run_log(spark, sf0001).count() + 1


def test_failure_handler_never_raises(spark, sf0001):
    class Unwritable(Warehouse):
        def commit(self, *a, **k):
            raise OSError("made-up storage failure for the test")

    wh = Unwritable(spark, scratch_dir(spark, "wh-broken"))
    assert runs.RunLog(spark, sf0001, wh).record_failure(end_ts=END) is None


def test_load_audit_deals_a_larger_table_to_more_tasks(spark):
    """A task's memory follows the keys it compares, so their number per task must not grow."""
    log = spark.createDataFrame([(1, START, 40)], "run_id long, start_ts timestamp, rows_ingested int")
    rows = [(engine, cycle, "train", END) for engine in range(4) for cycle in range(10)]
    for readings, parts in ((rows, 4), (rows + [(e + 4, c, s, t) for e, c, s, t in rows], 8)):
        audit = runlog.load_audit(log, spark.createDataFrame(
            readings, "engine_id int, cycle int, dataset_split string, ingested_at timestamp"), rows_per_part=10)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            audit.explain()
        assert f", {parts}), REPARTITION_BY_NUM" in plan.getvalue()
        assert [(r.new_keys, r.corrections) for r in audit.collect()] == [(len(readings), 0)]
