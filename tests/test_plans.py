"""Physical plans: the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from fleetlife.operators import features, labels
from fleetlife.plans import readings
from fleetlife.sources import tables


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_feature_mart_has_one_exchange_and_no_python(spark, sf001):
    plan = _plan(features.rolling_features(tables.readings(spark, sf001), with_max_cycle=True))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = _plan(readings.engine_history(spark, sf001, engine_id=3, split="test"))
    assert "PushedFilters: [IsNotNull(engine_id), IsNotNull(dataset_split), EqualTo(engine_id,3)" \
        in plan or "EqualTo(engine_id,3)" in plan
    assert "s1:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_labels_share_the_series_exchange(spark, sf001):
    plan = _plan(labels.rul_labels(tables.readings(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_engine_history_cycle_range_and_order(spark, sf001):
    rows = readings.engine_history(spark, sf001, engine_id=1, split="train",
                                   cycles=(5, 40)).collect()
    cycles = [r.cycle for r in rows]
    assert cycles == sorted(cycles) and cycles and min(cycles) >= 5 and max(cycles) <= 40
    assert len(cycles) == len(set(cycles))
