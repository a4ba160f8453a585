"""Keep one row per key: the latest version by an ordering.

Expressed as an aggregate (``max_by`` over a struct of the row), so Spark
combines copies of a key inside each map task before the shuffle.  A key that
holds a large share of all rows therefore never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.config import GRAIN, PREDICTION_KEY


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is greatest.

    Output columns keep ``df``'s order (restricted to ``columns`` if given).
    Ties must be full copies, so which copy wins does not matter.
    """
    wanted = list(columns) if columns is not None else list(df.columns)
    for key in keys:
        if key not in wanted:
            wanted.insert(0, key)
    values = [c for c in wanted if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), ordering).alias("_latest"))
    return picked.select(*[
        F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in wanted])


def latest_readings(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Readings reduced to one row per (engine_id, cycle, dataset_split), latest ``ingested_at``.

    Split values are compared exactly, so ``'Train'`` and ``'train'`` are
    different keys.
    """
    return latest_by(raw, GRAIN, ["ingested_at"], columns)


def latest_predictions(preds: DataFrame) -> DataFrame:
    """Stored predictions reduced to the highest ``id`` per reading and model version."""
    return latest_by(preds, PREDICTION_KEY, ["id"])
