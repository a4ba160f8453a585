"""Column expressions for remaining-useful-life labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlife.config import RUL_CAP


def raw_rul(max_cycle: Column, cycle: Column) -> Column:
    """Cycles left until the series' last observed cycle (from cycle values, not row counts)."""
    return max_cycle - cycle


def capped_rul(rul: Column, cap: int = RUL_CAP) -> Column:
    """Piecewise-linear target: ``least(rul, cap)``, NULL stays NULL.

    ``least`` skips NULLs, so the guard keeps a missing label missing instead
    of turning it into the cap.
    """
    return F.when(rul.isNull(), F.lit(None)).otherwise(F.least(rul, F.lit(cap)))


def failure_flag(cycle: Column, max_cycle: Column) -> Column:
    """1 on the series' last observed cycle, else 0 (test series too, though not failed)."""
    return F.when(cycle == max_cycle, F.lit(1)).otherwise(F.lit(0))


def audit_ts(at=None) -> Column:
    """Build or load time: the given timestamp, or the query's current time."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
