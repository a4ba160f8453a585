"""Every job that has a plain-SQL statement returns what DuckDB computes from that SQL.

Runs on the sf0.01 tables and on the odd tables (NULLs, repeated rows,
repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from sql_check import assert_same, duckdb_result

MODULES = ("readings", "quality", "ingest", "evaluation", "runs", "fleet")
ORDERED = {"engine_history", "kpi_mae_by_run", "kpi_build_runtime", "fleet_risk_ranking"}


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(f"fleetlife.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    yield pytest.param(mod_name, job, attr, id=f"{mod_name}.{job}")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,job,sql_name", list(_cases()))
def test_job_matches_sql(spark, data_root, tables, mod_name, job, sql_name):
    mod = importlib.import_module(f"fleetlife.plans.{mod_name}")
    data_dir = os.path.join(data_root, tables)
    expected = duckdb_result(data_dir, getattr(mod, sql_name))
    assert_same(getattr(mod, job)(spark, data_dir), expected, ordered=job in ORDERED)
