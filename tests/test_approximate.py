"""Approximate jobs against exact brute-force answers within their stated error bounds."""

from __future__ import annotations

import bisect
import os

import duckdb

from fleetlife.plans import evaluation, readings


def _rank_ok(values: list[float], q: float, got: float, tol: float) -> bool:
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    # some rank of ``got`` among the values lies within q*n +- tol*n
    return lo <= q * n + tol * n + 1 and hi >= q * n - tol * n - 1


def test_sensor_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW r AS SELECT * FROM '{data_dir}/sensor_readings.parquet'
        QUALIFY row_number() OVER (PARTITION BY engine_id, cycle, dataset_split
                                   ORDER BY ingested_at DESC) = 1""")
    for row in readings.approx_sensor_quantiles(spark, data_dir).collect():
        values = sorted(v for (v,) in con.execute(
            f"SELECT {row.sensor} FROM r WHERE {row.sensor} IS NOT NULL AND NOT isnan({row.sensor})"
        ).fetchall())
        if not values:
            assert row.value is None
            continue
        assert _rank_ok(values, row.q, row.value, 0.001), (row.sensor, row.q, row.value)


def test_distinct_engines_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    exact = dict(duckdb.connect().execute(
        f"SELECT dataset_split, count(DISTINCT engine_id) FROM '{data_dir}/sensor_readings.parquet'"
        " GROUP BY 1").fetchall())
    got = {r.dataset_split: r.engines_approx
           for r in readings.approx_distinct_engines(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for split, n in exact.items():
        assert abs(got[split] - n) <= 0.05 * n + 1, (split, got[split], n)


def test_error_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    errors = evaluation.prediction_errors(spark, data_dir).toPandas()
    for row in evaluation.approx_error_quantiles(spark, data_dir).collect():
        values = sorted(errors.loc[errors.model_version == row.model_version, "error"].abs())
        assert _rank_ok(values, 0.5, row.p50, 0.01) and _rank_ok(values, 0.9, row.p90, 0.01)


def test_sensor_limit_review(spark, data_root):
    from fleetlife.plans import quality
    data_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW r AS SELECT * FROM '{data_dir}/sensor_readings.parquet'
        WHERE dataset_split = 'train' QUALIFY row_number() OVER (
        PARTITION BY engine_id, cycle, dataset_split ORDER BY ingested_at DESC) = 1""")
    limits = {s: (lo, hi) for s, lo, hi in con.execute(
        f"SELECT sensor, lower, upper FROM '{data_dir}/sensor_limits.parquet'").fetchall()}
    (n,) = con.execute("SELECT count(*) FROM r").fetchone()
    rows = quality.sensor_limit_review(spark, data_dir).collect()
    assert {r.sensor for r in rows} == set(limits)
    for r in rows:
        lo, hi = limits[r.sensor]
        (out,) = con.execute(f"SELECT count(*) FILTER (WHERE NOT ({r.sensor} BETWEEN {lo} AND {hi}))"
                             " FROM r").fetchone()
        assert abs(r.outside_share - out / n) < 1e-12
        values = sorted(v for (v,) in con.execute(
            f"SELECT {r.sensor} FROM r WHERE {r.sensor} IS NOT NULL AND NOT isnan({r.sensor})"
        ).fetchall())
        assert _rank_ok(values, 0.001, r.p_low, 0.001) and _rank_ok(values, 0.999, r.p_high, 0.001)
        assert r.covers == (lo <= r.p_low and r.p_high <= hi)
