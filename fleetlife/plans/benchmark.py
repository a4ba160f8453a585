"""The project's benchmark table, measured anew."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators import features, stats
from fleetlife.plans import evaluation, quality, readings
from fleetlife.session import warehouse_dir
from fleetlife.sources.lookup import engine_rows, store_by_engine
from fleetlife.sources.warehouse import Warehouse, current_readings

#: Least value that a metric should reach, and milliseconds that a timed one should stay below.
LEAST = {"validation_pass_rate": 1.0, "test_pass_rate": 1.0, "mae_reduction_pct": 20.0}
BELOW_MS = {"feature_build": 30_000.0}


def _elapsed_ms(work: Callable[[], object]) -> float:
    start = time.perf_counter()
    work()
    return (time.perf_counter() - start) * 1000.0


def _read(rows: DataFrame) -> None:
    rows.write.format("noop").mode("overwrite").save()


def benchmark_report(spark: SparkSession, data_dir: str, engine_id: int = 1, split: str = "train",
                     warehouse: Warehouse | None = None) -> DataFrame:
    """One row per metric with its value or time, its target, and whether it is met.

    Failed checks and tests only lower their rates.  The lookup of one engine is
    timed on the raw table as stored and on a copy laid out by engine; the job
    fails if the two disagree.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    raw = current_readings(spark, data_dir, wh)
    version = wh.current_version("sensor_readings") or 0
    store_by_engine(wh, raw, version)

    def indexed() -> DataFrame:
        return stats.engine_history(engine_rows(wh, engine_id, version), engine_id, split)

    plain = stats.engine_history(raw, engine_id, split)
    times = {"feature_build": _elapsed_ms(lambda: readings.build_feature_mart(spark, data_dir, warehouse=wh)),
             "lookup_unindexed": _elapsed_ms(lambda: _read(plain)),
             "lookup_indexed": _elapsed_ms(lambda: _read(indexed()))}
    if not (plain.exceptAll(indexed()).isEmpty() and indexed().exceptAll(plain).isEmpty()):
        raise RuntimeError(f"the copy laid out by engine gives other readings of engine {engine_id}")
    passed = quality.mart_tests(spark, data_dir, wh).agg(F.avg((F.col("failures") == 0).cast("double"))).first()[0]
    values = {"rows_ingested": float(features.stage_readings(raw).count()),
              "validation_pass_rate": quality.validate_raw_readings(spark, data_dir, warehouse=wh).first()["pass_rate"],
              "test_pass_rate": passed,
              "mae_reduction_pct": evaluation.mae_improvement(spark, data_dir).first()["improvement_pct"]}
    rows = [(name, value, None, LEAST.get(name)) for name, value in values.items()]
    rows += [(name, None, spent, BELOW_MS.get(name)) for name, spent in times.items()]
    report = spark.createDataFrame(rows, "metric string, value double, elapsed_ms double, target double")
    return report.withColumn("met", F.coalesce(F.col("value") >= F.col("target"), F.col("elapsed_ms") < F.col("target")))
