"""Per-series and fleet-wide summaries of the readings.

Everything here is an aggregate, so Spark combines rows map-side before any
shuffle; a huge series or a huge group of copies costs no straggler task.
Where a summary only needs the set of stored keys it reads the key columns
alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.config import GRAIN, INFORMATIVE_SENSORS, MEASURES, RUL_CAP, SERIES_KEYS
from fleetlife.operators.dedupe import latest_readings
from fleetlife.operators.labels import with_labels
from fleetlife.operators.series import series_frames


def reading_keys(raw: DataFrame) -> DataFrame:
    """The distinct stored keys: exactly the keys of the latest-version readings."""
    return raw.select(*GRAIN).distinct()


def series_last_cycle(raw: DataFrame) -> DataFrame:
    """Per series: last and first observed cycle and number of readings."""
    return (reading_keys(raw).groupBy(*SERIES_KEYS)
            .agg(F.max("cycle").alias("max_cycle"), F.min("cycle").alias("min_cycle"),
                 F.count(F.lit(1)).alias("rows")))


def last_cycle_rows(raw: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS) -> DataFrame:
    """Each series' reading at its largest cycle (latest version), with its sensors.

    One aggregate: the greatest (cycle, ingested_at) per series.
    """
    picked = raw.groupBy(*SERIES_KEYS).agg(F.max_by(
        F.struct("cycle", *sensors), F.struct("cycle", "ingested_at")).alias("_last"))
    return picked.select("engine_id", F.col("_last.cycle").alias("cycle"), "dataset_split",
                         *[F.col(f"_last.{s}").alias(s) for s in sensors])


def engine_history(raw: DataFrame, engine_id: int = 1, split: str = "train",
                   cycles: tuple[int, int] | None = None,
                   sensors: Sequence[str] = INFORMATIVE_SENSORS) -> DataFrame:
    """One engine's readings of one split in cycle order; the filter reaches the Parquet scan."""
    cond = (F.col("engine_id") == engine_id) & (F.col("dataset_split") == split)
    if cycles is not None:
        cond = cond & F.col("cycle").between(cycles[0], cycles[1])
    return latest_readings(raw.where(cond), [*GRAIN, *sensors]).orderBy("cycle")


def _long_form(wide: DataFrame, items: list[tuple]) -> DataFrame:
    """Turn one wide summary row into rows, one per (labels..., value expression)."""
    structs = [F.struct(*vals) for vals in items]
    return wide.select(F.inline(F.array(*structs)))


def sensor_variance(raw: DataFrame, min_std: float = 0.0001,
                    measures: Sequence[str] = MEASURES) -> DataFrame:
    """Spread of each measure over the latest readings, to find constant channels.

    ``non_null`` counts NaN as a value; ``std_pop`` is NaN when any value is
    NaN and NULL when there is none; ``constant`` is ``std_pop < min_std``.
    """
    latest = latest_readings(raw, [*GRAIN, *measures])
    aggs = []
    for m in measures:
        aggs += [F.count(m).alias(f"n_{m}"), F.stddev_pop(m).alias(f"sd_{m}")]
    wide = latest.agg(*aggs)
    items = [(F.lit(m).alias("sensor"), F.col(f"n_{m}").alias("non_null"),
              F.col(f"sd_{m}").alias("std_pop")) for m in measures]
    return (_long_form(wide, items)
            .withColumn("constant", F.col("std_pop") < F.lit(min_std)))


def approx_sensor_quantiles(raw: DataFrame, quantiles: Sequence[float] = (0.01, 0.5, 0.99),
                            accuracy: int = 10_000,
                            measures: Sequence[str] = MEASURES) -> DataFrame:
    """Approximate percentiles of each measure over its non-null, non-NaN latest values.

    ``percentile_approx`` keeps a bounded sketch per measure; relative rank
    error is 1/accuracy.
    """
    latest = latest_readings(raw, [*GRAIN, *measures])
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    wide = latest.agg(*[
        F.percentile_approx(F.when(~F.isnan(m), F.col(m)), qs, accuracy).alias(f"q_{m}")
        for m in measures])
    items = [(F.lit(m).alias("sensor"), F.lit(float(q)).alias("q"),
              F.element_at(F.col(f"q_{m}"), i + 1).alias("value"))
             for m in measures for i, q in enumerate(quantiles)]
    return _long_form(wide, items)


def approx_distinct_engines(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct engines per stored split value."""
    return raw.groupBy("dataset_split").agg(
        F.approx_count_distinct("engine_id", rsd).cast("long").alias("engines_approx"))


def ingest_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct engines per split of the latest readings, plus a NULL-split total row."""
    return (reading_keys(raw).rollup("dataset_split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("engine_id").alias("engines")))


def duplicate_readings_report(raw: DataFrame) -> DataFrame:
    """Stored keys held by more than one row: copies, distinct versions and their time span.

    Copies of one version collapse in a first, map-side combined aggregate.
    """
    versions = raw.groupBy(*GRAIN, "ingested_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(*GRAIN).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    return per_key.where(F.col("copies") > 1)


def life_distribution(raw: DataFrame, band: int = 25, split: str = "train") -> DataFrame:
    """Training series counted by observed life, in bands of ``band`` cycles."""
    lives = series_last_cycle(raw.where(F.col("dataset_split") == split))
    return (lives.withColumn("band_start", (F.floor(F.col("max_cycle") / band) * band).cast("int"))
            .groupBy("band_start")
            .agg(F.count(F.lit(1)).alias("engines"), F.avg("max_cycle").alias("mean_life")))


def sensor_by_rul(raw: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS,
                  cap: int = RUL_CAP, split: str = "train", **kw) -> DataFrame:
    """Fleet degradation curve: mean of each sensor per capped remaining life."""
    frames = series_frames(raw.where(F.col("dataset_split") == split), lambda w: [],
                           lookback=0, keep=sensors, with_max_cycle=True, **kw)
    labelled = with_labels(frames, cap)
    return labelled.groupBy("true_rul").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(s).alias(f"avg_{s}") for s in sensors])
