"""Data-quality jobs: single checks, the raw-table suite, quarantine and mart tests.

Checks read the stored table as it is (every repeat counts).  The ``*_SQL``
constants state each deterministic result in plain SQL over the tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetlife.config import ACCEPTED_SPLITS, COLUMN_WIDTHS, GRAIN, INFORMATIVE_SENSORS, MEASURES
from fleetlife.operators import features, labels, quality
from fleetlife.session import warehouse_dir
from fleetlife.sources import tables
from fleetlife.sources.warehouse import Warehouse
from fleetlife.sources.warehouse import current_readings as _raw

_KEYS = ("engine_id", "cycle", "dataset_split")
_SPLITS_SQL = ", ".join(f"'{v}'" for v in ACCEPTED_SPLITS)


def _bound(sensor: str, side: str) -> str:
    return f"(SELECT {side} FROM sensor_limits WHERE sensor = '{sensor}')"


def _oob(m: str) -> str:
    return f"coalesce(NOT ({m} BETWEEN {_bound(m, 'lower')} AND {_bound(m, 'upper')}), false)"


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT 'not_null' AS \"check\", '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS failed_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS success FROM sensor_readings"
    for c in (*_KEYS, *MEASURES))

CHECK_ACCEPTED_SPLITS_SQL = f"""
SELECT 'accepted_values' AS "check", 'dataset_split' AS column_name, failed_rows,
       failed_rows = 0 AS success
FROM (SELECT count(*) FILTER (WHERE dataset_split NOT IN ({_SPLITS_SQL})) AS failed_rows
      FROM sensor_readings)
"""

CHECK_UNIQUE_GRAIN_SQL = """
SELECT 'all' AS scope, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS failed_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS success
FROM (SELECT count(*) AS n FROM sensor_readings GROUP BY engine_id, cycle, dataset_split)
UNION ALL
SELECT 'train', count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT,
       count(*) FILTER (WHERE n > 1) = 0
FROM (SELECT count(*) AS n FROM sensor_readings WHERE dataset_split = 'train'
      GROUP BY engine_id, cycle)
"""

CHECK_ROW_COUNT_SQL = """
SELECT row_count, 20000::BIGINT AS lo, 25000::BIGINT AS hi,
       row_count BETWEEN 20000 AND 25000 AS success
FROM (SELECT count(*) AS row_count FROM sensor_readings WHERE dataset_split = 'train')
"""

CHECK_SENSOR_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS sensor, {_bound(m, 'lower')} AS lower, {_bound(m, 'upper')} AS upper, "
    f"count(*) FILTER (WHERE {_oob(m)}) AS failed_rows, "
    f"count(*) FILTER (WHERE {_oob(m)}) = 0 AS success FROM sensor_readings"
    for m in MEASURES)

CHECK_MIN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c}) AS observed_min, "
    f"count(*) FILTER (WHERE {c} < 1) AS failed_rows, min({c}) >= 1 AS success "
    "FROM sensor_readings" for c in ("engine_id", "cycle"))

CHECK_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS failed_rows, "
    f"count(*) FILTER (WHERE length({c}) > {n}) = 0 AS success FROM {t}"
    for t, c, n in COLUMN_WIDTHS)

CHECK_RUL_NONNEGATIVE_SQL = """
WITH r AS (SELECT DISTINCT engine_id, cycle, dataset_split FROM sensor_readings),
l AS (SELECT least(max(cycle) OVER (PARTITION BY engine_id, dataset_split) - cycle, 125) AS true_rul
      FROM r)
SELECT count(*) AS checked_rows, count(*) FILTER (WHERE true_rul < 0) AS failed_rows,
       count(*) FILTER (WHERE true_rul < 0) = 0 AS success FROM l
"""

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in (*_KEYS, *MEASURES))
_ANY_OOB = " OR ".join(_oob(m) for m in MEASURES)
_BAD_KEY = "coalesce(engine_id < 1 OR cycle < 1, false)"
_LOCAL = f"({_ANY_NULL} OR {_ANY_OOB} OR {_BAD_KEY})"

VALIDATE_RAW_READINGS_SQL = f"""
WITH flags AS (SELECT engine_id, cycle, dataset_split = 'train' AS train, {_LOCAL} AS local
               FROM sensor_readings),
dups AS (SELECT engine_id, cycle, count(*) AS n, count(*) FILTER (WHERE NOT local) AS clean
         FROM flags WHERE train GROUP BY engine_id, cycle HAVING count(*) > 1),
checks AS (
  SELECT count(*) FILTER (WHERE dataset_split = 'train') BETWEEN 20000 AND 25000 AS ok
  FROM sensor_readings
  UNION ALL {" UNION ALL ".join(f"SELECT count(*) FILTER (WHERE {c} IS NULL) = 0 FROM sensor_readings" for c in (*_KEYS, *MEASURES))}
  UNION ALL {" UNION ALL ".join(f"SELECT count(*) FILTER (WHERE {_oob(m)}) = 0 FROM sensor_readings" for m in MEASURES)}
  UNION ALL SELECT count(*) = 0 FROM dups
  UNION ALL SELECT min(engine_id) >= 1 FROM sensor_readings
  UNION ALL SELECT min(cycle) >= 1 FROM sensor_readings)
SELECT count(*) AS checks, count(*) FILTER (WHERE NOT ok) AS failed_checks,
       ((SELECT count(*) FILTER (WHERE local) FROM flags)
        + (SELECT coalesce(sum(clean), 0) FROM dups))::BIGINT AS failed_rows,
       (count(*) - count(*) FILTER (WHERE NOT ok)) / count(*) AS pass_rate,
       count(*) FILTER (WHERE NOT ok) = 0 AS success
FROM checks
"""

_REASONS = (
    f"list_sort(list_filter([CASE WHEN {' OR '.join(f'{m} IS NULL' for m in MEASURES)} "
    f"THEN 'null_measure' END, CASE WHEN {_ANY_OOB} THEN 'out_of_bounds' END, "
    f"CASE WHEN coalesce(dataset_split NOT IN ({_SPLITS_SQL}), false) THEN 'bad_split' END, "
    f"CASE WHEN {_BAD_KEY} THEN 'bad_key' END, "
    "CASE WHEN n > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))")

QUARANTINE_BAD_READINGS_SQL = f"""
WITH k AS (SELECT engine_id, cycle, dataset_split, count(*) AS n FROM sensor_readings
           GROUP BY engine_id, cycle, dataset_split)
SELECT engine_id, cycle, dataset_split, ingested_at, reasons FROM (
  SELECT r.engine_id, r.cycle, r.dataset_split, r.ingested_at, {_REASONS} AS reasons
  FROM sensor_readings r JOIN k USING (engine_id, cycle, dataset_split))
WHERE len(reasons) > 0
"""

QUALITY_BY_FILE_SQL = f"""
WITH k AS (SELECT engine_id, cycle, dataset_split, count(*) AS n FROM sensor_readings
           GROUP BY engine_id, cycle, dataset_split),
q AS (SELECT r.source_file, len({_REASONS}) > 0 AS bad
      FROM sensor_readings r JOIN k USING (engine_id, cycle, dataset_split))
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE bad) AS failed_rows,
       count(*) FILTER (WHERE bad) / count(*) AS failed_share
FROM q GROUP BY source_file
"""

_LATEST = """(SELECT * FROM sensor_readings QUALIFY row_number() OVER (
  PARTITION BY engine_id, cycle, dataset_split ORDER BY ingested_at DESC) = 1)"""


def _mart_sql(relation: str, source: str, not_null, accepted) -> list[str]:
    out = [f"SELECT '{relation}' AS relation, 'not_null' AS test, '{c}' AS column_name, "
           f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {source}" for c in not_null]
    out += [f"SELECT '{relation}', 'accepted_values', '{c}', "
            f"count(*) FILTER (WHERE {c} NOT IN ({vals})) FROM {source}" for c, vals in accepted]
    return out


MART_TESTS_SQL = " UNION ALL ".join(
    _mart_sql("raw", "sensor_readings", _KEYS, [("dataset_split", _SPLITS_SQL)])
    + _mart_sql("staging", _LATEST, _KEYS, [("dataset_split", _SPLITS_SQL)])
    + _mart_sql("features", _LATEST, (*_KEYS, "s2"), [("dataset_split", _SPLITS_SQL)])
    + _mart_sql("labels", f"(SELECT engine_id, cycle, least(max(cycle) OVER (PARTITION BY "
                f"engine_id, dataset_split) - cycle, 125) AS true_rul, CASE WHEN cycle = "
                f"max(cycle) OVER (PARTITION BY engine_id, dataset_split) THEN 1 ELSE 0 END AS "
                f"failure_flag FROM {_LATEST})",
                ("engine_id", "cycle", "true_rul", "failure_flag"), [("failure_flag", "0, 1")]))


def _bounds(spark: SparkSession, data_dir: str) -> dict[str, tuple[float, float]]:
    return quality.limits_map(tables.sensor_limits(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in the keys and every measure of the stored readings."""
    return quality.check_not_null(_raw(spark, data_dir))


def check_accepted_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings whose split is not exactly 'train' or 'test'."""
    return quality.check_accepted_values(_raw(spark, data_dir))


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys over the whole table and within the train split."""
    return quality.check_unique_grain(_raw(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str, lo: int = 20_000,
                    hi: int = 25_000) -> DataFrame:
    """Whether the train split's row count lies within bounds."""
    from pyspark.sql import functions as F
    return quality.check_row_count(_raw(spark, data_dir), lo, hi,
                                   F.col("dataset_split") == "train")


def check_sensor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings outside each measure's configured range."""
    return quality.check_between(_raw(spark, data_dir), _bounds(spark, data_dir))


def check_min_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest engine_id and cycle, and rows below 1."""
    return quality.check_min_keys(_raw(spark, data_dir))


def check_rul_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels below zero (a guard on the label job)."""
    return quality.check_rul_nonnegative(labels.rul_labels(_raw(spark, data_dir)))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings longer than their declared column width in the warehouse tables."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in COLUMN_WIDTHS):
        limits = [(c, n) for t, c, n in COLUMN_WIDTHS if t == table]
        parts.append(quality.check_length(tables.read_table(spark, data_dir, table), table, limits))
    return reduce(DataFrame.unionByName, parts)


def validate_raw_readings(spark: SparkSession, data_dir: str, fail_on_error: bool = False,
                          lo: int = 20_000, hi: int = 25_000,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Summary of the raw-table suite; raises ``ValidationError`` on failure when asked.

    The outcome of each check is written as the table ``validation_checks``.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    summary, detail = quality.validation_suite(_raw(spark, data_dir, wh), _bounds(spark, data_dir), lo, hi)
    wh.commit("validation_checks", detail)
    quality.gate(summary.first(), fail_on_error, "raw-table validation")
    return summary


def quarantine_bad_readings(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Rows breaking any rule with all reasons, written as the quarantine table."""
    wh = warehouse or Warehouse(spark, warehouse_dir(spark))
    bad = quality.quarantine(_raw(spark, data_dir, wh), _bounds(spark, data_dir))
    return wh.commit("quarantine_readings", bad)


def mart_tests(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The 18 declared data tests over the raw table, staged view and both marts."""
    raw = _raw(spark, data_dir, warehouse)
    return quality.mart_tests(raw, features.stage_readings(raw), features.feature_mart(raw),
                              labels.rul_labels(raw))


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in (*GRAIN, *INFORMATIVE_SENSORS))
#: Tests that run if the caller gives none.
DEFAULT_TESTS = (("assert_no_nulls", "staging", _COMPLETE), ("assert_rul_nonnegative", "labels", "true_rul >= 0"))

RUN_CUSTOM_TESTS_SQL = f"""
WITH r AS (SELECT * FROM sensor_readings QUALIFY row_number() OVER (
  PARTITION BY engine_id, cycle, dataset_split ORDER BY ingested_at DESC) = 1)
SELECT 'assert_no_nulls' AS test, 'staging' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT ({_COMPLETE})) AS failures, failures = 0 AS success FROM r
UNION ALL SELECT 'assert_rul_nonnegative', 'labels', count(*), 0, true FROM r
"""


def run_custom_tests(spark: SparkSession, data_dir: str, tests: Sequence[tuple] = DEFAULT_TESTS,
                     fail_on_error: bool = False, warehouse: Warehouse | None = None) -> DataFrame:
    """Run tests that the caller writes on the ``raw`` table, the ``staging`` view, ``features`` or ``labels``.

    With ``fail_on_error``, ``ValidationError`` names the failed tests once all have ended.
    """
    raw = _raw(spark, data_dir, warehouse)
    build = {"raw": lambda: raw, "staging": lambda: features.stage_readings(raw),
             "features": lambda: features.feature_mart(raw), "labels": lambda: labels.rul_labels(raw)}
    found = quality.custom_tests({name: make() for name, make in build.items()
                                  if name in {relation for _, relation, _ in tests}}, tests)
    if fail_on_error:
        found = (warehouse or Warehouse(spark, warehouse_dir(spark))).commit("custom_tests", found)
        failed = [r["test"] for r in found.where("NOT success").collect()]
        if failed:
            raise quality.ValidationError(f"custom tests failed: {', '.join(failed)}")
    return found


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: stored rows, rows breaking a rule and their share."""
    return quality.quality_by_file(_raw(spark, data_dir), _bounds(spark, data_dir))


def sensor_limit_review(spark: SparkSession, data_dir: str, tail: float = 0.001,
                        split: str = "train") -> DataFrame:
    """Do the configured limits cover what training readings show?

    Per measure: the configured range, approximate low and high percentiles
    (``tail`` and ``1 - tail``) of the latest training readings, the share of
    those readings outside the range, and whether the range covers both
    percentiles.  One aggregate pass; percentiles come from bounded sketches.
    """
    from pyspark.sql import functions as F

    from fleetlife.operators.dedupe import latest_readings

    bounds = _bounds(spark, data_dir)
    train = latest_readings(_raw(spark, data_dir).where(F.col("dataset_split") == split))
    qs = F.array(F.lit(tail), F.lit(1.0 - tail))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for m, (lo, hi) in bounds.items():
        aggs += [F.percentile_approx(F.when(~F.isnan(m), F.col(m)), qs, 10_000).alias(f"q_{m}"),
                 F.count_if(quality.out_of_bounds(m, lo, hi)).alias(f"out_{m}")]
    wide = train.agg(*aggs)
    items = [[F.lit(m).alias("sensor"), F.lit(lo).cast("double").alias("lower"),
              F.lit(hi).cast("double").alias("upper"), F.col(f"q_{m}")[0].alias("p_low"),
              F.col(f"q_{m}")[1].alias("p_high"),
              F.try_divide(F.col(f"out_{m}").cast("double"), F.col("_n").cast("double"))
              .alias("outside_share")] for m, (lo, hi) in bounds.items()]
    review = wide.select(F.inline(F.array(*[F.struct(*i) for i in items])))
    return review.withColumn("covers", (F.col("lower") <= F.col("p_low"))
                             & (F.col("p_high") <= F.col("upper")))
