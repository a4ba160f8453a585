"""Declarative data-quality checks over the readings and the marts.

Each check is one aggregate over the table (count_if per rule), reported in
long form.  Uniqueness uses a key aggregate, never a window, so a group of a
billion copies of one key is combined map-side.  A suite gathers the checks,
summarises them and can stop the run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.config import ACCEPTED_SPLITS, GRAIN, MEASURES
from fleetlife.operators.sizing import bounded_broadcast

NOT_NULL_COLUMNS = ("engine_id", "cycle", "dataset_split", *MEASURES)


class ValidationError(RuntimeError):
    """Raised by a gate when its suite or tests fail."""


def _long(wide: DataFrame, items: list[list[Column]]) -> DataFrame:
    return wide.select(F.inline(F.array(*[F.struct(*item) for item in items])))


def check_not_null(df: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Rows where each column is NULL (NaN is a value)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _long(wide, [[F.lit("not_null").alias("check"), F.lit(c).alias("column_name"),
                         F.col(c).alias("failed_rows")] for c in columns]
                 ).withColumn("success", F.col("failed_rows") == 0)


def check_accepted_values(df: DataFrame, column: str = "dataset_split",
                          values: Sequence = ACCEPTED_SPLITS) -> DataFrame:
    """Rows whose value is not exactly one of ``values``; NULL passes."""
    wide = df.agg(F.count_if(~F.col(column).isin(*values)).alias("failed_rows"))
    return wide.select(F.lit("accepted_values").alias("check"),
                       F.lit(column).alias("column_name"), "failed_rows",
                       (F.col("failed_rows") == 0).alias("success"))


def _duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
                       F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                       .cast("long").alias("failed_rows"))


def check_unique(df: DataFrame, keys: Sequence[str], scope: str, where: Column | None = None) -> DataFrame:
    """Keys held by more than one row, and the rows holding them."""
    rows = df if where is None else df.where(where)
    return _duplicates(rows, keys).select(F.lit(scope).alias("scope"), "duplicate_keys",
                                          "failed_rows",
                                          (F.col("duplicate_keys") == 0).alias("success"))


def check_unique_grain(df: DataFrame) -> DataFrame:
    """The grain over the whole table and (engine_id, cycle) within the train split."""
    return check_unique(df, GRAIN, "all").unionByName(
        check_unique(df, ("engine_id", "cycle"), "train", F.col("dataset_split") == "train"))


def check_row_count(df: DataFrame, lo: int = 20_000, hi: int = 25_000,
                    where: Column | None = None) -> DataFrame:
    rows = df if where is None else df.where(where)
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi"),
        F.col("row_count").between(lo, hi).alias("success"))


def limits_map(limits: DataFrame) -> dict[str, tuple[float, float]]:
    """The valid range of each measure.

    The limits table has one row per measure of the readings, so its size is
    bounded by the readings' column count; it is read as configuration.
    """
    bound = len(MEASURES)
    rows = limits.select("sensor", "lower", "upper").limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"the limits table has more than {bound} rows, one per measure")
    return {r["sensor"]: (r["lower"], r["upper"]) for r in rows}


def out_of_bounds(column: str, lower: float, upper: float) -> Column:
    """True outside the inclusive range; NULL passes, NaN fails."""
    return F.coalesce(~F.col(column).between(F.lit(lower), F.lit(upper)), F.lit(False))


def check_between(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows outside each measure's range (inclusive bounds)."""
    names = list(bounds)
    wide = df.agg(*[F.count_if(out_of_bounds(s, *bounds[s])).alias(s) for s in names])
    return _long(wide, [[F.lit(s).alias("sensor"), F.lit(bounds[s][0]).cast("double").alias("lower"),
                         F.lit(bounds[s][1]).cast("double").alias("upper"),
                         F.col(s).alias("failed_rows")] for s in names]
                 ).withColumn("success", F.col("failed_rows") == 0)


def check_min_keys(df: DataFrame, columns: Sequence[str] = ("engine_id", "cycle"),
                   lo: int = 1) -> DataFrame:
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.count_if(F.col(c) < lo).alias(f"bad_{c}")]
    wide = df.agg(*aggs)
    return _long(wide, [[F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("observed_min"),
                         F.col(f"bad_{c}").alias("failed_rows")] for c in columns]
                 ).withColumn("success", F.col("observed_min") >= lo)


def check_rul_nonnegative(labels: DataFrame) -> DataFrame:
    return labels.agg(F.count(F.lit(1)).alias("checked_rows"),
                      F.count_if(F.col("true_rul") < 0).alias("failed_rows")).withColumn(
        "success", F.col("failed_rows") == 0)


def check_length(df: DataFrame, table: str, limits: Sequence[tuple[str, int]]) -> DataFrame:
    """Strings longer (in characters) than their declared width; NULL passes."""
    wide = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits])
    return _long(wide, [[F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.lit(n).alias("max_length"), F.col(c).alias("failed_rows")]
                        for c, n in limits]).withColumn("success", F.col("failed_rows") == 0)


# -- row-level rules ---------------------------------------------------------

def local_failures(bounds: dict[str, tuple[float, float]]) -> dict[str, Column]:
    """Row-level rules that need only the row itself, by reason code."""
    return {
        "null_measure": reduce(lambda a, b: a | b, [F.col(m).isNull() for m in MEASURES]),
        "out_of_bounds": reduce(lambda a, b: a | b,
                                [out_of_bounds(s, *bounds[s]) for s in bounds]),
        "bad_split": F.coalesce(~F.col("dataset_split").isin(*ACCEPTED_SPLITS), F.lit(False)),
        "bad_key": F.coalesce((F.col("engine_id") < 1) | (F.col("cycle") < 1), F.lit(False)),
    }


def _reasons(raw: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Every stored row with the sorted codes of the rules it breaks (empty when none).

    A repeated key is found by joining the keys held more than once.  While
    these are few they are broadcast, so a key with many copies stays spread out.
    """
    repeated = (raw.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*GRAIN, F.lit(True).alias("_repeated")))
    marked = raw.join(bounded_broadcast(repeated), list(GRAIN), "left")
    rules = local_failures(bounds)
    rules["duplicate_key"] = F.coalesce(F.col("_repeated"), F.lit(False))
    codes = F.array_sort(F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in rules.items()]),
        lambda x: x.isNotNull()))
    return marked.select("engine_id", "cycle", "dataset_split", "ingested_at", "source_file",
                         codes.alias("reasons"))


def quarantine(raw: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Stored rows that break any rule, each with all its reason codes (sorted)."""
    return (_reasons(raw, bounds).where(F.size("reasons") > 0)
            .select("engine_id", "cycle", "dataset_split", "ingested_at", "reasons"))


def quality_by_file(raw: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Per source file (NULL its own group): stored rows, rows breaking a rule, and the share."""
    return (_reasons(raw, bounds).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.size("reasons") > 0).alias("failed_rows"))
            .withColumn("failed_share", F.col("failed_rows") / F.col("rows")))


# -- suites -------------------------------------------------------------------

def validation_suite(raw: DataFrame, bounds: dict[str, tuple[float, float]],
                     lo: int = 20_000, hi: int = 25_000) -> tuple[DataFrame, DataFrame]:
    """Raw-table suite: per-check detail and a one-row summary, from two scans.

    Checks: train row count, NULLs in keys and measures, measure bounds,
    (engine_id, cycle) unique within train, smallest keys at least 1.  One
    wide aggregate counts every row-level rule; one key aggregate finds train
    duplicates.  ``failed_rows`` counts stored rows breaking at least one
    row-level check: rows failing a rule of their own, plus clean rows that
    only repeat a train key.  Both results are a few dozen values, so the
    detail and summary tables are assembled from them on the driver.
    """
    spark = raw.sparkSession
    is_train = F.col("dataset_split") == "train"
    local = reduce(lambda a, b: a | b, [
        *[F.col(c).isNull() for c in NOT_NULL_COLUMNS],
        *[out_of_bounds(s, *bounds[s]) for s in bounds],
        F.coalesce((F.col("engine_id") < 1) | (F.col("cycle") < 1), F.lit(False)),
    ])
    sensors = list(bounds)
    wide = raw.agg(
        F.count_if(is_train).alias("train_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NOT_NULL_COLUMNS],
        *[F.count_if(out_of_bounds(s, *bounds[s])).alias(f"oob_{s}") for s in sensors],
        F.min("engine_id").alias("min_engine_id"), F.count_if(F.col("engine_id") < 1).alias("bad_engine_id"),
        F.min("cycle").alias("min_cycle"), F.count_if(F.col("cycle") < 1).alias("bad_cycle"),
        F.count_if(local).alias("local_rows")).first()
    dup = (raw.where(is_train).select("engine_id", "cycle", local.alias("_local"))
           .groupBy("engine_id", "cycle")
           .agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("_local")).alias("_clean"))
           .where(F.col("_n") > 1)
           .agg(F.count(F.lit(1)).alias("keys"), F.sum("_n").alias("rows"),
                F.sum("_clean").alias("clean")).first())
    dup_keys, dup_rows, dup_clean = dup["keys"], dup["rows"] or 0, dup["clean"] or 0
    train_rows = wide["train_rows"]
    detail = [("row_count", "dataset_split", train_rows, None, lo <= train_rows <= hi)]
    detail += [("not_null", c, None, wide[f"null_{c}"], wide[f"null_{c}"] == 0)
               for c in NOT_NULL_COLUMNS]
    detail += [("between", s, None, wide[f"oob_{s}"], wide[f"oob_{s}"] == 0) for s in sensors]
    detail.append(("unique", "engine_id, cycle", dup_keys, dup_rows, dup_keys == 0))
    for c in ("engine_id", "cycle"):
        observed = wide[f"min_{c}"]
        detail.append(("min", c, observed, wide[f"bad_{c}"],
                       observed is not None and observed >= 1))
    failed_checks = sum(1 for d in detail if not d[4])
    checks = len(detail)
    summary = spark.createDataFrame(
        [(checks, failed_checks, wide["local_rows"] + dup_clean,
          (checks - failed_checks) / checks, failed_checks == 0)],
        "checks long, failed_checks long, failed_rows long, pass_rate double, success boolean")
    detail_df = spark.createDataFrame(
        detail, "check string, column_name string, observed long, failed_rows long, "
                "success boolean")
    return summary, detail_df


def gate(summary_row, fail_on_error: bool, what: str) -> None:
    if fail_on_error and not summary_row["success"]:
        raise ValidationError(f"{what} failed: {summary_row.asDict()}")


def mart_tests(raw: DataFrame, staging: DataFrame, features: DataFrame,
               labels: DataFrame) -> DataFrame:
    """The 18 declared data tests: not_null and accepted_values over the four relations.

    ``failures`` is the number of rows failing each test.
    """
    def tests(df: DataFrame, relation: str, not_null: Sequence[str],
              accepted: Sequence[tuple[str, Sequence]]) -> DataFrame:
        aggs, items = [], []
        for c in not_null:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
            items.append([F.lit(relation).alias("relation"), F.lit("not_null").alias("test"),
                          F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("failures")])
        for c, values in accepted:
            aggs.append(F.count_if(~F.col(c).isin(*values)).alias(f"av_{c}"))
            items.append([F.lit(relation).alias("relation"),
                          F.lit("accepted_values").alias("test"),
                          F.lit(c).alias("column_name"), F.col(f"av_{c}").alias("failures")])
        return _long(df.agg(*aggs), items)

    keys = ("engine_id", "cycle", "dataset_split")
    split_ok = [("dataset_split", ACCEPTED_SPLITS)]
    return reduce(DataFrame.unionByName, [
        tests(raw, "raw", keys, split_ok),
        tests(staging, "staging", keys, split_ok),
        tests(features, "features", (*keys, "s2"), split_ok),
        tests(labels, "labels", ("engine_id", "cycle", "true_rul", "failure_flag"),
              [("failure_flag", (0, 1))]),
    ])


def custom_tests(relations: dict[str, DataFrame], tests: Sequence[tuple[str, str, Column | str]]) -> DataFrame:
    """Run the caller's tests, each ``(name, relation, condition)``: one row per test.

    A condition is a true-or-false statement over the columns of one row, as a
    column or as SQL text.  Rows for which it is false are failures; where NULLs
    leave it unknown, a row passes.  All tests of a relation share one pass.
    """
    unknown = sorted({relation for _, relation, _ in tests} - set(relations))
    if unknown:
        raise ValueError(f"no such relation: {', '.join(unknown)}")
    found = []
    for relation in dict.fromkeys(relation for _, relation, _ in tests):
        own = [(name, F.expr(c) if isinstance(c, str) else c) for name, at, c in tests if at == relation]
        wide = relations[relation].agg(F.count(F.lit(1)).alias("rows"), *[
            F.count_if(~condition).alias(f"test{i}") for i, (_, condition) in enumerate(own)])
        found.append(_long(wide, [[F.lit(name).alias("test"), F.lit(relation).alias("relation"), F.col("rows"),
                                   F.col(f"test{i}").alias("failures"), (F.col(f"test{i}") == 0).alias("success")]
                                  for i, (name, _) in enumerate(own)]))
    return reduce(DataFrame.unionByName, found)
