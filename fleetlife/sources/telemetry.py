"""Headerless, space-separated telemetry lines to typed readings.

A data line holds 26 fields: ``engine_id cycle op1 op2 op3 s1 ... s21``.
The file name's ``train_`` or ``test_`` prefix gives the split.  Parsing is
plain column expressions (regex split, pattern checks, ``try_cast``), so it
runs inside whole-stage code generation and never raises on dirt: bad lines
go to a rejects output with the first reason that applies.

Line clean-up: drop one trailing carriage return, trim spaces and tabs at
both ends; a line that is then empty is skipped everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlife.config import MEASURES, PARSED_SCHEMA

N_FIELDS = 2 + len(MEASURES)
# An integer field: optional sign, digits.
INT_PATTERN = r"[+-]?[0-9]+"
# A decimal field: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NaN, Infinity and other words do not match.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A whole data line: two integers, then the measures.
LINE_PATTERN = rf"\A{INT_PATTERN}[ \t]+{INT_PATTERN}(?:[ \t]+{DECIMAL_PATTERN}){{{len(MEASURES)}}}\z"
_INF = float("inf")


def clean_line(line: Column) -> Column:
    without_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(without_cr, r"\A[ \t]+|[ \t]+\z", "")


def file_name(path: Column) -> Column:
    """Base name of a file path: the text after the last '/' (or '!' inside an archive)."""
    return F.regexp_extract(path, r"[^/!]*$", 0)


def split_from_name(path: Column) -> Column:
    name = file_name(path)
    return (F.when(name.startswith("train_"), F.lit("train"))
            .when(name.startswith("test_"), F.lit("test")))


def dataset_from_name(path: Column) -> Column:
    """The dataset a telemetry file belongs to: ``FX7`` for ``train_FX7_02.txt``, NULL without a split prefix."""
    found = F.regexp_extract(file_name(path), r"\A(?:train|test)_([^_.]*)", 1)
    return F.when(split_from_name(path).isNotNull(), found)


def _int_field(fields: Column, i: int) -> Column:
    return F.get(fields, i).try_cast(T.IntegerType())


def _double_field(fields: Column, i: int) -> Column:
    val = F.get(fields, i).try_cast(T.DoubleType())
    return F.when(F.abs(val) < F.lit(_INF), val)


def tokenize(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Non-empty lines with their split, typed fields and a ``reason`` (NULL when valid).

    Keeps every input column; adds ``dataset_split``, ``engine_id``, ``cycle``,
    the 24 measures and ``reason``.  With ``keep_empty`` empty lines stay, marked
    by an ``empty`` column.

    The cleaned text, its fields and whether one pattern fits the whole line come
    out of a generator, so later filters and projections refer to them as columns:
    the regex work runs once per line instead of being copied into every
    expression that uses a field.  Fields are cast only where the pattern fits.
    """
    cut = F.transform(F.array(clean_line(F.col("line"))), lambda text: F.struct(
        text.alias("_text"), F.split(text, r"[ \t]+").alias("_fields"),
        text.rlike(LINE_PATTERN).alias("_whole")))
    staged = lines.select("*", F.inline(cut))
    if not keep_empty:
        staged = staged.where(F.col("_text") != "")
    fields = F.when(F.col("_whole"), F.col("_fields"))
    typed = staged.select(
        "*", (F.col("_text") == "").alias("empty"), split_from_name(F.col("source_file")).alias("dataset_split"),
        _int_field(fields, 0).alias("engine_id"),
        _int_field(fields, 1).alias("cycle"),
        *[_double_field(fields, 2 + i).alias(m) for i, m in enumerate(MEASURES)])
    all_typed = F.lit(True)
    for c in ("engine_id", "cycle", *MEASURES):
        all_typed = all_typed & F.col(c).isNotNull()
    reason = (F.when(F.col("dataset_split").isNull(), F.lit("bad_prefix"))
              .when(F.size("_fields") != N_FIELDS, F.lit("field_count"))
              .when(~all_typed, F.lit("not_numeric")))
    out = typed.withColumn("reason", reason).drop("_text", "_fields", "_whole")
    return out if keep_empty else out.drop("empty")


def _tokenized(lines: DataFrame) -> DataFrame:
    return lines if "reason" in lines.columns else tokenize(lines)


def parse_lines(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as typed readings keyed by (source_file, line_no), plus ``extra`` columns.

    Takes lines as received, or those that ``tokenize`` returned.
    """
    parsed = _tokenized(lines).where(F.col("reason").isNull())
    return parsed.select(*PARSED_SCHEMA.fieldNames(), *extra)


def reject_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that cannot be parsed, with the original text and one reason.

    Takes lines as received, or those that ``tokenize`` returned.
    """
    return (_tokenized(lines).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "line", "reason"))


def line_kinds(lines: DataFrame) -> DataFrame:
    """Each line's fate: ``skipped`` (empty after clean-up), ``valid`` or ``rejected``."""
    return tokenize(lines, keep_empty=True).select(
        "source_file", F.when(F.col("empty"), F.lit("skipped"))
        .when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("kind"))


def line_quality(lines: DataFrame) -> DataFrame:
    """Per file: valid, rejected and skipped (empty after clean-up) lines."""
    return line_kinds(lines).groupBy("source_file").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("valid", "rejected", "skipped")])


def read_telemetry_text(spark: SparkSession, path: str) -> DataFrame:
    """Telemetry text files as lines: (source_file, line_no, line, received_at).

    Each file is read whole so lines keep their 1-based number; the file's
    modification time stands for its arrival.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value"))
    pieces = files.select("source_file", "received_at",
                          F.posexplode(F.split(F.col("value"), "\n")).alias("_i", "line"),
                          F.size(F.split(F.col("value"), "\n")).alias("_n"),
                          F.col("value").endswith("\n").alias("_final_nl"))
    lines = pieces.where(~(F.col("_final_nl") & (F.col("_i") == F.col("_n") - 1)))
    return lines.select("source_file", (F.col("_i") + 1).cast("long").alias("line_no"),
                        "line", "received_at")
