"""Turn the raw documents into a training mix, stage by stage.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder that holds the tables.  Every stage's result is written to
the shared checkpoint folder and read again, so a lost executor costs no more
than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.contamination import mark_contamination
from fleetlife.llm.jobs import TOXIC_FROM, documents, toxicity_model
from fleetlife.llm.mixture import mixed
from fleetlife.llm.secrets import fit_secrets, redacted, secrets
from fleetlife.llm.similarity import Likeness, without_similar
from fleetlife.llm.text import saved
from fleetlife.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return docs.where(toxicity(F.col("text"), toxicity_model(spark, sf_dir), spark) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_similar(docs, Likeness(width=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark."""
    found = mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "benchmark passages")
    return found.where(F.length("benchmark passages.hit") == 0).drop("benchmark passages")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    found = docs.withColumn("credentials", secrets(F.col("text"), fit_secrets(docs), spark))
    found = found.withColumn("text", redacted(F.col("text"), F.col("credentials"))).drop("credentials")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's share of the mix asks for."""
    return mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mixture", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
