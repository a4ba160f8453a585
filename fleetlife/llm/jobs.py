"""The corpus jobs, each a function of the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.collocations import collocations
from fleetlife.llm.contamination import contamination_report
from fleetlife.llm.language import fit_languages, language
from fleetlife.llm.licenses import license_report
from fleetlife.llm.mixture import mixture_report
from fleetlife.llm.quality import fit_quality, quality
from fleetlife.llm.secrets import secret_report
from fleetlife.llm.similarity import Likeness, similar_documents
from fleetlife.llm.text import fold
from fleetlife.llm.tokens import read_tokens, write_tokens
from fleetlife.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from fleetlife.llm.urls import judge_urls
from fleetlife.operators.sizing import bounded_broadcast
from fleetlife.session import scratch_dir

#: Documents of this fold are never learned from.
LANGUAGE_FOLDS, LANGUAGE_HELD = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD = 5, 0
QUALITY_FOLDS, QUALITY_HELD = 4, 2
#: Scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.7


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labelled(spark: SparkSession, tables_dir: str, label: str, folds: int, held: int) -> DataFrame:
    """Texts with their label, without the held-out fold; repeated labels count once."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(F.col(label).isNotNull())
    labels = labels.where(fold(F.col("doc_id"), folds) != held).groupBy("doc_id").agg(
        F.max(label).alias(label))
    texts = documents(spark, tables_dir).select("doc_id", "text")
    return texts.join(bounded_broadcast(labels), "doc_id").select("doc_id", "text", label)


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    return fit_toxicity(labelled(spark, tables_dir, "toxic", TOXICITY_FOLDS, TOXICITY_HELD))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, how sure it is, and whether the text fits it."""
    docs = documents(spark, tables_dir)
    held = fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD
    models = fit_languages(docs.where(~held))
    found = docs.select("doc_id", held.alias("held_out"), language(F.col("text"), models, spark).alias("told"))
    return found.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.accepted")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    return license_report(documents(spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    score = toxicity(F.col("text"), toxicity_model(spark, tables_dir), spark)
    scored = documents(spark, tables_dir).select(
        "doc_id", (fold(F.col("doc_id"), TOXICITY_FOLDS) == TOXICITY_HELD).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, and each one's links."""
    found = similar_documents(documents(spark, tables_dir), Likeness(width=3, percent=90))
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixture_report(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    model = fit_quality(labelled(spark, tables_dir, "quality", QUALITY_FOLDS, QUALITY_HELD))
    scored = documents(spark, tables_dir).select(
        "doc_id", (fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD).alias("held_out"),
        quality(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_report(documents(spark, tables_dir))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two to four words that belong together, per language."""
    return collocations(documents(spark, tables_dir))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files they were written to.

    The vocabulary drops white space.  Id 2 ends each document.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_dir(spark, "tokens")
    write_tokens(documents(spark, tables_dir), path, folder, end=2, words_apart=True)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
