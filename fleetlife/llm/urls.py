"""Allow or block URLs by rules, and by boosted trees where no rule fits.

Rules name a host and a path.  URLs that a rule decides are the labelled ones:
gradient-boosted trees learn from how they are written (length, depth, digits,
entropy, parameters, suffixes) and decide the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import bounded_sample, saved
from fleetlife.operators.sizing import bounded_broadcast

#: Host and path, and whether URLs under them are blocked; the longest rule wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Most labelled URLs that training reads.
TRAINING_URLS = 20_000
TREES, DEPTH = 20, 4
#: Weight of the overall share in a suffix's share of blocked URLs, in URLs.
PRIOR = 20.0

FEATURES = ("length", "host_length", "labels", "depth", "digits", "hyphens", "entropy", "parameters",
            "encoded", "suffix_share", "suffix_count")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path up to ``?`` or ``#``; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent, and whose path begins this one."""
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    ordered = sorted(rules, key=len, reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def _lexical(pages: DataFrame) -> DataFrame:
    """Features of how each URL is written."""
    url, size = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))

    def count(pattern: str) -> Column:
        return F.regexp_count(url, F.lit(pattern)).cast("double")

    letters = F.transform(F.array_distinct(F.split(url, "")), lambda c: (
        size - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(letters, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    suffix = F.concat_ws(" ", F.regexp_extract("host", r"[^.]*$", 0), F.regexp_extract("path", r"\.\w+$|/$", 0))
    return pages.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "labels": F.regexp_count("host", F.lit(r"\.")).cast("double"),
        "depth": F.regexp_count("path", F.lit("/")).cast("double"), "digits": count("[0-9]") / size,
        "hyphens": count("-"), "entropy": entropy, "parameters": count("[?&][^=&#]*="),
        "encoded": count("%[0-9A-Fa-f]{2}"), "suffix": suffix})


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, urls: int = TRAINING_URLS) -> DataFrame:
    """Verdict on each URL.

    Reads ``page_id`` and ``url``; returns ``page_id``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict``.  A null URL has an empty host
    and path.  If the rules give no labelled URL of one of the two kinds, all
    URLs without a rule get the other verdict, or ``allow`` if there are none.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda found, rule: found.when(F.col("rule") == rule, rules[rule]), rules, F)
    rows = _lexical(rows.withColumn("ruled", ruled)).withColumn(
        "label", (F.col("ruled") == "block").cast("double"))
    suffixes = saved(rows.groupBy("suffix").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.sum("label").alias("blocked")), "suffixes")
    whole = suffixes.agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("blocked")).first()
    labelled, blocked = whole["n"] or 0, whole["blocked"] or 0.0
    if blocked in (0, labelled):
        verdict = F.lit("block" if blocked else "allow")
        return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", verdict).alias("verdict"))
    share = (F.coalesce("blocked", F.lit(0.0)) + PRIOR * blocked / labelled) / (F.col("labelled") + PRIOR)
    known = suffixes.select("suffix", share.alias("suffix_share"), F.log1p("n").alias("suffix_count"))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows.join(bounded_broadcast(known), "suffix"))
    model = _train(features.where("label is not null"), labelled, urls)
    judged = model.transform(features)
    verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", verdict).alias("verdict"))


def _train(labelled: DataFrame, total: int, urls: int) -> GBTClassificationModel:
    drawn = saved(bounded_sample(labelled, F.struct("page_id", "url"), urls, total, "urls").select("features", "label"), "urls")
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, stepSize=0.2).fit(drawn.coalesce(4))
