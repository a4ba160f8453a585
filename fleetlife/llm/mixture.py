"""Mix sources to target weights by pivotal dependent rounding.

Each source has a target in words, so each of its documents should be taken a
fractional number of times.  Pairs of documents trade that fraction, weighted
by their size, until one of the two is taken or left as a whole; the other
goes on to the next pair.  A source's total stays on target throughout, and
each document keeps its probability.  Groups of bounded size trade among
themselves first; what remains of each group meets in the next level, up to a
single remainder per source.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import saved, split_words
from fleetlife.operators.sizing import bounded_broadcast

#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and how often a text may be repeated.
TOTAL, REPEATS = 1.5, 2
#: Documents that trade with each other in one task.
GROUP_ROWS = 20_000


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
            total: float = TOTAL, repeats: int = REPEATS) -> dict[str | None, float]:
    """Words to take of each source; what a source can't give goes to the others."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, result = total * sum(sizes.values()), names, dict.fromkeys(names, 0.0)
    while open_names:
        shares = sum(weight[name] for name in open_names)
        full = [n for n in open_names if left * weight[n] / shares >= repeats * sizes[n]]
        if not full:
            return result | {n: left * weight[n] / shares for n in open_names}
        result |= {n: float(repeats * sizes[n]) for n in full}
        left -= sum(repeats * sizes[n] for n in full)
        open_names = [n for n in open_names if n not in full]
    return result


def trade(share: np.ndarray, size: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, int]:
    """Round shares between 0 and 1 in turn; returns them and the index still fractional, or -1.

    The sum of share times size never changes.
    """
    share, held = share.tolist(), -1
    size, draw = size.tolist(), draw.tolist()
    for i in range(len(share)):
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = share[held] * size[held], share[i] * size[i]
        up, down = min(size[held] - a, b), min(a, size[i] - b)
        raised = draw[i] * (up + down) < down
        if raised:
            a, b, done = a + up, b - up, (held if up == size[held] - a else i)
        else:
            a, b, done = a - down, b + down, (held if down == a else i)
        share[held], share[i] = min(1.0, max(0.0, a / size[held])), min(1.0, max(0.0, b / size[i]))
        share[done] = float(round(share[done]))
        if done == held:
            held = i
        if not 0 < share[held] < 1:
            held = -1
    return np.array(share), held


def _settle(depth: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Let the rows of a group trade; at the last level, round what remains to the nearer side."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "doc_id", "size"], ignore_index=True)
        chance = np.array([zlib.crc32(f"{depth}:{d}".encode()) / 2**32 for d in rows["draw"]])
        words = (rows["size"] * rows["n_rows"]).to_numpy(float)
        rows["share"], held = trade(rows["share"].to_numpy(), words, chance)
        if last and held >= 0:
            rows.loc[held, "share"] = float(round(rows.loc[held, "share"]))
        return rows

    return settle


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                repeats: int = REPEATS, group_rows: int = GROUP_ROWS, seed: int = 11) -> DataFrame:
    """How often to take each document.

    Reads ``doc_id``, ``source`` and ``size`` (words).  Returns one row for each
    distinct combination of the three, with ``n_rows`` that had it,
    ``source_size``, ``target`` and ``copies`` from 0 to ``repeats``.  Rows alike
    in all three are taken equally often.  Documents without words are taken
    once.  Null sources form a source of their own.  One row per source comes to
    the driver.
    """
    units = sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows"))
    spark = sized.sparkSession
    sources = {r["source"]: (r["words"], r["units"]) for r in units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("words"), F.count("*").alias("units")).collect()}
    goal = targets({name: words for name, (words, _) in sources.items()}, weights, total, repeats)
    plan = spark.createDataFrame(
        [(name, words, goal[name], -(-count // group_rows)) for name, (words, count) in sources.items()],
        "name string, source_size long, target double, groups long")
    key = F.xxhash64(F.lit(seed), "doc_id", "source", "size")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    planned = units.join(bounded_broadcast(plan), units.source.eqNullSafe(plan.name)).select(
        "doc_id", "source", "size", "n_rows", "source_size", "target",
        F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("share"),
        key.alias("draw"), F.pmod(key, "groups").alias("group"))
    schema = planned.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    level, settled, groups = planned, [], max([-(-n // group_rows) for _, n in sources.values()] or [1])
    depth = 0
    while True:
        last, depth = groups <= 1, depth + 1
        traded = saved(level.groupBy("source", "group").applyInPandas(_settle(depth, last), schema), "mixture")
        between = (F.col("share") > 0) & (F.col("share") < 1)
        settled.append(traded.where(~between))
        if last:
            break
        groups = -(-groups // group_rows)
        level = traded.where(between).withColumn("group", F.pmod(F.xxhash64("draw"), F.lit(groups)))
    done = settled[0]
    for more in settled[1:]:
        done = done.unionByName(more)
    return done.select("doc_id", "source", "size", "n_rows", "source_size", "target",
                       (F.col("whole") + F.col("share")).cast("int").alias("copies"))


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.size(split_words(text, " \t\n\x0b\x0c\r")).cast("long")


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document, the words that the mix takes of it, repeats counted."""
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    rows = mixed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: none, one or more rows each, numbered by ``copy``."""
    size = "mixture size"
    sized = docs.withColumn(size, word_count(F.col("text")))
    taken = mix_sources(sized.select("doc_id", "source", F.col(size).alias("size"))).where("copies > 0").select(
        F.col("doc_id").alias("mixed id"), F.col("source").alias("mixed source"),
        F.col("size").alias("mixed size"), F.sequence(F.lit(1), F.col("copies")).alias("mixed copies"))
    same = (F.col("doc_id").eqNullSafe(F.col("mixed id")) & (F.col(size) == F.col("mixed size"))
            & F.col("source").eqNullSafe(F.col("mixed source")))
    return sized.join(bounded_broadcast(taken), same).select(
        *docs.columns, F.explode("mixed copies").alias("copy"))
