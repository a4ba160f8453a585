"""Mine hard negatives: vectors that look almost as close to an anchor as a positive does.

Vectors are scaled to whole numbers, and their inner products are exact.  They
are multiplied modulo several small primes: residues are so small that float32
holds each sum exactly, and matrix products in float32 are the fastest there
are.  The remainders give back the signed product by the Chinese remainder
theorem.  As many primes are used as the longest vectors need.

All rows are compared with a bounded number of anchors at a time.  Each task keeps
only the best rows of every anchor, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.text import saved

#: Their product exceeds 2 ** 66, so it tells all signed 64-bit numbers apart.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
#: Components in one product: 256 times the square of half a prime stays below 2 ** 24.
SLICE = 256
#: Anchors whose vectors are sent to all tasks at once, and bytes that these may take.
ANCHORS, ANCHOR_BYTES = 32_768, 64 << 20
#: Rows and anchors in one product within a task.
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 8192, 256


@dataclass(frozen=True)
class Mining:
    """``positives`` per anchor, ``negatives`` per positive, and the percentages of the positive's
    score between which a negative's score lies, limits included.  Components are multiplied by
    ``scale`` and rounded down."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    scale: int = 256


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders around 0."""
    return x - prime * np.rint(x / np.float32(prime))


def products(one: np.ndarray, other: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products of the integer rows of two matrices, all of them below ``bound``."""
    digits: list[np.ndarray] = []
    reach = 1.0
    used: list[int] = []
    for prime in PRIMES:
        if reach > 4 * bound:
            break
        total = np.zeros((len(one), len(other)), np.float32)
        for at in range(0, one.shape[1], SLICE):
            a, b = ((m[:, at:at + SLICE] + prime // 2) % prime - prime // 2 for m in (one, other))
            total = _balanced(total + _balanced(a.astype(np.float32) @ b.astype(np.float32).T, prime), prime)
        # the next digit in a number system whose places are the primes so far
        for digit, before in zip(digits, used, strict=True):
            total = _balanced((total - digit) * np.float32(pow(before, -1, prime)), prime)
        digits.append(total)
        used.append(prime)
        reach *= prime
    value = np.zeros((len(one), len(other)), np.int64)
    for digit, prime in zip(reversed(digits), reversed(used), strict=True):
        value = value * prime + digit.astype(np.int64)
    return value


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of at least the ``count`` highest allowed scores of each row."""
    if scores.shape[1] > count and np.count_nonzero(allowed) > 8 * count * len(scores):
        floor = np.iinfo(np.int64).min
        ranked = np.where(allowed, scores, floor)
        least = np.partition(ranked, -count, axis=1)[:, -count]
        allowed = allowed & (scores >= least[:, None])
    return np.nonzero(allowed)


@dataclass
class Ranking:
    """The first rows of each group so far, by score from high to low, then by id."""

    count: int
    group: np.ndarray
    score: np.ndarray
    vec_id: np.ndarray

    @classmethod
    def empty(cls, count: int) -> Ranking:
        return cls(count, *np.zeros((3, 0), np.int64))

    def add(self, group: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        group, score, vec_id = (np.concatenate(pair) for pair in (
            (self.group, group), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((vec_id, -score, group))
        group = group[order]
        first = np.searchsorted(group, group)
        keep = np.arange(len(group)) - first < self.count
        self.group, self.score, self.vec_id = group[keep], score[order][keep], vec_id[order][keep]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def _ranked(batches: Iterator[pa.RecordBatch], anchors, width: int, bound: float,
            groups: int, count: int, fits: Callable) -> Iterator[pa.RecordBatch]:
    """The first ``count`` of a task's rows in each group of each anchor.

    ``fits(scores, anchors, group)`` tells which rows belong to a group, by score.
    """
    own = anchors.value
    if not len(own["vec_id"]):
        return
    rankings = [Ranking.empty(count) for _ in range(groups)]
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            vec_id, label = np.asarray(rows["vec_id"]), np.asarray(rows["label"])
            matrix = _matrix(rows["vector"], width)
            parts: list[list] = [[] for _ in range(groups)]
            for at in range(0, len(own["vec_id"]), ANCHORS_AT_ONCE):
                some = {name: values[at:at + ANCHORS_AT_ONCE] for name, values in own.items()}
                scores = products(some["vector"], matrix, bound)
                for group in range(groups):
                    row, column = best(scores, fits(scores, some, vec_id, label, group), count)
                    parts[group].append((row + at, scores[row, column], vec_id[column]))
            for ranking, found in zip(rankings, parts, strict=True):
                ranking.add(*(np.concatenate(x) for x in zip(*found, strict=True)))
    for group, ranking in enumerate(rankings):
        for at in range(0, len(ranking.group), 1 << 16):
            cut = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_pydict({
                "anchor_id": own["vec_id"][ranking.group[cut]], "place": np.full(len(ranking.group[cut]), group),
                "other_id": ranking.vec_id[cut], "score": ranking.score[cut]})


def _same_label(scores, anchors, vec_id, label, group) -> np.ndarray:
    return (label == anchors["label"][:, None]) & (vec_id != anchors["vec_id"][:, None])


def _in_window(scores, anchors, vec_id, label, group) -> np.ndarray:
    return ((label != anchors["label"][:, None]) & (scores >= anchors["least"][:, group, None])
            & (scores <= anchors["most"][:, group, None]))


def _merged(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` of each anchor and place, with their rank."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """One row (``vec_id``, ``label``, whole-number ``vector``) per id that can take part.

    Left out are rows without id, label or vector, those with a component that is
    null or not finite, and those so long that a product may not fit 64 bits.  Of
    rows that share an id, the one with the lowest label and vector counts.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < 2.0 ** 31))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
    whole = whole.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    return whole.where(F.col("length") < 2.0 ** 62).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector", "length")).alias("row")).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the hardest negatives.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` tells which rows are
    anchors.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Closer rows come first, then smaller
    ids.  Anchors without positives or negatives give no row.  Vectors of different
    lengths are compared as if the shorter one ended in zeros.
    """
    spark = rows.sparkSession
    vectors = saved(whole_vectors(rows, mining.scale), "vectors")
    width, longest = vectors.agg(F.max(F.size("vector")), F.max("length")).first()
    anchors = vectors.where(anchor)
    share = -(-anchors.count() // max(1, min(ANCHORS, ANCHOR_BYTES // (8 * (width or 1)))))
    columns = vectors.select("vec_id", "label", "vector")
    schema = "anchor_id long, place long, other_id long, score long"
    mined = None
    for part in range(max(share, 1)):
        drawn = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(share, 1))) == part).select(
            *columns.columns).orderBy("vec_id").toArrow()
        own = {"vec_id": np.asarray(drawn["vec_id"]), "label": np.asarray(drawn["label"]),
               "vector": _matrix(drawn["vector"].combine_chunks(), width or 0)}
        search = partial(_ranked, width=width, bound=longest)
        shared = spark.sparkContext.broadcast(own)
        positives = saved(_merged(columns.mapInArrow(partial(
            search, anchors=shared, groups=1, count=mining.positives, fits=_same_label), schema),
            mining.positives), "positives")
        shared.destroy()
        own |= _windows(own["vec_id"], positives, mining)
        shared = spark.sparkContext.broadcast(own)
        negatives = _merged(columns.mapInArrow(partial(
            search, anchors=shared, groups=mining.positives, count=mining.negatives, fits=_in_window), schema),
            mining.negatives)
        pairs = positives.select("anchor_id", (F.col("rank") - 1).alias("place"),
                                 F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = saved(negatives.join(pairs, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives")
        shared.destroy()
        mined = found if mined is None else mined.unionByName(found)
    return mined


def _windows(vec_id: np.ndarray, positives: DataFrame, mining: Mining) -> dict[str, np.ndarray]:
    """Lowest and highest score of a negative, for each anchor and positive; none fits where there is no positive."""
    found = positives.select("anchor_id", "rank", "score").toArrow()
    least = np.ones((len(vec_id), mining.positives), np.int64)
    most = np.zeros((len(vec_id), mining.positives), np.int64)
    at = np.searchsorted(vec_id, np.asarray(found["anchor_id"])), np.asarray(found["rank"]) - 1
    # in Python integers, since a percentage of a long may not fit one
    scores = found["score"].to_pylist()
    least[at] = [-(-mining.low * s // 100) for s in scores]
    most[at] = [mining.high * s // 100 for s in scores]
    return {"least": least, "most": most}
