"""Tell the language of a text with character language models.

Each language has an interpolated Kneser-Ney model of characters.  The models
of all languages share one sorted array of n-gram hashes per order, so one
binary search finds the probabilities under every language.  A text has the
language that gives it the lowest cross-entropy per character.  Spark counts the
n-grams of all texts that are learned from.  Those of a fifth of the texts are
held back and calibrate two things: how sure a lead over the next language is,
and from which cross-entropy on a text fits none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import mix

UNKNOWN = "und"
ORDER = 4
#: Bits of an n-gram's hash, which bound the models' size whatever the texts hold.
HASH_BITS = 20
#: One of so many texts calibrates, in passages of so many characters.
CALIBRATING, PASSAGE_CHARS = 5, 1000
#: How fast certainty may grow with the lead over the next language.
SLOPES = np.geomspace(0.5, 100, 60)
#: Share of held-back passages that may fall outside their own language.
REJECTED = 0.002
#: Characters scored at once.
STEP = 1 << 19

COUNTS_SCHEMA = "lang string, length int, key long, history long, suffix long, seen long"

_START = 2
_ODD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    table[_START] = _START
    return table


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with single gaps, each text after start marks, and its number."""
    start = chr(_START) * (ORDER - 1)
    joined = start + start.join(t.replace(chr(_START), " ") for t in texts)
    raw = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(t) + ORDER - 1 for t in texts], np.int64)
    codes = _letters()[raw]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    return codes[keep], np.repeat(np.arange(len(texts)), sizes)[keep]


def grams(codes: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` characters up to and including each of ``ends``."""
    hashes = np.full(len(ends), n, np.uint64)
    for back in range(n - 1, -1, -1):
        hashes = hashes * _ODD + codes[ends - back]
    return mix(hashes) >> np.uint64(64 - HASH_BITS)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Table:
    """Per language: log probability of each n-gram's last letter, and what an unseen one keeps."""

    keys: np.ndarray
    log_p: np.ndarray
    histories: np.ndarray
    log_rest: np.ndarray


@dataclass
class LanguageModels:
    languages: list[str]
    tables: list[Table]
    floor: float
    slope: float = 1.0
    limit: np.ndarray | None = None

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character under each language, and the characters counted."""
        codes, owner = encode(texts)
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts), np.int64)
        places = np.flatnonzero(codes != _START)
        for begin in range(0, len(places), STEP):
            ends = places[begin:begin + STEP]
            log_p = np.zeros((len(ends), len(self.languages)), np.float32)
            left = np.arange(len(ends))
            for n in range(ORDER, 0, -1):
                table = self.tables[n - 1]
                at, seen = _find(table.keys, grams(codes, ends[left], n))
                log_p[left[seen]] += table.log_p[at[seen]]
                left = left[~seen]
                at, seen = _find(table.histories, grams(codes, ends[left] - 1, n - 1))
                log_p[left[seen]] += table.log_rest[at[seen]]
            log_p[left] += self.floor
            text = owner[ends]
            count += np.bincount(text, minlength=len(texts))
            for k in range(len(self.languages)):
                total[:, k] -= np.bincount(text, log_p[:, k], len(texts))
        return total / np.maximum(count, 1)[:, None], count

    def predict(self, texts: list[str]) -> pd.DataFrame:
        letters = [any(map(str.isalpha, t)) for t in texts]
        if not self.languages:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "accepted": [False] * len(texts)})
        entropy = self.cross_entropy(texts)[0]
        best = entropy.argmin(axis=1)
        rows = np.arange(len(texts))
        lowest = entropy[rows, best]
        entropy[rows, best] = np.inf
        lead = np.minimum(entropy.min(axis=1) - lowest, 50.0)
        known = np.array(letters, bool)
        return pd.DataFrame({
            "lang": np.where(known, np.array(self.languages, object)[best], UNKNOWN),
            "score": np.where(known, 1 / (1 + np.exp(-self.slope * lead)), 0.0),
            "accepted": known & (lowest <= self.limit[best])})


def _runs(texts: pd.Series) -> np.ndarray:
    """Numbers the runs of texts that are read at once."""
    return (texts.str.len().cumsum() // (4 * STEP)).to_numpy()


def _count(codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per order: different n-grams, the history and suffix of each, and how often it occurs."""
    ends = np.flatnonzero(codes != _START)
    for n in range(1, ORDER + 1):
        found = grams(codes, ends, n).astype(np.int64)
        seen = np.bincount(found, minlength=1 << HASH_BITS)
        at = np.zeros(len(seen), np.int64)
        at[found] = ends
        keys = np.flatnonzero(seen)
        yield keys, grams(codes, at[keys] - 1, n - 1), grams(codes, at[keys], n - 1), seen[keys]


def _count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for _, part in texts.groupby(_runs(texts)):
                for n, counts in enumerate(_count(encode(part.tolist())[0]), 1):
                    columns = zip(("key", "history", "suffix", "seen"), counts, strict=True)
                    yield pd.DataFrame({"lang": lang, "length": n} | {k: v.astype(np.int64) for k, v in columns})


def train(counts: dict[str, list[tuple[np.ndarray, ...]]], held: DataFrame) -> LanguageModels:
    """Fit one model per language to its n-grams of each order; the texts of ``held`` calibrate.

    An n-gram comes with its history, its suffix and how often it occurs.
    """
    languages = sorted(counts)
    if not languages:
        return LanguageModels([], [], 0.0)
    counted = []
    for name in languages:
        own = counts[name]
        for n in range(ORDER - 1):  # count the different characters before it instead
            keys, history, suffix, _ = own[n]
            before = np.bincount(np.searchsorted(keys, own[n + 1][2]), minlength=len(keys))
            # among n-grams that share a hash, one's suffix may stand for those of all
            own = [*own[:n], (keys, history, suffix, np.maximum(before, 1)), *own[n + 1:]]
        counted.append(own)
    letters = len(np.unique(np.concatenate([own[0][0] for own in counted]))) + 1
    tables: list[Table] = []
    below = np.full((1, len(languages)), 1 / letters)
    for n in range(ORDER):
        own = [c[n] for c in counted]
        keys, first = np.unique(np.concatenate([c[0] for c in own]), return_index=True)
        history = np.concatenate([c[1] for c in own])[first]
        histories = np.unique(np.concatenate([c[1] for c in own]))
        base = below[np.searchsorted(tables[-1].keys, np.concatenate([c[2] for c in own])[first])] \
            if n else np.repeat(below, len(keys), axis=0)
        rest = np.ones((len(histories), len(languages)))
        direct = np.zeros((len(keys), len(languages)))
        for k, (grams_k, history_k, _, seen) in enumerate(own):
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = min(0.95, max(0.05, once / max(once + 2 * twice, 1)))
            at = np.searchsorted(histories, history_k)
            total = np.bincount(at, seen, len(histories))
            kinds = np.bincount(at, minlength=len(histories))
            rest[total > 0, k] = discount * kinds[total > 0] / total[total > 0]
            direct[np.searchsorted(keys, grams_k), k] = np.maximum(seen - discount, 0) / total[at]
        below = direct + rest[np.searchsorted(histories, history)] * base
        tables.append(Table(keys, np.log(below).astype(np.float32), histories,
                            np.log(rest).astype(np.float32)))
    return _calibrated(LanguageModels(languages, tables, float(-np.log(letters))), held)


def _calibrated(models: LanguageModels, held: DataFrame) -> LanguageModels:
    shared = held.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(_runs(batch["text"])):
                cut = pd.DataFrame([(lang, text[at:at + PASSAGE_CHARS])
                                    for lang, text in zip(part["lang"], part["text"], strict=True)
                                    for at in range(0, len(text), PASSAGE_CHARS)], columns=["lang", "text"])
                entropy, letters = shared.value.cross_entropy(cut["text"].tolist())
                own, rows = pd.Index(shared.value.languages).get_indexer(cut["lang"]), np.arange(len(cut))
                right = entropy[rows, own]
                entropy[rows, own] = np.inf
                lead = np.minimum(entropy.min(axis=1) - right, 50.0)
                yield pd.DataFrame({"lang": cut["lang"], "entropy": right, "lead": lead})[(own >= 0) & (letters > 0)]

    def loss(slope: float) -> Column:
        """Logistic loss of the lead."""
        x = F.col("lead") * slope
        return F.sum(F.greatest(-x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x))))

    found = held.select("lang", "text").mapInPandas(measure, "lang string, entropy double, lead double").groupBy("lang").agg(
        F.count("*").alias("passages"), F.array(*[loss(float(s)) for s in SLOPES]).alias("loss"),
        (F.percentile_approx("entropy", 1 - REJECTED, 10_000) + 3 * F.stddev_pop("entropy")).alias("limit")).collect()
    shared.destroy()
    models.limit = np.full(len(models.languages), np.inf)
    for row in found:
        models.limit[models.languages.index(row["lang"])] = row["limit"]
    if found and len(models.languages) > 1:
        mean = np.sum([row["loss"] for row in found], axis=0) / sum(row["passages"] for row in found)
        models.slope = float(SLOPES[np.argmin(mean + 1e-3 * SLOPES)])  # slightly held back
    return models


def fit_languages(labelled: DataFrame) -> LanguageModels:
    """Train on the whole texts of all rows with a ``lang``.

    Null texts, texts without a letter and null languages are left out.  Equal
    texts are either all learned or all calibrate, and each language learns from
    one text at least.
    """
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("print"))
    first = [r[1] for r in rows.groupBy("lang").agg(F.min("print")).collect()]
    held = (F.pmod("print", F.lit(CALIBRATING)) == 0) & ~F.col("print").isin(first)
    counted = rows.where(~held).select("lang", "text").mapInPandas(_count_texts, COUNTS_SCHEMA).groupBy(
        "lang", "length", "key").agg(F.min("history").alias("history"), F.min("suffix").alias("suffix"),
                                     F.sum("seen").alias("seen")).toArrow().to_pandas().sort_values("key")
    counts = {lang: [(*(part[c].to_numpy(np.uint64) for c in ("key", "history", "suffix")), part["seen"].to_numpy())
                     for _, part in own.groupby("length")] for lang, own in counted.groupby("lang")}
    return train(counts, rows.where(held))


def language(text: Column, models: LanguageModels, spark) -> Column:
    """Struct of ``lang``, ``score`` (how sure, 0 to 1) and ``accepted``.

    ``lang`` is ``und`` for null texts and texts without a letter.  ``accepted``
    is false there, and where the text fits none of the learned languages.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        parts = [shared.value.predict(p.tolist()) for _, p in texts.groupby(_runs(texts))]
        return pd.concat(parts, ignore_index=True)

    return predict(text)
