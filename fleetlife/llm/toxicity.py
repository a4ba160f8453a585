"""Score texts for toxicity with subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams and of itself, and
a passage of a few words is the mean of its words, so a misspelt insult is
still close to the insult.  Vectors and softmax are trained together in numpy.
Only documents are labelled, not passages: training starts with the label of
the document for each of its passages, then keeps of each toxic document only
the passage that looks most toxic.  A document scores as its most toxic passage,
however long it is.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import LETTERS, blocks, bounded_sample, document_key, mix, segment_sum, spread, utf8

#: Most labelled documents of each class that training reads.
TRAINING_DOCUMENTS = 3000
PASSAGE_WORDS = 8
#: Passages of each class that one round of training visits, and least steps that it takes.
ROUND_PASSAGES, ROUND_STEPS = 80_000, 40
BUCKETS = 1 << 18
DIMENSIONS = 8
SHORTEST, LONGEST = 3, 5


#: Words whose n-grams are formed at once.
WORDS_AT_ONCE = 50_000


def subwords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's n-grams and of the whole word, and where each word ends."""
    parts = [_subwords(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
    return np.concatenate([b for b, _ in parts]), np.cumsum(np.concatenate([n for _, n in parts]))


def _subwords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    spelled = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    found = [pd.util.hash_array(words, categorize=False)]
    owners = [np.arange(len(words))]
    rolling = spelled.copy()
    for n in range(2, LONGEST + 1):
        rolling = rolling[:-1] * np.uint64(0x100000001B3) + spelled[n - 1:]
        if n >= SHORTEST:
            inside = owner[:len(rolling)] == owner[n - 1:]
            found.append(mix(rolling[inside] + np.uint64(n)))
            owners.append(owner[:len(rolling)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(found)[order] % np.uint64(BUCKETS)).astype(np.int32)
    return buckets, np.bincount(owner, minlength=len(words))


@dataclass
class Passages:
    """Texts as word codes, cut into passages that overlap by half."""

    vocabulary: np.ndarray
    words: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    document: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Passages:
        # one text at a time, so that only different words are held as Python objects
        known: dict[bytes, int] = defaultdict(count().__next__)
        coded = [np.fromiter(map(known.__getitem__, t.translate(LETTERS).split()), np.int32) for t in texts]
        sizes = np.array([len(c) for c in coded], np.int64)
        step = PASSAGE_WORDS // 2
        held = np.where(sizes > 0, np.maximum(1, -(-(sizes - step) // step)), 0)
        document = np.repeat(np.arange(len(texts)), held)
        at = np.arange(len(document)) - np.repeat(np.cumsum(held) - held, held)
        offset = (np.cumsum(sizes) - sizes)[document]
        begins = offset + at * step
        return cls(np.array(list(known), dtype=object), np.concatenate([*coded, np.zeros(0, np.int32)]), begins,
                   np.minimum(begins + PASSAGE_WORDS, offset + sizes[document]), document)


@dataclass
class ToxicityModel:
    """``weights`` holds each bucket's vector times the softmax's direction."""

    weights: np.ndarray
    scale: float
    offset: float

    def words(self, words: np.ndarray) -> np.ndarray:
        buckets, ends = subwords(words)
        return segment_sum(self.weights[buckets], ends) / np.diff(ends, prepend=0)

    def passages(self, p: Passages) -> np.ndarray:
        if not len(p.vocabulary):
            return np.zeros(0)
        word = np.concatenate([self.words(p.vocabulary[i:i + WORDS_AT_ONCE])
                               for i in range(0, len(p.vocabulary), WORDS_AT_ONCE)])
        total = np.concatenate([[0.0], np.cumsum(word[p.words])])
        return (total[p.ends] - total[p.begins]) / np.maximum(p.ends - p.begins, 4)

    def score(self, texts: list[bytes]) -> np.ndarray:
        p = Passages.of(texts)
        most = np.full(len(texts), -50.0)
        np.maximum.at(most, p.document, self.passages(p))
        return 1 / (1 + np.exp(-np.clip(self.scale * most + self.offset, -50, 50)))


def train(texts: list[bytes], toxic: np.ndarray, weight: np.ndarray | None = None, rounds: int = 6,
          seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax on labelled texts; with one class only, scores are constant.

    ``weight`` says how many documents each text stands for when the threshold is set.
    """
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 4.0 if toxic.any() else -4.0)
    rng = np.random.default_rng(seed)
    p = Passages.of(texts)
    buckets, ends = subwords(p.vocabulary)
    begins = np.concatenate([[0], ends[:-1]])
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 0.5, DIMENSIONS)
    bias, speed = 0.0, np.full(BUCKETS, 1e-6)
    label = toxic[p.document].astype(float)
    held = np.arange(len(texts)) % 5 == 4  # sets the threshold, if it has both classes
    if len(set(toxic[held].tolist())) < 2:
        held[:] = False
    learned = ~held[p.document]
    clean, suspect = np.flatnonzero((label == 0) & learned), np.flatnonzero((label == 1) & learned)
    for k in range(rounds):
        if k >= 2:
            scores = ToxicityModel(vectors @ softmax, 1.0, 0.0).passages(p)
            order = np.lexsort((-scores, p.document))
            top = order[np.unique(p.document[order], return_index=True)[1]]
            suspect = np.repeat(top[(label[top] == 1) & learned[top]], 5)
        use = np.concatenate([rng.permutation(clean)[:ROUND_PASSAGES],
                              rng.permutation(suspect)[:ROUND_PASSAGES]])
        for batch in np.array_split(rng.permutation(use), max(ROUND_STEPS, len(use) // 2048)):
            words, member = spread(p.begins[batch], p.ends[batch], p.words)
            own, inverse = np.unique(words, return_inverse=True)
            rows, word = spread(begins[own], ends[own], buckets)
            count = (ends - begins)[own]
            size = np.maximum(np.bincount(member, minlength=len(batch)), 4)
            mean = segment_sum(vectors[rows], np.cumsum(count)) / count[:, None]
            passage = segment_sum(mean[inverse], np.cumsum(p.ends[batch] - p.begins[batch]))
            passage /= size[:, None]
            error = 1 / (1 + np.exp(-np.clip(passage @ softmax + bias, -30, 30))) - label[batch]
            per_word = np.bincount(inverse, (error / size)[member], len(own)) / count
            slope = np.bincount(rows, per_word[word], BUCKETS)
            touched = np.flatnonzero(slope)
            speed[touched] += slope[touched] ** 2
            step = slope[touched] / np.sqrt(speed[touched])
            softmax_slope = error @ passage / len(batch)
            vectors[touched] -= 0.5 * step[:, None] * softmax
            softmax -= 0.1 * softmax_slope
            bias -= 0.5 * error.mean()
    model = ToxicityModel(vectors @ softmax, 1.0, 0.0)
    most = np.full(len(texts), -50.0)
    np.maximum.at(most, p.document, model.passages(p))
    weight = np.ones(len(toxic)) if weight is None else weight
    told = held if held.any() else ~held
    return _calibrated(model, most[told], toxic[told], weight[told])


def _calibrated(model: ToxicityModel, most: np.ndarray, toxic: np.ndarray,
                weight: np.ndarray) -> ToxicityModel:
    """Scale scores so that half marks the threshold with the fewest errors."""
    order = np.argsort(most)
    wrong = np.concatenate([[0], np.cumsum((toxic * weight)[order])]) \
        + np.concatenate([np.cumsum(((1 - toxic) * weight)[order][::-1])[::-1], [0]])
    ranked = np.concatenate([[most[order[0]] - 1], most[order], [most[order[-1]] + 1]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-6)
    cut = best[len(best) // 2]
    middle = (ranked[cut] + ranked[cut + 1]) / 2
    spread = max(np.std(most[most > -50]), 1e-3) if (most > -50).any() else 1.0
    return ToxicityModel(model.weights, 4 / spread, -4 * middle / spread)


def fit_toxicity(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on rows of ``text`` and ``toxic`` (0 or 1), a bounded sample of each class.

    Rows without a label are left out, and null texts count as empty.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    texts, toxic, weight = [], [], []
    for k, n in sorted(sizes.items()):
        drawn = bounded_sample(rows.where(F.col("toxic") == k), document_key(rows), documents, n, "toxicity")
        found = drawn.select(utf8(F.coalesce("text", F.lit(""))).alias("t")).toArrow()["t"].to_pylist()
        texts += sorted(found)
        toxic += [k] * len(found)
        weight += [n / max(len(found), 1)] * len(found)
    return train(texts, np.array(toxic, np.int64), np.array(weight))


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.score(b) for b in blocks(texts)] or [[]]))

    return score(utf8(text))
