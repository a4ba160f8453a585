"""Judge document quality by attention over passages.

Each passage is encoded from how its words look and repeat.  Gated attention,
learned from labels of whole documents, weighs the passages, and the weighted
mean of their encodings gives the score.  So a page of junk inside a long
document counts as much as training found that it should.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import blocks, bounded_sample, document_key, segment_sum, utf8

#: Most labelled documents of each class that training reads.
TRAINING_DOCUMENTS = 2500
PASSAGE_WORDS = 40
HIDDEN = 12
#: Bytes of text whose features are formed at once.
BLOCK_BYTES = 1 << 20

_KINDS = np.zeros(256, np.int64)  # 0 lower-case and other letters, 1 upper-case, 2 digit, 3 symbol, 4 mild
_KINDS[65:91], _KINDS[48:58] = 1, 2
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 3
_KINDS[list(b".,;:'\"()-?")] = 4


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the number of its text; an empty text has one."""
    split = [t.split() or [b""] for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    codes, vocabulary = pd.factorize(np.array([w for s in split for w in s], dtype=object))
    lengths = np.fromiter((len(w) for w in vocabulary), np.int64, len(vocabulary))
    kinds = _KINDS[np.frombuffer(b"".join(vocabulary), np.uint8)]
    word = np.repeat(np.arange(len(vocabulary)), lengths)
    shares = np.bincount(word * 5 + kinds, minlength=5 * len(vocabulary)).reshape(-1, 5) \
        / np.maximum(lengths, 1)[:, None]
    looks = np.column_stack([shares, shares[:, 1] > 0.6, shares[:, 3] > 0, shares[:, 3] > 0.99,
                             np.minimum(lengths, 40) / 10])
    count = -(-sizes // PASSAGE_WORDS)
    document = np.repeat(np.arange(len(texts)), count)
    ends = np.minimum((np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count) + 1)
                      * PASSAGE_WORDS, sizes[document]) + (np.cumsum(sizes) - sizes)[document]
    passage = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    again = np.zeros((len(codes), 2))
    for back in (1, 2):
        again[back:, back - 1] = (codes[back:] == codes[:-back]) & (passage[back:] == passage[:-back])
    order = np.lexsort((codes, passage))
    fresh = np.ones(len(codes))
    fresh[1:] = (codes[order][1:] != codes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    total = segment_sum(np.column_stack([looks[codes], again]), ends)
    width = np.diff(ends, prepend=0)
    distinct = np.bincount(passage[order], fresh, len(ends))
    return np.column_stack([total / width[:, None], distinct / width, np.log(width)]), document


@dataclass
class QualityModel:
    """Standardisation of the features, and the weights of encoder, attention and score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, document: np.ndarray, n: int) -> dict[str, np.ndarray]:
        w = self.weights
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-code @ w["gate"]))
        attention = np.exp(np.clip((view * gate) @ w["attend"], -30, 30))
        attention /= np.bincount(document, attention, n)[document]
        pooled = segment_sum(attention[:, None] * code, np.cumsum(np.bincount(document, minlength=n)))
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_bias"], -30, 30)))
        return {"code": code, "view": view, "gate": gate, "attention": attention,
                "pooled": pooled, "score": score}

    def score(self, texts: list[bytes]) -> np.ndarray:
        x, document = passages(texts)
        return self.forward((x - self.mean) / self.spread, document, len(texts))["score"]


def train(texts: list[bytes], good: np.ndarray, weight: np.ndarray, steps: int = 200,
          seed: int = 3) -> QualityModel:
    """Fit all weights together by Adam; ``weight`` undoes uneven sampling of the classes."""
    rng = np.random.default_rng(seed)
    parts = [passages(block) for block in blocks(texts or [b""], BLOCK_BYTES)]
    x = np.concatenate([features for features, _ in parts])
    first = np.cumsum([0] + [own[-1] + 1 for _, own in parts])
    document = np.concatenate([own + n for (_, own), n in zip(parts, first, strict=False)])
    size = x.shape[1]
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, {
        "encode": rng.normal(0, size ** -0.5, (size, HIDDEN)), "encode_bias": np.zeros(HIDDEN),
        "view": rng.normal(0, 0.3, (HIDDEN, HIDDEN)), "gate": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
        "attend": rng.normal(0, 0.3, HIDDEN), "score": rng.normal(0, 0.3, HIDDEN),
        "score_bias": np.zeros(1)})
    x = (x - model.mean) / model.spread
    w = model.weights
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(texts) else 1):
        f = model.forward(x, document, len(texts))
        error = weight * (f["score"] - good) / weight.sum()
        to_pooled = error[:, None] * w["score"]
        own = to_pooled[document]
        value = (own * f["code"]).sum(axis=1)
        to_logit = f["attention"] * (value - np.bincount(document, f["attention"] * value)[document])
        to_view = to_logit[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = to_logit[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_code = (f["attention"][:, None] * own + to_view @ w["view"].T + to_gate @ w["gate"].T) \
            * (1 - f["code"] ** 2)
        slopes = {"encode": x.T @ to_code, "encode_bias": to_code.sum(axis=0),
                  "view": f["code"].T @ to_view, "gate": f["code"].T @ to_gate,
                  "attend": to_logit @ (f["view"] * f["gate"]), "score": error @ f["pooled"],
                  "score_bias": error.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            w[k] -= 0.03 * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit_quality(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on rows of ``text`` and ``quality`` (0 or 1), a bounded sample of each class.

    Rows without a label are left out, and null texts count as empty.
    """
    rows = labelled.where(F.col("quality").isin(0, 1))
    sizes = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    texts, good, weight = [], [], []
    for k, n in sorted(sizes.items()):
        drawn = bounded_sample(rows.where(F.col("quality") == k), document_key(rows), documents, n, "quality")
        found = drawn.select(utf8(F.coalesce("text", F.lit(""))).alias("t")).toArrow()["t"].to_pylist()
        texts += sorted(found)
        good += [k] * len(found)
        weight += [n / max(len(found), 1)] * len(found)
    return train(texts, np.array(good, float), np.array(weight))


def quality(text: Column, model: QualityModel, spark) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.score(b) for b in blocks(texts, BLOCK_BYTES)] or [[]]))

    return score(utf8(text))
