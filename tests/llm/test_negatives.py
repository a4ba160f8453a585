"""Hard negatives against all scores in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import negatives
from fleetlife.llm.negatives import Mining, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, place string"


def plain(rows, is_anchor, m):
    known = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            own = (label, [math.floor(m.scale * x) for x in vector])
            known[i] = min(own, known.get(i, own))
    found = []
    for a in filter(is_anchor, known):
        label, vector = known[a]
        scores = {i: sum(x * y for x, y in zip(vector, v, strict=False)) for i, (_, v) in known.items()}
        order = sorted(known, key=lambda i: (-scores[i], i))
        for p in [i for i in order if known[i][0] == label and i != a][:m.positives]:
            fits = [i for i in order if known[i][0] != label
                    and m.low * scores[p] <= 100 * scores[i] <= m.high * scores[p]]
            found += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:m.negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize(("rows_at_once", "anchors"), [(8192, 32_768), (16, 7)])
def test_negatives_equal_those_from_all_scores(spark, monkeypatch, rows_at_once, anchors):
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    rng = random.Random(2)
    rows = [(i, rng.randrange(3), [rng.gauss(0.3, 0.4) for _ in range(6)], "x") for i in range(200)]
    rows += [(200 + i, i % 3, [0.5] * 6, "x") for i in range(60)]  # many ties
    rows += [(300, 0, None, "x"), (301, None, [0.5], "x"), (302, 1, [0.5, None], "x"), (303, 1, [math.nan], "x"),
             (304, 2, [-math.inf], "x"), (305, 1, [], "x"), (306, 1, [0.9, 0.9], "x"), (None, 1, [0.9], "x"), rows[0],
             (10, 2, [0.1] * 6, "x"), (310, 0, [3e4] * 6, "x"), (320, 1, [-0.4] * 6, "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, Mining(3, 4))
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0, Mining(3, 4))


@pytest.mark.parametrize(("width", "largest"), [(64, 256), (700, 2**20), (2, 2**30)])
def test_products_are_exact(width, largest):
    rng = np.random.default_rng(width)
    one, other = rng.integers(-largest, largest, (9, width)), rng.integers(-largest, largest, (11, width))
    assert (negatives.products(one, other, float(width) * largest**2) == one @ other.T).all()


def test_no_rows_or_anchors_give_no_negatives(spark):
    rows = spark.createDataFrame([(1, 1, [0.5], "x"), (2, 0, [0.4], "x")], SCHEMA)
    assert hard_negatives(rows, F.col("vec_id") > 5).isEmpty()
    assert hard_negatives(rows.where("false"), F.col("vec_id") > 0).isEmpty()
