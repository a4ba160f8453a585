"""The secret tagger against planted credentials, all tag sequences and plain counting. All credentials are made up."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.llm.secrets import SecretTagger, pattern_spans, secret_report, secrets, train

WORDS = "the river runs past an old mill where people meet in spring and talk about prices of grain".split()


def prose(rng, n=120):
    words = [WORDS[i] for i in rng.integers(0, len(WORDS), n)]
    for i in rng.integers(0, n, 4):
        words[i] = str(rng.integers(0, 10 ** 6))
    return words


@pytest.fixture(scope="module")
def tagger():
    """Trained on texts in which every credential is a hexadecimal token after its keyword."""
    rng = np.random.default_rng(1)
    texts = []
    for i in range(300):
        words = prose(rng)
        if i % 3 == 0:
            words[60:60] = ["token", "=", f'"{hashlib.sha1(str(i).encode()).hexdigest()}"']
        texts.append(" ".join(words).encode())
    return train(texts)


@pytest.mark.parametrize("planted", ["ghx_K3KVxFNvySjl8Efkd0gcYXhxohezL1r7", "NZDSQAVpLwSxm7YSNTswW8s3f5S4qQuc8pNx",
                                     "auth=i845nhDPHc7fOgU8HqT70JRo"])
def test_credentials_that_fit_no_pattern_are_found_and_prose_is_left_alone(tagger, planted):
    rng = np.random.default_rng(2)
    assert pattern_spans(planted.encode()) == []
    clean = [" ".join(prose(rng)) for _ in range(40)]
    holding = [f"{c} {planted} {c}" for c in clean]
    assert all(both == ([], []) for both in tagger.spans([c.encode() for c in clean]))
    found = tagger.spans([h.encode() for h in holding])
    hits = sum(added == [("tagged", len(c) + 1, len(c) + 1 + len(planted))]
               for c, (_, added) in zip(clean, found, strict=True))
    assert hits >= 36


def test_decoding_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(3)
    for _ in range(20):
        score, step = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
        model = SecretTagger(*[np.zeros((1, 3))] * 4, step)

        def worth(tags):
            steps = zip((0, *tags), (*tags, 0), strict=True)
            return sum(score[i, t] for i, t in enumerate(tags)) + sum(step[a, b] for a, b in steps)

        assert worth(model._decode(score)) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=5))))


def test_places_count_characters_and_columns_count_kinds(spark, tagger):
    text = "é漢😀 token = 'abcdef' ü " + "0a" * 12 + " AKIA" + "Z" * 16
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    base = [("assign", text.index("token"), text.index("' ü")), ("hex", text.index("0a"), text.index(" AKIA")),
            ("access", text.index("AKIA"), len(text))]
    (found,) = rows.where("doc_id = 1").select(secrets(F.col("text"), tagger, spark).alias("s")).collect()
    assert [tuple(s) for s in found.s.base] == base
    report = {r.doc_id: r for r in secret_report(rows).collect()}
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
    assert (report[1].n_assign, report[1].n_access, report[1].n_hex) == (1, 1, 1)
    assert report[1].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    for empty in (report[2], report[3]):
        assert (empty.n_assign, empty.n_access, empty.n_hex, empty.spans) == (0, 0, 0, "")
