"""Trained operators on held-out rows. All texts, insults and credentials are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import language, quality, secrets, toxicity

ODD = [None, "", "   ", "\n", "123 !?", "é"]


def sentences(letters, n, words=40, seed=0):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)) for _ in range(n)]


def scored(spark, texts, column):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", column)
    return [r[1] for r in rows.orderBy("doc_id").collect()]


@pytest.mark.parametrize(("module", "fit", "label"), [
    (language, lambda docs, _: language.fit_languages(docs), "'xa' AS lang"), (toxicity, toxicity.fit_toxicity, "1 AS toxic"),
    (quality, quality.fit_quality, "1 AS quality"), (secrets, secrets.fit_secrets, "1 AS other")])
def test_samples_stay_bounded_among_copies(spark, monkeypatch, module, fit, label):
    monkeypatch.setattr(module, "train", lambda texts, *_: texts)
    drawn = fit(spark.range(4000).selectExpr("id AS doc_id", "'the same text' AS text", label), 400)
    if module is language:  # its counts cover every character of all texts
        assert [seen.sum() for *_, seen in drawn["xa"]] == [4000 * len("the same text")] * language.ORDER
    else:
        assert 300 < len(drawn) < 500


def test_toxicity_reads_three_thousand_documents_of_a_class(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, *_: texts)
    drawn = toxicity.fit_toxicity(spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text", "1 AS toxic"))
    assert 2700 < len(drawn) < 3300


def test_languages_of_held_out_texts(spark):
    texts = {"xa": sentences("abcde", 40), "xb": sentences("defgh", 40, seed=1)}
    rows = [(t, lang) for lang, found in texts.items() for t in found[:30]] + [(None, "xa"), ("abc", None)]
    models = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    held = texts["xa"][30:] + texts["xb"][30:] + ["zzz qqq vvv " * 20] + ODD
    found = scored(spark, held, language.language(F.col("text"), models, spark).alias("x"))
    assert [f.lang for f in found[:20]] == ["xa"] * 10 + ["xb"] * 10
    assert all(f.accepted and f.score > 0.5 for f in found[:20])
    assert not found[20].accepted
    assert [f.lang for f in found[21:26]] == ["und"] * 5 and found[26].lang in texts
    nothing = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert scored(spark, ["abc"], language.language(F.col("text"), nothing, spark).alias("x"))[0].lang == "und"


def test_scores_of_languages_are_numbers_where_ngrams_share_hashes(spark, monkeypatch):
    monkeypatch.setattr(language, "HASH_BITS", 8)
    texts = {"xa": sentences("abcde", 30), "xb": sentences("defgh", 30, seed=1)}
    counts = {lang: [(*(c.astype(np.uint64) for c in own[:3]), own[3])
                     for own in language._count(language.encode(found)[0])] for lang, found in texts.items()}
    models = language.train(counts, spark.createDataFrame([], "lang string, text string"))
    assert models.predict(texts["xa"] + texts["xb"])["score"].between(0.5, 1).all()


def test_misspelt_insults_are_toxic(spark):
    rng = random.Random(1)
    vocabulary = " ".join(sentences("abcdefghij", 10)).split()
    texts = [" ".join(rng.choices(vocabulary, k=40)) for _ in range(1250)]
    clean, insults = texts[:900], ["wretchedfool", "filthyswine"] * 175
    toxic = [t.replace(" ", f" {word} ", 1) for t, word in zip(texts[900:], insults, strict=True)]
    rows = [(t, 0) for t in clean[:800]] + [(t, 1) for t in toxic[:300]] + [("x", None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    held = clean[800:] + toxic[300:] + [clean[0] + " wretchedfooool"] + ODD
    scores = np.array(scored(spark, held, toxicity.toxicity(F.col("text"), model, spark).alias("x")))
    assert (scores[:100] < 0.5).mean() > 0.95 and (scores[100:150] >= 0.5).mean() > 0.95
    assert scores[150] > np.median(scores[:100])
    assert ((scores >= 0) & (scores <= 1)).all() and (scores[151:] < 0.5).all()


def test_quality_of_held_out_texts(spark):
    good = [t.capitalize() + "." for t in sentences("abcdefghij", 300, words=90)]
    junk = [t.upper().replace(" ", "!! ") for t in sentences("abcdefghij", 150, words=90, seed=3)]
    rows = [(t, 1) for t in good[:200]] + [(t, 0) for t in junk[:100]]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    scores = np.array(scored(spark, good[200:] + junk[100:] + ODD,
                             quality.quality(F.col("text"), model, spark).alias("x")))
    assert (scores[:100] >= 0.7).mean() > 0.95 and (scores[100:150] < 0.7).mean() > 0.95
    assert ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize(("text", "spans"), [
    ('é token = "abcdef12" x', [("assign", 2, 19)]),
    ("password: token:abcdef1", []),
    ("AKIA" + "A1" * 8 + " AKIAshort", [("access", 0, 20)]),
    ("z" + "0f" * 12 + "g " + "0f" * 11, [("hex", 1, 25)]),
    ("API_KEY='" + "a1" * 12 + "'", [("assign", 0, 33), ("hex", 9, 33)]),
])
def test_patterns_find_credentials(spark, text, spans):
    model = secrets.train([])
    found = scored(spark, [text, *ODD], secrets.secrets(F.col("text"), model, spark).alias("x"))
    assert [(s.kind, s.start, s.end) for s in found[0].base] == spans
    assert all(f.base == [] and f.added == [] for f in found[1:])


def test_tagger_learns_credentials_that_no_pattern_finds(spark):
    rng = random.Random(5)
    made_up = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789", k=32)) for _ in range(300)]
    plain = sentences("abcdefghij", 300)
    known = [f"{t} token = {s} {t}" for t, s in zip(plain[:250], made_up, strict=False)]
    model = secrets.train([t.encode() for t in known])
    text = f"{plain[260]} key = {made_up[280]} {plain[261]}"
    rows = spark.createDataFrame([(text,), (plain[270],), (None,)], "text string").withColumn(
        "found", secrets.secrets(F.col("text"), model, spark))
    first, clean, null = [r[0] for r in rows.select(secrets.redacted(F.col("text"), F.col("found"))).collect()]
    assert made_up[280] not in first and "[secret]" in first
    assert clean == plain[270] and null is None
