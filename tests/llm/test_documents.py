"""Operators on documents against plain Python on small rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import fingerprints
from fleetlife.llm.contamination import contamination_report, mark_contamination
from fleetlife.llm.licenses import find_licenses, license_report
from fleetlife.llm.mixture import mixed, mixture_report, targets
from fleetlife.llm.similarity import Likeness, possible_links, similar_documents, sketch, without_similar
from fleetlife.llm.urls import judge_urls

DOCS = "doc_id long, text string, source string, size string, word string"


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with two more columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "x", "y") for i, t in enumerate(texts)], DOCS)


def varied(seed=1, n=60):
    """Base texts of 1 to 60 words, and copies of them with up to three words changed."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(n)]
    for text in texts[: n // 2]:
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    return [*texts, None, "", " \n ", texts[0], texts[0]]


@pytest.mark.parametrize("likeness", [Likeness(3, 90), Likeness(2, 80)])
@pytest.mark.parametrize("block", [2_000_000, 300])
def test_groups_equal_those_of_all_pairs(spark, likeness, block):
    texts = varied()

    def shingles(text):
        words = (text or "").split()
        width = min(likeness.width, len(words))
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()

    sets, root, links = [shingles(t) for t in texts], list(range(len(texts))), [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= likeness.percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
                links[i] += 1
                links[j] += 1
    found = similar_documents(documents(spark, texts), likeness, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == {
        i: (len(s), root[i], links[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_every_link_of_a_group_counts(spark, block):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(9)]
    docs = documents(spark, [*texts, texts[0], "alone", None])
    docs = docs.unionByName(docs.where("doc_id = 1"))
    found = {r.doc_id: r.n_links for r in similar_documents(docs, Likeness(3, 90), block).collect()}
    assert found == {**dict.fromkeys(range(10), 10), 10: 0, 11: 0}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [text, text + " more", None, "", "alone"])
    docs = docs.unionByName(docs.where("doc_id = 0"))
    kept = without_similar(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert kept.columns == docs.columns
    assert without_similar(docs.where("false")).isEmpty()


@pytest.mark.parametrize("size", [10**6, 40])
def test_contamination_marks_every_window(spark, size):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices("abcdef", k=k))) for i, k in enumerate([14, 10, 3, 1, 25])] + [
        (7, None), (8, "!?")]
    texts = [" ".join(rng.choices("abcdefgh", k=30)) for _ in range(20)]
    texts += ["Zz, " + items[0][1].upper().replace(" ", "-") + " é", items[4][1][4:], None, ""]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = mark_contamination(docs, benchmark, "found", pass_bytes=size).select("doc_id", "found.*").collect()
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    for row in found:
        words = word.findall((texts[row.doc_id] or "").lower())
        hit, ids = set(), set()
        for item, text in items:
            own = word.findall(text or "")
            width = min(10, len(own))
            for at in range(len(own) - width + 1 if own else 0):
                for start in range(len(words) - width + 1):
                    if words[start:start + width] == own[at:at + width]:
                        hit |= set(range(start, start + width))
                        ids.add(item)
        assert (row.n_words, sorted(row["items"])) == (len(words), sorted(ids))
        assert {i for i, b in enumerate(row.hit) if b} == hit
    assert contamination_report(docs.where("false"), benchmark).isEmpty()
    assert contamination_report(docs, benchmark.where("false")).where("contaminated").isEmpty()


def test_licences_by_name_and_notice(spark):
    texts = ["Under the MIT License. mit-license!", "GNU General\nPublic License, version 3.", "mit other license",
             "Permission is hereby granted, free of charge, to any person", None, "", "Licensed under CC BY-NC 4.0."]
    rows = {r.doc_id: r for r in license_report(documents(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (2, 2, 4, "mit")
    assert (rows[1].n_base, rows[1].base_labels, rows[1].labels) == (1, "gpl", "gpl,gpl-3.0")
    assert [rows[i].labels for i in (2, 4, 5, 6)] == ["", "", "", "cc-by-nc-4.0"]
    assert (rows[3].labels, rows[3].n_base, rows[3].first_word) == ("mit-text", 0, None)
    assert rows[4].n_words == 0 and rows[6].score == 1.0
    docs = documents(spark, texts)
    assert find_licenses(docs).columns == [*docs.columns, "license"]
    assert license_report(docs.where("false")).isEmpty()


@pytest.mark.parametrize("in_row", [2000, 40])
def test_fingerprints_tell_the_share_of_equal_paragraphs(spark, monkeypatch, in_row):
    monkeypatch.setattr(fingerprints, "IN_ROW", in_row)
    rng = random.Random(3)
    lines = [f"line {i}" for i in range(300)]
    texts = ["\n".join(rng.choices(lines, k=k)) for k in (1, 3, 8, 20, 60, 250)] + [None, "", "\n \n"]
    pairs = [(a, b) for a in texts for b in (texts[5], texts[2], a, None)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, pair string, check string")
    found = fingerprints.compare(rows.select(
        "doc_id", fingerprints.digests(F.col("pair")).alias("one"), fingerprints.digests(F.col("check")).alias("two")),
        alike=("one", "two"), turned=("two", "one"))
    found = found.withColumn("same", fingerprints.fingerprint(F.col("one")) == fingerprints.fingerprint(F.col("two")))
    for row in found.collect():
        a, b = ({x for x in (t or "").split("\n") if x.strip(" ")} for t in pairs[row.doc_id])
        assert row.alike == row.turned == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert row.same == (a == b)
    assert fingerprints.compare(found.drop("alike", "turned").where("false"), alike=("one", "two")).isEmpty()


def test_what_a_source_cannot_give_goes_to_the_others():
    # shares of 1650 words by weights 5, 2 and 1; "a" gives 20 at most, null 180
    assert targets({"a": 10, "b": 1000, None: 90}) == pytest.approx({"a": 20, "b": 1450, None: 180})


def test_mix_stays_on_target_and_repeats_itself(spark):
    rng = random.Random(4)
    docs = documents(spark, ["w " * rng.randint(1, 30) for _ in range(900)] + [None, ""])
    report = mixture_report(docs).toPandas()
    again = mixture_report(docs.repartition(7)).toPandas()
    key = ["doc_id"]
    assert report.sort_values(key, ignore_index=True).equals(again.sort_values(key, ignore_index=True))
    assert len(report) == 902 and (report["taken"] <= 2 * report["size"]).all()
    totals = report.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (abs(totals["taken"] - totals["target"]) <= 30).all()
    taken = mixed(docs).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    sized = report[report["size"] > 0].set_index("doc_id")
    assert (taken.reindex(sized.index, fill_value=0) == sized["taken"] / sized["size"]).all()
    assert mixed(docs.where("false")).isEmpty()


def test_longest_rule_wins_and_other_urls_get_a_verdict(spark):
    urls = ["http://A.example.NET/en/1?x=1", "https://example.net/de/#y", "http://example.com/de/", None, "no url",
            "http://b.org/fr/x", "http://notexample.com?q", "http://notnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [rows[i].rule for i in range(8)] == [
        "example.net/en/", "net/", "example.com/de/", None, None, "org/fr/", None, None]
    assert [rows[i].verdict for i in (0, 1, 2, 5)] == ["allow", "block", "block", "allow"]
    assert {r.verdict for r in rows.values()} <= {"allow", "block"}
    assert (rows[0].host, rows[0].path, rows[3].host, rows[6].path) == ("a.example.net", "/en/1", "", "")
    assert judge_urls(pages.where(F.lit(False))).isEmpty()


@pytest.mark.parametrize("likeness", [Likeness(5, 80), Likeness(3, 90)])
def test_sketches_keep_links_and_part_other_sets(likeness):
    rng = np.random.default_rng(3)
    sets = []
    for size in (3, 40, 90, 700, 5000):
        one = rng.integers(0, 1 << 63, size).astype(np.uint64)
        fewer = one[:-(-size * likeness.percent // 100)]
        sets += [np.sort(one), np.sort(fewer), np.sort(rng.integers(0, 1 << 63, size).astype(np.uint64))]
    root = possible_links([sketch(s) for s in sets], np.array([len(s) for s in sets]), likeness)
    assert (root[0::3] == root[1::3]).all()
    assert len({root[i] for i in (9, 11, 12, 14)}) == 4
