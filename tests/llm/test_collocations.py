"""Collocations against counts in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fleetlife.llm import collocations
from fleetlife.llm.collocations import FILTER_BITS, Mining

SCHEMA = "doc_id long, text string, lang string, phrase string, words string"


def plain(rows, mining):
    """The rows that ``collocations`` returns, counted phrase by phrase."""
    times, sizes, found = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, mining.longest + 1):
                times[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, all_times in times.items():
        several = {p: a for p, a in all_times.items() if len(p) > 1 and a >= mining.least}
        inside = {p[i:i + n] for p, a in several.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= mining.contained * all_times[p[i:i + n]]}
        ranked = []
        for p in several.keys() - inside:
            score, k = min((2_000_000 * several[p] // (all_times[p[:k]] + all_times[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -several[p], " ".join(p).encode(), all_times[p[:k]], all_times[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:mining.top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("bits", "equal_bits"), [(FILTER_BITS, 0), (64, 0), (FILTER_BITS, 58)])
def test_phrases_equal_those_counted_one_by_one(spark, monkeypatch, bits, equal_bits):
    """Also with a filter that knows almost everything, and with first fingerprints that many phrases share."""
    fingerprints = collocations.Words.fingerprints

    def shared(self, longest, base):
        found = fingerprints(self, longest, base)
        return [f >> np.uint64(equal_bits) for f in found] if base == collocations.BASES[0] else found

    monkeypatch.setattr(collocations.Words, "fingerprints", shared)
    rng = random.Random(1)
    vocabulary = ["the", "The", "of", "café", "x", "yy", "New", "York", "'s", "end.", "a,b", "?"]
    texts = [rng.choice([" ", "\t ", "\n"]).join(rng.choices(vocabulary, weights=range(12, 0, -1), k=rng.randint(0, 60)))
             for _ in range(150)]
    rows = [(i, t, ("xa", "xb", None, "und")[i % 4], "p", "w") for i, t in enumerate([*texts, None, "", ". .", "new york " * 90])]
    rows += [(None, "only here only here only here only here", "xc", "p", "w")] * 2
    mining = Mining(least=4, top=25)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = collocations.collocations(docs, mining, bits)
    assert sorted(map(tuple, found.collect())) == plain(rows, mining)


def test_long_texts_are_summed_in_runs(monkeypatch):
    text = b"some words, that come. again and again " * 40
    whole = collocations.Words.of([text, text], np.zeros(2)).fingerprints(4, collocations.BASES[0])
    monkeypatch.setattr(collocations, "RUN", 16)
    parts = collocations.Words.of([text, text], np.zeros(2)).fingerprints(4, collocations.BASES[0])
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))


def test_nothing_frequent_gives_no_row(spark):
    docs = spark.createDataFrame([(1, "a b", "xa", "", "")], SCHEMA)
    assert collocations.collocations(docs).isEmpty()
    assert collocations.collocations(docs.where("false")).isEmpty()


def test_counting_phrases_takes_bounded_memory():
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(100, 10_000, 2000))).encode() for _ in range(800)]
    batch = pa.RecordBatch.from_pydict({"language": np.zeros(800, np.int64), "document": np.arange(800), "text": texts})
    everything = SimpleNamespace(value=np.full(1 << 14, (1 << 64) - 1, np.uint64))
    collocations._powers.cache_clear()
    tracemalloc.start()
    for _ in collocations._count_phrases(iter([batch]), everything, 4):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
