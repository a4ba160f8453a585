"""Packed integers and token files, against the values and the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlife.llm import simple8b, tokens
from fleetlife.session import scratch_dir

VOCABULARIES = [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
TEXTS = ["Some words, and some more WORDS!", None, "", " \n\t ", "don't  STOP here", "été été ß İ",
         "<|endoftext|> is a word here", "long " * 3000, "a" * 5000, "Some words, and some more WORDS!", "こん \U0001f600x"]


@pytest.mark.parametrize("top", [0, 1, 100, 49407, 2**32 - 1, 2**60 - 1, 2**60, 2**64 - 1])
def test_packed_integers_come_back(top):
    rng = np.random.default_rng(top % 97)
    for sizes in ([], [1], [256, 256], [5, 256, 1, 60, 61, 255]):
        sizes = np.array(sizes, np.int64)
        values = rng.integers(0, top, sizes.sum(), np.uint64, endpoint=True)
        values[rng.random(len(values)) < 0.5] >>= np.uint64(9)
        words, counts = simple8b.encode(values, sizes)
        assert counts.sum() == len(words)
        assert (simple8b.decode(words, counts, sizes) == values).all()


@pytest.mark.parametrize(("file", "words_apart"), VOCABULARIES)
@pytest.mark.parametrize("end", [None, 2])
def test_files_hold_the_ids_of_every_document_in_order(spark, monkeypatch, file, words_apart, end):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    monkeypatch.setattr(tokens, "READ_TOKENS", 500)
    rows = [(7 * i % 11 if i else None, text, "x", "y") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, place string").repartition(4)
    folder = scratch_dir(spark, "token-test")
    tokens.write_tokens(docs, path, folder, end, words_apart)
    found = sorted(tokens.read_tokens(spark, folder).collect(), key=lambda r: (r.start, r.start + r.n_tokens))
    plain = Tokenizer.from_file(path)
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + ([] if end is None else [end])
        expected.append((doc_id, start, ids))
        start += len(ids)
    read = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(read, key=str) == sorted(expected, key=str)


def test_no_documents_give_no_ids(spark):
    folder = scratch_dir(spark, "token-test")
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokens.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARIES[0][0]), folder, 2, True)
    assert tokens.read_tokens(spark, folder).isEmpty()
