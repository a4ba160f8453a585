"""Write documents as token ids in binary files, and read the files back.

Documents are dealt to ranges of ``doc_id`` and put in order there.  Each task
tokenizes its range and writes it as shards of bounded size, named by range and
position, so the names' order is that of the documents.  An index of the shards
is written last, by Spark: a shard of a task that was lost or repeated isn't in
it and is never read.

A shard is an array of little-endian 64-bit words:

- ``MARK``, the number of documents, and the number of blocks;
- per document: 1, or 0 if it has no id; its id; how many token ids it has;
- per block: the place of its first word, counted from the first block;
- the blocks, in Simple-8b.  A document starts a new block.
"""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlife.llm import simple8b
from fleetlife.llm.text import blocks, spread, utf8
from fleetlife.operators.sizing import bounded_broadcast

MARK = int.from_bytes(b"tokens8b", "little")
#: Words after which a shard is closed; a longer document still stays whole.
SHARD_WORDS = 1 << 20
#: Token ids that are unpacked at once; a longer document is unpacked by itself.
READ_TOKENS = 1 << 20
#: Different words whose ids a Python worker keeps, from one task to the next.
KNOWN_WORDS = 1_000_000
#: New words that are tokenized as one text, which takes less time than each by itself.
JOINED_WORDS = 50

INDEX_SCHEMA = "shard string, documents long, tokens long"
READ_SCHEMA = "shard string, place long, doc_id long, n_tokens long, ids binary"


class Vocabulary:
    """A tokenizer that remembers the ids of words it has seen.

    ``words_apart`` says that the tokenizer drops white space, so a text has the
    ids of its words, one after another.  Strings of special tokens in a text
    are read as these tokens, which is the tokenizer's own default.
    """

    def __init__(self, definition: str, words_apart: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words_apart = words_apart
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = defaultdict(count().__next__)
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint64)

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def _learn(self, words: list[bytes]) -> None:
        """Keep the ids of words that come after those known so far."""
        spelled = [w.decode("utf-8", "replace") for w in words]
        runs = [spelled[i:i + JOINED_WORDS] for i in range(0, len(spelled), JOINED_WORDS)]
        ids, sizes = [self.ids], []
        for run, found in zip(runs, self._encode([" ".join(run) for run in runs]), strict=True):
            # where a token starts in the joined text tells its word
            at = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
            ends = np.cumsum([len(w) + 1 for w in run])
            sizes.append(np.bincount(np.searchsorted(ends, at, "right"), minlength=len(run)))
            ids.append(np.array(found.ids, np.uint64))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each of them has."""
        if not self.words_apart:
            ids = [f.ids for f in self._encode([t.decode("utf-8", "replace") for t in texts])]
            return (np.fromiter(chain.from_iterable(ids), np.uint64),
                    np.fromiter(map(len, ids), np.int64, len(ids)))
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        words = [t.split() for t in texts]
        before = len(self.known)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        if len(self.known) > before:
            self._learn(list(islice(reversed(self.known), len(self.known) - before))[::-1])
        begins, ends = self.ends[codes], self.ends[codes + 1]
        total = np.concatenate([[0], np.cumsum(ends - begins)])
        edges = np.cumsum([0, *map(len, words)])
        return spread(begins, ends, self.ids)[0], np.diff(total[edges])


@lru_cache(maxsize=1)
def _vocabulary(definition: str, words_apart: bool) -> Vocabulary:
    return Vocabulary(definition, words_apart)


def _with_end(ids: np.ndarray, sizes: np.ndarray, end: int | None) -> tuple[np.ndarray, np.ndarray]:
    if end is None:
        return ids, sizes
    return np.insert(ids, np.cumsum(sizes), np.uint64(end)), sizes + 1


def _shards(batches: Iterator[pa.RecordBatch], tokenizer, words_apart: bool, end: int | None,
            folder: str) -> Iterator[pa.RecordBatch]:
    """Write the documents of a task in order; tell each shard's name, documents and tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    files, root = FileSystem.from_uri(folder)
    vocabulary = _vocabulary(tokenizer.value, words_apart)
    written = 0

    def write(about: list[np.ndarray], counts: list[np.ndarray], words: list[np.ndarray]) -> pa.RecordBatch:
        nonlocal written
        documents, held = np.concatenate(about), np.concatenate(counts)
        name = f"{TaskContext.get().partitionId():08d}-{written:08d}-{uuid.uuid4().hex}"
        with files.open_output_stream(f"{root}/{name}") as out:
            out.write(np.array([MARK, len(documents), len(held)], "<i8").tobytes())
            out.write(documents.astype("<i8").tobytes())
            out.write((np.cumsum(held) - held).astype("<i8").tobytes())
            for part in words:
                out.write(part.astype("<u8").tobytes())
        written += 1
        return pa.RecordBatch.from_pydict({"shard": [name], "documents": [len(documents)],
                                           "tokens": [int(documents[:, 2].sum())]})

    shard: tuple[list, list, list] = ([], [], [])
    for batch in batches:
        at = 0
        doc_ids = batch["doc_id"]
        for texts in blocks(batch["text"].to_pylist()):
            ids, sizes = _with_end(*vocabulary.encode(texts), end)
            # each document's ids are cut into full blocks and a last one
            full = -(-sizes // simple8b.BLOCK)
            owner = np.repeat(np.arange(len(sizes)), full)
            cut = np.full(len(owner), simple8b.BLOCK)
            last = np.cumsum(full)[full > 0] - 1
            cut[last] = (sizes - (full - 1) * simple8b.BLOCK)[full > 0]
            words, counts = simple8b.encode(ids, cut)
            own = doc_ids.slice(at, len(texts))
            at += len(texts)
            shard[0].append(np.stack([own.is_valid().to_numpy(zero_copy_only=False).astype(np.int64),
                                      own.fill_null(0).to_numpy(), sizes], axis=1))
            shard[1].append(counts)
            shard[2].append(words)
            if sum(map(len, shard[2])) >= SHARD_WORDS:
                yield write(*shard)
                shard = ([], [], [])
    if shard[0]:
        yield write(*shard)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end: int | None = None,
                 words_apart: bool = False) -> None:
    """Write the ids of all ``text`` in ascending order of ``doc_id``, a long.

    ``tokenizer`` is the path of a tokenizer's definition, which the driver reads.
    ``end`` is an id to add to each document.  A null text is empty, and stays as
    a document; null ids come first.  Rows with equal ids stay apart, in an order
    that depends on their texts only.  ``folder`` must be a new one that all
    executors can write to.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    files, root = FileSystem.from_uri(_uri(folder))
    files.create_dir(f"{root}/shards")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"),
                       F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    task = partial(_shards, tokenizer=definition, words_apart=words_apart, end=end, folder=f"{_uri(folder)}/shards")
    ordered.drop("tie").mapInArrow(task, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def _uri(folder: str) -> str:
    """The folder as an address; Spark may write the local one with a single slash."""
    if folder.startswith("file:"):
        return "file://" + folder.removeprefix("file:").removeprefix("//")
    return folder if "://" in folder else f"file://{folder}"


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
            data = np.frombuffer(content.as_buffer(), "<i8")
            mark, documents, held = data[:3]
            if mark != MARK:
                raise ValueError(f"{name} isn't a shard of token ids")
            about = data[3:3 + 3 * documents].reshape(documents, 3)
            offsets = data[3 + 3 * documents:][:held]
            words = data[3 + 3 * documents + held:].view("<u8")
            yield from _unpacked(name, about, np.append(offsets, len(words)), words)


def _unpacked(name: str, about: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents of a shard, in runs that hold a bounded number of ids."""
    sizes = about[:, 2]
    ends = np.cumsum(sizes)
    full = np.cumsum(-(-sizes // simple8b.BLOCK))
    first = 0
    while first < len(sizes):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + READ_TOKENS, "right")))
        low, high = (full[first - 1] if first else 0), full[last - 1]
        own = sizes[first:last]
        cut = np.full(high - low, simple8b.BLOCK)
        some = own > 0
        cut[full[first:last][some] - 1 - low] = (own - 1)[some] % simple8b.BLOCK + 1
        ids = simple8b.decode(words[offsets[low]:offsets[high]], np.diff(offsets[low:high + 1]), cut)
        edges = np.concatenate([[0], np.cumsum(own) * 4]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(own), [
            None, pa.py_buffer(edges.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([name] * len(own)), "place": ends[first:last] - own,
            "doc_id": pa.array(about[first:last, 1], mask=about[first:last, 0] == 0),
            "n_tokens": own, "ids": packed})
        first = last


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # one row per shard, so this window is small
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    shards = spark.read.format("binaryFile").load(f"{folder}/shards").select(
        F.element_at(F.split("path", "/"), -1).alias("shard"), "content")
    listed = shards.join(bounded_broadcast(starts.select("shard")), "shard", "left_semi")
    found = listed.mapInArrow(_documents, READ_SCHEMA).join(bounded_broadcast(starts), "shard")
    return found.select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
