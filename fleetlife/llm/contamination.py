"""Find benchmark passages in documents by Wu-Manber search over words.

Every run of ``width`` consecutive words of a benchmark item is a pattern.  A
shift table says, for the last words of the current position, how far the
search can move on without missing a pattern; where it can't move, the patterns
that end in these words are compared word by word.  Most positions are skipped.

Patterns are searched in passes of bounded size.  Each pass reads the result of
the one before from the shared checkpoint folder, so a task holds the patterns
of one pass only, however many benchmark items there are.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import LETTERS, saved, utf8

#: Consecutive words that make a passage.
WINDOW_WORDS = 10
#: Bytes of benchmark text whose passages one pass searches for.
PASS_BYTES = 20_000_000
#: Words whose combination indexes the shift table.
BLOCK_WORDS = 3

FOUND = "struct<n_words:bigint, hit:binary, items:array<bigint>>"


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(LETTERS).split()


@dataclass
class Patterns:
    """Search tables for patterns of ``length`` words."""

    length: int
    block: int = field(init=False)
    shift: dict[tuple[bytes, ...], int] = field(default_factory=dict)
    ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[int | None]]] = field(
        default_factory=lambda: defaultdict(dict))

    def __post_init__(self) -> None:
        self.block = min(BLOCK_WORDS, self.length)

    def add(self, pattern: tuple[bytes, ...], item: int | None) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block:end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.ending[pattern[-self.block:]].setdefault(pattern, set()).add(item)

    def search(self, text: list[bytes], hit: bytearray, items: set[int | None]) -> None:
        """Mark the words of each occurrence in ``hit`` and add its items."""
        length, block, shift, ending = self.length, self.block, self.shift, self.ending
        furthest, end, total = length - block + 1, length, len(text)
        while end <= total:
            last = tuple(text[end - block:end])
            step = shift.get(last, furthest)
            if step:
                end += step
                continue
            found = ending[last].get(tuple(text[end - length:end])) if last in ending else None
            if found:
                hit[end - length:end] = b"\1" * length
                items |= found
            end += 1


def pattern_tables(items: list[tuple[int | None, bytes | None]], width: int) -> list[Patterns]:
    """One set of tables per pattern length; items of fewer words are one pattern."""
    tables: dict[int, Patterns] = {}
    for item, text in items:
        found = words(text)
        length = min(width, len(found))
        if length:
            table = tables.setdefault(length, Patterns(length))
            for start in range(len(found) - length + 1):
                table.add(tuple(found[start:start + length]), item)
    return list(tables.values())


def _search(tables: Broadcast[list[Patterns]]) -> Callable[..., Column]:
    """Function of the text and of what earlier passes found in it."""
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, hit, found in zip(texts, before["hit"], before["items"], strict=True):
            text = words(text)
            marks = bytearray(hit) if hit else bytearray(len(text))
            ids = set() if found is None else set(found)
            for table in tables.value:
                table.search(text, marks, ids)
            rows.append((len(text), bytes(marks) if any(marks) else b"", sorted(ids - {None})))
        return pd.DataFrame(rows, columns=["n_words", "hit", "items"])

    return search


def mark_contamination(docs: DataFrame, benchmark: DataFrame, column: str = "contamination",
                       width: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The documents with one more column, a struct of what was found in ``text``.

    ``n_words`` counts the words, ``hit`` has one byte per word, 1 inside a
    benchmark passage (empty if there is none), and ``items`` lists the benchmark
    items with such passages, sorted.  A null text has no words.  Items without
    words match nothing; passages of an item without an id are marked but not
    listed.  ``column`` must not be a column of ``docs``.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", utf8(F.col("text")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    result = docs.withColumn(column, F.lit(None).cast(FOUND))
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        tables = spark.sparkContext.broadcast(
            pattern_tables([(r.item_id, r.text and bytes(r.text)) for r in own.collect()], width))
        result = result.withColumn(column, _search(tables)(utf8(F.col("text")), F.col(column)))
        if k + 1 < passes:
            result = saved(result, "benchmark-pass")
    return result


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those in benchmark passages, and which items they are from."""
    @F.pandas_udf("n_hit long, items_sha256 string")
    def digest(hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "n_hit": [sum(h) for h in hits],
            "items_sha256": [hashlib.sha256(",".join(sorted(map(str, i))).encode()).hexdigest()
                             for i in items]})

    found = mark_contamination(docs.select("doc_id", "text"), benchmark, "found")
    told = found.select("doc_id", "found", digest("found.hit", "found.items").alias("told"))
    return told.select(
        "doc_id", "found.n_words", "told.n_hit", F.size("found.items").cast("long").alias("n_items"),
        "told.items_sha256", (F.col("told.n_hit") > 0).alias("contaminated"))
