"""Phrases whose words occur together more often than by themselves, per language.

Every run of words has a fingerprint, a polynomial of its words, which are
polynomials of their bytes.  Sums over a text's beginning give the polynomial of
any stretch in two steps, so numpy finds the fingerprints of all phrases at once.

The first scan counts the fingerprints of single words and pairs.  Those that are
frequent are marked in a filter of fixed size.  The second scan counts all phrases
whose pairs the filter knows, by two fingerprints, and notes where each occurs.
Only frequent phrases are then read from the text, where both fingerprints must
prove right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.text import LOWER, blocks, mix, saved, utf8
from fleetlife.operators.sizing import bounded_broadcast

#: Bytes that end a piece of text, besides line ends from 0x0A to 0x0D.
STOPS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z, turns each stop into a line feed and each tab into a space.
PIECES = LOWER.translate(bytes(10 if b in STOPS else 32 if b == 9 else b for b in range(256)))
#: Odd numbers that the polynomials of the first and the second fingerprint grow by.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Values whose polynomials are summed at once; a longer stretch is summed by itself.
RUN = 1 << 18
#: Bits of the filter, which takes 8 MB.
FILTER_BITS = 1 << 26

COUNTS_SCHEMA = "print long, times long"
PLACES_SCHEMA = "words int, print long, second long, times long, document long, place long"
PHRASES_SCHEMA = "lang string, words int, phrase string, times long"


@dataclass(frozen=True)
class Mining:
    """Phrases of 2 to ``longest`` words that occur ``least`` times are candidates.  One is dropped if
    a longer one around it occurs at least ``contained`` percent as often.  ``top`` stay per language."""

    longest: int = 4
    least: int = 30
    contained: int = 80
    top: int = 2000


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.where(np.arange(count) > 0, np.uint64(b), np.uint64(1)))
                 for b in (base, pow(base, -1, 1 << 64)))


def polynomials(values: np.ndarray, begins: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial of each stretch of values; stretches are in the order of their ends."""
    found = np.zeros(len(begins), np.uint64)
    first = 0
    while first < len(begins):
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + RUN, "right")))
        part = values[begins[first]:ends[last - 1]].astype(np.uint64) + np.uint64(1)
        power, inverse = _powers(base, RUN) if len(part) <= RUN else _powers.__wrapped__(base, len(part))
        total = np.concatenate([[np.uint64(0)], np.cumsum(part * power[:len(part)])])
        at = begins[first:last] - begins[first]
        found[first:last] = (total[ends[first:last] - begins[first]] - total[at]) * inverse[at]
        first = last
    return mix(found)


@dataclass
class Words:
    """The words of several texts: where each begins and ends, its piece and its document."""

    text: bytes
    begins: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    document: np.ndarray
    salt: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], languages: np.ndarray) -> Words:
        text = b"\n".join([*texts, b""]).translate(PIECES)
        data = np.frombuffer(text, np.uint8)
        edge = np.diff(np.concatenate([[False], (data != 10) & (data != 32), [False]]).astype(np.int8))
        begins = np.flatnonzero(edge == 1)
        document = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begins, "right")
        stops = np.flatnonzero(data == 10)
        return cls(text, begins, np.flatnonzero(edge == -1), np.searchsorted(stops, begins), document,
                   languages.astype(np.uint64)[document])

    def fingerprints(self, longest: int, base: int) -> list[np.ndarray]:
        """For 1 to ``longest`` words, the fingerprint of the phrase that starts at each word."""
        data = np.frombuffer(self.text, np.uint8)
        single = polynomials(data, self.begins, self.ends, base)
        at = np.arange(len(single))
        return [polynomials(single, at[:len(at) - n + 1], at[n - 1:] + 1, base) ^ self.salt[:len(at) - n + 1]
                for n in range(1, min(longest, len(at)) + 1)]

    def inside(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on are in one piece."""
        return self.piece[:len(self.piece) - n + 1] == self.piece[n - 1:]

    def phrase(self, at: int, n: int) -> bytes:
        return b" ".join(self.text[b:e] for b, e in zip(self.begins[at:at + n], self.ends[at:at + n], strict=True))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    """Words of a few texts at a time, and these texts' keys."""
    for batch in batches:
        at = 0
        language, document = np.asarray(batch["language"]), np.asarray(batch["document"])
        for texts in blocks(batch["text"].to_pylist()):
            here = slice(at, at + len(texts))
            at += len(texts)
            yield Words.of(texts, language[here]), document[here]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, _ in _read(batches):
        for n, prints in enumerate(words.fingerprints(2, BASES[0]), 1):
            found, times = np.unique(prints[words.inside(n)], return_counts=True)
            yield pa.RecordBatch.from_pydict({"print": found.view(np.int64), "times": times})


def _known(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = prints & np.uint64(64 * len(bits) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _count_phrases(batches: Iterator[pa.RecordBatch], frequent, longest: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of phrases that may be frequent, and the number of words per language as that of phrases of none."""
    for words, keys in _read(batches):
        first, second = (words.fingerprints(longest, base) for base in BASES)
        begun = np.searchsorted(words.document, np.arange(len(keys)))
        likely: list[np.ndarray] = []
        for n in range(min(longest, len(first)) + 1):
            if n == 0:
                at, one, two = np.arange(len(words.salt)), words.salt, words.salt
            else:
                if n <= 2:
                    likely.append(_known(first[n - 1], frequent.value) & words.inside(n))
                else:  # both phrases that are one word shorter must be likely
                    likely.append(likely[-1][:-1] & likely[-1][1:])
                at = np.flatnonzero(likely[-1])
                one, two = first[n - 1][at], second[n - 1][at]
            while len(at):
                _, place, group, times = np.unique(one, return_index=True, return_inverse=True, return_counts=True)
                same = two == two[place][group]
                times = np.bincount(group, same, len(place)).astype(np.int64)
                start = at[place]
                document = words.document[start]
                yield pa.RecordBatch.from_pydict({
                    "words": np.full(len(place), n, np.int32), "print": one[place].view(np.int64),
                    "second": two[place].view(np.int64), "times": times, "document": keys[document],
                    "place": start - begun[document]})
                # other phrases that share a first fingerprint take another turn
                at, one, two = at[~same], one[~same], two[~same]


def _spell(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """The phrases that were found in a document, where its text has their fingerprints."""
    for batch in batches:
        for row in batch.to_pylist():
            words = Words.of([row["text"]], np.array([row["language"]]))
            prints = [[p.view(np.int64) for p in words.fingerprints(longest, base)] for base in BASES]
            right = [p for p in row["phrases"] if p["words"] == 0 or (
                p["words"] <= len(prints[0]) and p["place"] < len(prints[0][p["words"] - 1])
                and prints[0][p["words"] - 1][p["place"]] == p["print"]
                and prints[1][p["words"] - 1][p["place"]] == p["second"])]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([row["lang"]] * len(right), pa.string()),
                "words": pa.array([p["words"] for p in right], pa.int32()),
                "phrase": pa.array([words.phrase(p["place"], p["words"]).decode("utf-8", "replace")
                                    for p in right], pa.string()),
                "times": pa.array([p["times"] for p in right], pa.int64())})


def frequent_phrases(docs: DataFrame, mining: Mining = Mining(), filter_bits: int = FILTER_BITS) -> DataFrame:
    """All phrases of one word and more that occur ``least`` times in a language.

    Columns: ``lang``, ``words`` (their number), ``phrase`` and ``times``.  The empty
    phrase of no words tells how many words the language has.  ``docs`` has ``doc_id``,
    ``text`` and ``lang``; a null text is empty, and a null language is ``und``.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), utf8(F.coalesce("text", F.lit(""))).alias("text"),
                       F.xxhash64("doc_id", lang, "text").alias("document"))
    pairs = rows.select("language", "document", "text").mapInArrow(_count_pairs, COUNTS_SCHEMA).groupBy("print").agg(
        F.sum("times").alias("times")).where(F.col("times") >= mining.least)
    bit = F.col("print").bitwiseAND(F.lit(filter_bits - 1))
    marks = pairs.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(print & {min(63, filter_bits - 1)} as int))")).alias("bits")).toArrow()
    bits = np.zeros(filter_bits // 64, np.uint64)
    bits[np.asarray(marks["at"])] = np.asarray(marks["bits"]).view(np.uint64)
    shared = spark.sparkContext.broadcast(bits)
    found = rows.select("language", "document", "text").mapInArrow(
        partial(_count_phrases, frequent=shared, longest=mining.longest), PLACES_SCHEMA)
    found = found.groupBy("words", "print", "second").agg(
        F.sum("times").alias("times"), F.min(F.struct("document", "place")).alias("at"))
    found = saved(found.where((F.col("times") >= mining.least) | (F.col("words") == 0)).select(
        "words", "print", "second", "times", "at.*"), "frequent")
    shared.destroy()
    places = found.groupBy("document").agg(F.collect_list(F.struct(
        "words", "print", "second", "times", "place")).alias("phrases"))
    texts = rows.join(bounded_broadcast(places.select("document")), "document", "left_semi").join(places, "document")
    return saved(texts.mapInArrow(partial(_spell, longest=mining.longest), PHRASES_SCHEMA).distinct(), "phrases")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def _parts(n: Column, phrase: Column, longest: int) -> Column:
    """All phrases of two words and more inside a longer one."""
    words = F.split(phrase, " ")
    inner = [(F.lit(size) < n) & (F.lit(at + size) <= n) for size in range(2, longest) for at in range(longest - size + 1)]
    spans = [(at, size) for size in range(2, longest) for at in range(longest - size + 1)]
    return F.filter(F.array(*[F.when(fits, F.array_join(F.slice(words, at + 1, size), " "))
                              for fits, (at, size) in zip(inner, spans, strict=True)]), lambda p: p.isNotNull())


def collocations(docs: DataFrame, mining: Mining = Mining(), filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    A phrase is cut in two where that gives the lowest score, which is 2,000,000
    times its occurrences ``a`` by those of its parts, ``l`` and ``r``, together.  ``n``
    is the number of words in the language.  Texts are cut into pieces at stops and
    line ends, and pieces into words at spaces and tabs; A-Z is lower-cased.
    Languages without a frequent phrase give no row.
    """
    phrases = frequent_phrases(docs, mining, filter_bits)
    known = phrases.where("words > 0").select("lang", "phrase", "times")
    several = phrases.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"))
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', k - words)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("times").alias(count)), ["lang", side])
    # sums and products may need more than 64 bits
    cuts = cuts.withColumn("total", _exact("l") + _exact("r")).withColumn("scaled", _exact("a") * 2_000_000)
    lowest = cuts.withColumn("score", F.expr("scaled div total")).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = several.where("words > 2").select(
        "lang", F.explode(_parts(F.col("words"), F.col("phrase"), mining.longest)).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(_exact("around") * 100 < _exact("a") * mining.contained, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= mining.top)
    sizes = phrases.where("words = 0").groupBy("lang").agg(F.max("times").alias("n"))
    return ranked.join(bounded_broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
