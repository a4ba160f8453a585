"""Helpers that several text operators share: words, blocks of rows and samples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.session import scratch_dir

_ALL = bytes(range(256))
_UPPER, _LOWER = _ALL[65:91], _ALL[97:123]

#: Lower-cases A-Z; every other byte stays.
LOWER = bytes.maketrans(_UPPER, _LOWER)
#: Lower-cases A-Z and blanks each ASCII byte that is neither letter nor digit.
#: Bytes of longer UTF-8 characters stay, so such characters belong to words.
LETTERS = bytes.maketrans(_UPPER + bytes(b for b in range(128) if not chr(b).isalnum()),
                          _LOWER + b" " * sum(not chr(b).isalnum() for b in range(128)))

#: Bytes of text handled at once inside a task; one longer text is its own block.
BLOCK_BYTES = 1 << 20


def blocks(texts: Sequence[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in runs of at most ``limit`` bytes; null becomes empty."""
    run: list[bytes] = []
    held = 0
    for text in texts:
        text = text or b""
        if run and held + len(text) > limit:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def segment_sum(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments that end (exclusively) at ``ends``; empty ones are 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return np.diff(total[np.concatenate([[0], ends])], axis=0)


def spread(begins: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each segment, one after another, and the segment each is from."""
    lengths = ends - begins
    member = np.repeat(np.arange(len(begins)), lengths)
    return values[np.arange(len(member)) + (begins - np.cumsum(lengths) + lengths)[member]], member


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def split_words(text: Column, between: str) -> Column:
    """Words of a text, given the characters between words; null has none.

    Splitting is several times as fast as matching each word.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(between))
    pattern = "[" + "".join(f"\\x{ord(c):02X}" for c in between) + "]+"
    return F.when(trimmed != "", F.split(trimmed, pattern)).otherwise(F.array().cast("array<string>"))


def utf8(text: Column) -> Column:
    """The text as bytes, which Python tasks split faster than strings."""
    return text.cast("binary")


def document_key(docs: DataFrame) -> Column:
    """What a document is drawn by: copies of a text count by themselves if they have a ``doc_id``."""
    return F.struct(*[c for c in ("doc_id", "text") if c in docs.columns])


def bounded_sample(df: DataFrame, key: Column, rows: int, total: int, seed: str) -> DataFrame:
    """About ``rows`` of ``total`` rows, the same ones on every run."""
    share = min(1.0, rows / max(total, 1))
    drawn = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30))
    return df if share == 1.0 else df.where(drawn < int(share * (1 << 30)))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read from there.

    Later steps don't repeat the work, also when executors are lost.
    """
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
