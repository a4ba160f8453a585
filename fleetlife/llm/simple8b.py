"""Simple-8b coding: small integers packed into whole 64-bit words, in numpy.

The upper 4 bits of a word select how many values it holds and how wide each of
them is; the other 60 bits hold the values, the first one lowest.  An escape
stands for the one value of the word after it, which takes all 64 bits.  Values
are coded in blocks of 256, each starting with a word of its own, so all blocks
are packed at the same time, and any of them can be read by itself.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, by selector; a value gets 60 bits divided by their number.
HELD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
WIDTH = 60 // HELD
#: This selector's word says that the next one is a value of more than 60 bits.
ESCAPE = len(HELD) - 1
BLOCK = 256


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs, from its exponent as a float; rounding may add one to large values."""
    exponent = (values.astype(np.float64).view(np.int64) >> 52) - 1022
    return np.maximum(exponent, 0).astype(np.uint8)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each value, the selector of the word that would start with it."""
    widest = _widths(values)
    chosen = np.where(widest > 60, ESCAPE, ESCAPE - 1).astype(np.uint8)
    span = 1
    for selector in range(ESCAPE - 2, -1, -1):
        # widest value among as many as this selector holds, from the overlap of two shorter runs
        while span < HELD[selector]:
            step = min(span, int(HELD[selector]) - span)
            widest = np.maximum(widest, np.concatenate([widest[step:], np.zeros(min(step, len(widest)), np.uint8)]))
            span += step
        np.copyto(chosen, selector, where=widest <= WIDTH[selector])
    return chosen


def encode(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of consecutive blocks, and the number of words in each.

    ``sizes`` tells how many values each block has, from 1 to 256.
    """
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.cumsum(sizes)
    at = ends - sizes
    # pad blocks to one length, so that no word reaches into the next block
    block = np.repeat(np.arange(len(sizes)), sizes)
    room = BLOCK + int(HELD[0])
    place = np.arange(len(values)) - at[block] + block * room
    padded = np.zeros(len(sizes) * room, np.uint64)
    padded[place] = values
    selectors = _selectors(padded)
    position = np.arange(len(sizes)) * room
    limit = position + sizes
    begins = np.zeros(len(padded), bool)
    while len(position):
        begins[position] = True
        position = position + HELD[selectors[position]]
        going = position < limit
        position, limit = position[going], limit[going]
    start = np.flatnonzero(begins)
    selector = selectors[start].astype(np.int64)
    held = HELD[selector]
    word = np.repeat(np.arange(len(start)), held)
    within = np.arange(len(word)) - np.repeat(np.cumsum(held) - held, held)
    wide = selector == ESCAPE
    parts = padded[start[word] + within] << (within * WIDTH[selector[word]]).astype(np.uint64)
    packed = np.add.reduceat(parts, np.cumsum(held) - held)
    packed = np.where(wide, np.uint64(0), packed) | (selector.astype(np.uint64) << np.uint64(60))
    if wide.any():
        packed = np.insert(packed, np.flatnonzero(wide) + 1, padded[start[wide]])
    return packed, np.bincount(start // room, 1 + wide, len(sizes)).astype(np.int64)


def decode(words: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of consecutive blocks, given each one's number of words and of values."""
    if not len(words):
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    block = np.repeat(np.arange(len(counts)), counts)
    raw = np.zeros(len(words), bool)
    # a word after an escape is a value, even if it looks like an escape
    for i in np.flatnonzero(selector == ESCAPE):
        if not raw[i]:
            raw[i + 1] = True
    coded = ~raw & (selector != ESCAPE)
    held = np.where(raw, 1, np.where(coded, HELD[np.minimum(selector, ESCAPE)], 0))
    word = np.repeat(np.arange(len(words)), held)
    within = np.arange(len(word)) - np.repeat(np.cumsum(held) - held, held)
    width = WIDTH[np.minimum(selector, ESCAPE)]
    values = (words[word] >> (within * width[word] * ~raw[word]).astype(np.uint64)) & np.where(
        raw, ~np.uint64(0), (np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))[word]
    # the last word of a block may hold more than the block has left
    begins = np.cumsum(np.bincount(block, held, len(counts)).astype(np.int64))
    begins = np.concatenate([[0], begins[:-1]])
    return values[np.arange(len(values)) - begins[block[word]] < sizes[block[word]]]
