"""Simple-8b coding: small integers packed into 64-bit words, in blocks that decode on their own.

The top four bits of a word select how many values it holds and how wide each is:
``SLOTS[selector]`` = (values, bits). Selector 0 is the escape for a value of more than 60
bits: its word holds the low 60 bits and a side list holds the top four. A block is ``BLOCK``
values; the last word of a block may be part empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
SLOTS = ((1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
         (3, 20), (2, 30), (1, 60))
_COUNTS = np.array([n for n, _ in SLOTS])
_LOW = np.uint64((1 << 60) - 1)


class Packed(NamedTuple):
    n: int                 # number of values
    words: np.ndarray      # uint64
    offsets: np.ndarray    # uint32: first word of each block
    tops: np.ndarray       # uint8: top four bits of escaped values, in order


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value, at least 1."""
    if values.size and values.max() < 1 << 52:  # exact as a float, whose exponent is the length
        return np.maximum(np.frexp(values.astype(np.float64))[1], 1).astype(np.uint8)
    bits = np.ones(values.shape, np.uint8)
    for b in range(1, 64):
        over = values >= np.uint64(1 << b)
        if not over.any():
            break
        bits += over
    return bits


def encode(values: np.ndarray) -> Packed:
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.zeros((blocks, BLOCK + 60), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:n] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    sizes = np.full(blocks, BLOCK)
    if n % BLOCK:
        sizes[-1] = n % BLOCK

    # widest[k][i]: bits that the k values from position i on need, by doubling
    need = _bit_lengths(padded)
    widest, span = {1: need}, 1
    while span < 60:
        half = widest[span]
        both = half.copy()
        both[:, :-span] = np.maximum(half[:, :-span], half[:, span:])
        widest[2 * span] = both
        span *= 2
    choice = np.where(need > 60, 0, len(SLOTS) - 1).astype(np.uint8)
    for selector in range(len(SLOTS) - 2, 0, -1):
        count, bits = SLOTS[selector]
        span = 1 << (count.bit_length() - 1)
        fits = widest[span] <= bits
        if count > span:
            fits[:, : span - count] &= widest[span][:, count - span:] <= bits
        choice[fits] = selector

    # all blocks step forward together, one word at a time
    at, rows, steps = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):
        selectors = choice[rows, at[rows]]
        steps.append((rows, at[rows], selectors))
        at[rows] += _COUNTS[selectors]
        rows = rows[at[rows] < sizes[rows]]
    if not steps:
        return Packed(0, np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint8))
    block, start, selector = (np.concatenate(x) for x in zip(*steps))
    order = np.lexsort((start, block))
    block, start, selector = block[order], start[order], selector[order]

    words = selector.astype(np.uint64) << np.uint64(60)
    padded, place = padded.ravel(), block * padded.shape[1] + start
    for s in np.flatnonzero(np.bincount(selector)):
        count, bits = SLOTS[s]
        rows = np.flatnonzero(selector == s)
        first = place[rows]
        payload = padded[first] & _LOW
        for k in range(1, count):
            payload |= padded[first + k] << np.uint64(k * bits)
        words[rows] |= payload
    tops = (padded[place[selector == 0]] >> np.uint64(60)).astype(np.uint8)
    return Packed(n, words, np.searchsorted(block, np.arange(blocks)).astype(np.uint32), tops)


def decode(packed: Packed) -> np.ndarray:
    """All values, as uint64; every selector's words are unpacked at once."""
    n, words, offsets, tops = packed
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selector]
    before = np.cumsum(counts) - counts
    block = np.zeros(len(words), np.int64)
    block[offsets[1:]] = 1
    block = np.cumsum(block)
    start = before - before[offsets][block] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    for s in np.flatnonzero(np.bincount(selector, minlength=1)):
        count, bits = SLOTS[s]
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count):
            inside = start[rows] + k < end[rows]
            values = (words[rows] >> np.uint64(k * bits)) & mask
            out[start[rows][inside] + k] = values[inside]
    out[start[selector == 0]] |= tops.astype(np.uint64) << np.uint64(60)
    return out
