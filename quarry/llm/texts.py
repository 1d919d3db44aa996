"""Vectorised word splitting and hashing over Arrow text columns, for use inside Python tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers and their inverses modulo 2**64, for position-free polynomial hashes.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def worker_state() -> dict:
    """Objects that live as long as the Python worker and are shared by all of its tasks."""
    return sys.__dict__.setdefault("_quarry_worker_state", {})


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 21,
           max_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_rows`` rows and ``max_bytes`` of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = min(at + max_rows, max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right"))))
            yield batch.slice(at, stop - at)
            at = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n, kept between calls."""
    kept = worker_state().get(("powers", base))
    if kept is None or len(kept[0]) < n:
        size = max(n, 1 << 16)
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b & _MASK, np.uint64)
            p[0] = 1
            pair.append(np.multiply.accumulate(p))
        kept = tuple(pair)
        if size <= 1 << 22:
            worker_state()["powers", base] = kept
    return kept[0][:n], kept[1][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One 64-bit hash for each run ``values[start:end]``; equal runs have equal hashes."""
    up, down = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """Words (runs of characters other than space, tab, LF, VT, FF, CR) of an Arrow text column.

    ``starts``/``ends`` are byte positions in ``data``; text ``i`` holds the words
    ``bounds[i]:bounds[i + 1]``. Null texts count as empty.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
        first = self.offsets[0]
        self.offsets = self.offsets - first
        size = int(self.offsets[-1])
        self.data = np.frombuffer(data, np.uint8, size, first) if size else np.zeros(0, np.uint8)
        inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        before = np.zeros(size + 1, bool)
        before[1:] = inside
        before[self.offsets] = False
        after = np.zeros(size + 1, bool)
        after[:-1] = inside
        after[self.offsets] = False
        self.starts = np.flatnonzero(inside & ~before[:-1])
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
        return run_hashes(codes[self.data], self.starts, self.ends, BYTE_BASE)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every window of ``width`` words within one text, and that text's index."""
        first = np.arange(len(self.starts))
        text = np.repeat(np.arange(len(self.offsets) - 1), self.counts)
        fits = first + width <= self.bounds[1:][text]
        return first[fits], text[fits]


def window_hashes(word_hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` words from each position in ``first``."""
    return run_hashes(word_hashes, first, first + width, WORD_BASE)
