"""Stretches of text that repeat themselves with one period, and texts without the repeats.

A run is a stretch of words in which every word equals the one ``period`` words before it. Runs come
from a dictionary of basic factors: word sequences of length 1, 2, 4, 8 and so on are numbered, each
from the numbers of its two halves, so that equal sequences have equal numbers. The next occurrence
of a sequence, when it starts within the sequence's own length, proposes its distance as a period.
Neighbouring sequences with one proposal lie in the same run; their occurrences form arithmetic
progressions with the period as difference, and together they reach from the run's first word to its last.
Sequences that occur once cannot be part of longer ones that repeat, so ordinary prose is left behind
after a few lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import Words, mix, slices

#: Shortest run that counts, in words and in repetitions of its period.
MIN_WORDS = 6
MIN_REPEATS = 4


def find_runs(hashes: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of all runs, for texts holding words ``bounds[i]:bounds[i + 1]``.

    A sequence of length L proposes periods over L / 2 and up to L, so each run is found at one length.
    A run of four periods has room for two such sequences a period apart, hence ``min_repeats`` is 3 at least.
    """
    n = len(hashes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.arange(n)
    key = mix(hashes + mix(text.astype(np.uint64)))
    found = []
    size = 1
    while len(at):
        order = np.argsort(key, kind="stable")
        place, again = at[order], np.diff(key[order]) == 0
        distance = np.zeros(n, np.int64)
        distance[place[:-1][again]] = np.diff(place)[again]

        first = np.flatnonzero((2 * distance > size) & (distance <= size))
        period = distance[first]
        new = np.flatnonzero((np.diff(first, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(new[1:], len(first)) - 1 if len(new) else new
        length = first[last] - first[new] + period[new] + size
        keep = length >= np.maximum(min_words, min_repeats * period[new])
        found.append((first[new][keep], length[keep], period[new][keep]))

        repeated = np.append(again, False) | np.append(False, again)
        number = np.full(n + size, -1, np.int64)
        number[place[repeated]] = np.cumsum(~np.append(False, again))[repeated]
        at = np.sort(place[repeated])
        at = at[number[at + size] >= 0]
        at = at[text[at] == text[at + size]]
        key = number[at] * (n + 1) + number[at + size]
        size *= 2
    start, length, period = (np.concatenate([f[c] for f in found]) if found else np.zeros(0, np.int64) for c in range(3))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def kept_texts(words: Words, kept: np.ndarray) -> pa.Array:
    """The words marked in ``kept``, joined by one blank, for each text."""
    size = len(words.data)
    depth = np.zeros(size + 1, np.int8)
    depth[words.starts[kept]] += 1
    depth[words.ends[kept]] -= 1
    inside = np.cumsum(depth[:-1], dtype=np.int8).astype(bool)
    which = np.flatnonzero(kept)
    text = np.searchsorted(words.bounds, which, side="right")
    blanks = words.ends[which[:-1][np.diff(text) == 0]]  # a blank follows every word that is not the text's last
    data = words.data.copy()
    data[blanks] = 32
    inside[blanks] = True
    offsets = np.append(0, np.cumsum(inside))[words.offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).cast(pa.string())


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    Columns: the id, n_words, runs (start, length and period in words, by start, then period) and
    collapsed (the words that no run contains after its first period, joined by one blank). A run is
    at least 6 words and 4 periods long, and no neighbouring word extends it. Runs may overlap. A text
    is read as a whole, however long. Null and blank texts have no runs and collapse to an empty text; repeated rows
    and null ids give a row each, an empty table gives no rows, other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches):
        for part in slices(batches):
            words = Words(part.column("text"))
            start, length, period = find_runs(words.hashes(), words.bounds)
            depth = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            bounds = np.searchsorted(start, words.bounds)
            own = start - np.repeat(words.bounds[:-1], np.diff(bounds))
            runs = pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(words.counts.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs).cast(runs_type),
                 kept_texts(words, np.cumsum(depth[:-1]) == 0)], ["id", "n_words", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        collapse, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    ).withColumnRenamed("id", id_col)


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the one with most repetitions, and digests of all runs and of what is left.

    Takes the result of ``collapse_runs``. The most repeated run has the greatest length / period;
    ties go to the smallest start, then period. Without runs its columns are null. exponent_milli
    is 1000 * length / period, rounded down; runs_sha256 covers a line ``start,length,period`` for each run.
    """
    # Quotients of numbers below 2**26 differ as doubles whenever they differ.
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return collapsed.withColumn("best", best).select(
        *[c for c in collapsed.columns if c not in ("runs", "collapsed")], F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start"), F.col("best.length"), F.col("best.period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
