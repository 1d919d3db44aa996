"""Removal of passages that an earlier document already holds.

A passage is any run of ``WINDOW`` words. Each window is named by its minimiser, the least hash
among the short word runs in it, and equal windows have equal minimisers. Consecutive windows of
a document that share one travel together as a single packed string to the minimiser's bucket,
where sorting the windows finds the first document of each. Minimisers met in one document only
cannot hold a repeat, so their strings never travel.

A minimiser that very many documents share is spread over several buckets. Each of these settles
its own rows and passes on one document for each distinct window, and those few meet by the
window's words.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filters import may_hold, member_bits
from quarry.llm.texts import Words, slices, window_hashes
from quarry.session import read_table, run_folder, write_and_reload

WINDOW = 50
GRAM = 5
BUCKET_ROWS = 10_000


def packed_runs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one minimiser: text, first window, last window, minimiser."""
    first, text = words.windows(WINDOW)
    if not len(first):
        return text, first, first, np.zeros(0, np.uint64)
    least = window_hashes(hashes, np.arange(len(hashes) - GRAM + 1), GRAM)
    span, reach = 1, WINDOW - GRAM + 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    minimiser = np.minimum(least[first], least[first + reach - span])
    new = np.flatnonzero((np.diff(minimiser, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(new[1:], len(first)) - 1
    return text[new], first[new], first[last], minimiser[new]


def _minimisers(batches):
    """Each document's distinct minimisers."""
    for part in slices(batches):
        words = Words(part.column("text"))
        text, _, _, minimiser = packed_runs(words, words.hashes())
        order = np.lexsort((minimiser, text))
        text, minimiser = text[order], minimiser[order]
        new = (np.diff(text, prepend=-1) != 0) | (np.diff(minimiser, prepend=0) != 0)
        yield pa.RecordBatch.from_arrays([pa.array(minimiser[new].astype(np.int64))], ["minimiser"])


def settle_bucket(table: pa.Table) -> pa.Table:
    """Sort a bucket's windows and tell which of them an earlier document holds.

    Rows (id, begin, end) are stretches of words to remove. From a spread minimiser, the first
    document's windows are passed on as (id, begin, end, window).
    """
    words = Words(table.column("run").combine_chunks())
    hashes = words.hashes()
    first, row = words.windows(WINDOW)
    ids = table.column("id").to_numpy()[row]
    begin = table.column("begin").to_numpy()[row] + first - words.bounds[row]
    key = window_hashes(hashes, first, WINDOW)
    order = np.lexsort((ids, hashes[first], key))
    a, b = first[order][:-1], first[order][1:]
    same = key[order][:-1] == key[order][1:]
    for k in range(WINDOW):  # hashes only bring windows together; their words decide
        same &= hashes[a + k] == hashes[b + k]
    leader = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))
    earliest = np.empty_like(ids)
    earliest[order] = ids[order][leader]

    repeated = np.flatnonzero(earliest < ids)
    new = np.flatnonzero((np.diff(ids[repeated], prepend=-1) != 0) | (np.diff(begin[repeated], prepend=-9) != 1)
                         | (np.diff(row[repeated], prepend=-1) != 0))
    last = np.append(new[1:], len(repeated)) - 1 if len(new) else new
    out = [(ids[repeated[new]], begin[repeated[new]], begin[repeated[last]] + WINDOW, [None] * len(new))]
    passed = np.flatnonzero((earliest == ids) & table.column("spread").to_numpy(zero_copy_only=False)[row])
    data = words.data
    texts = [b" ".join(data[words.starts[i]: words.ends[i + WINDOW - 1]].tobytes().split()) for i in first[passed]]
    out.append((ids[passed], begin[passed], begin[passed] + WINDOW, texts))
    columns = [np.concatenate([x[c] for x in out]) for c in range(3)]
    return pa.table([*[pa.array(c, pa.int64()) for c in columns], pa.array([*out[0][3], *out[1][3]], pa.binary())],
                    ["id", "begin", "end", "window"])


def repeated_stretches(texts: DataFrame, folder: str) -> DataFrame:
    """Stretches of words (id, begin, end) that repeat a window of a document with a smaller id."""
    spark = texts.sparkSession
    counts = write_and_reload(texts.mapInArrow(_minimisers, "minimiser long").groupBy("minimiser").agg(
        F.count("*").alias("n")).where("n > 1"), f"{folder}/minimisers")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(1, math.ceil(total / BUCKET_ROWS))

    # At most a million minimisers can each hold more than a millionth of all rows.
    often = max(BUCKET_ROWS, total // 1_000_000)
    hot = sorted((r.minimiser, r.n) for r in counts.where(F.col("n") > often).collect())
    shared = spark.sparkContext.broadcast((member_bits(counts, "minimiser"), np.array([m for m, _ in hot], np.int64),
                                           np.array([math.ceil(n / BUCKET_ROWS) for _, n in hot], np.int64)))

    def runs(batches):
        bits, hot, spread = shared.value
        start = buckets + np.cumsum(spread) - spread
        for part in slices(batches):
            words = Words(part.column("text"))
            text, first, last, minimiser = packed_runs(words, words.hashes())
            keep = may_hold(bits, minimiser)
            text, first, last = text[keep], first[keep], last[keep]
            name = minimiser[keep].astype(np.int64)
            ids = part.column("id").to_numpy()[text]
            bucket, is_hot = name % buckets, np.isin(name, hot)
            which = np.searchsorted(hot, name[is_hot])
            bucket[is_hot] = start[which] + ids[is_hot] % spread[which]
            data = words.data.tobytes()
            packed = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[last + WINDOW - 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), pa.array(ids), pa.array(first - words.bounds[text]), pa.array(is_hot), pa.array(packed, pa.binary())],
                ["bucket", "id", "begin", "spread", "run"])

    found = write_and_reload(
        texts.mapInArrow(runs, "bucket long, id long, begin long, spread boolean, run binary").groupBy("bucket").applyInArrow(
            lambda table: settle_bucket(table.drop_columns(["bucket"])), "id long, begin long, end long, window binary"),
        f"{folder}/settled")
    passed = found.where("window is not null")
    earliest = passed.groupBy("window").agg(F.min("id").alias("earliest"))
    later = passed.join(earliest, "window").where("earliest < id")
    return found.where("window is null").select("id", "begin", "end").unionByName(later.select("id", "begin", "end"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             with_text: bool = True) -> DataFrame:
    """Texts without the words of any 50-word window that also starts in a document of smaller id.

    Windows are judged on the input, not on what is left of it. Columns: the id, n_words,
    n_removed, kept_text (the other words joined by one blank; null unless ``with_text``) and kept_sha256. Null texts count as
    empty. Ids must be whole numbers; rows without one are kept whole and compared with nothing,
    rows that repeat an id are cleaned alike. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    stretches = repeated_stretches(texts.where("id is not null"), run_folder(docs.sparkSession, "passages"))
    per_text = stretches.groupBy("id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))

    def clean(batches):
        for part in slices(batches):
            rows = []
            for text, begins, ends in zip(*(part.column(c).to_pylist() for c in ("text", "begins", "ends"))):
                words = (text or "").encode().split()
                kept = words
                if begins:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, begins, 1)
                    np.add.at(depth, ends, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), left.decode() if with_text else None, hashlib.sha256(left).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string())))],
                ["id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return texts.join(per_text, "id", "left").mapInArrow(
        clean, "id long, n_words long, n_removed long, kept_text string, kept_sha256 string").withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and the digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False).drop("kept_text")
