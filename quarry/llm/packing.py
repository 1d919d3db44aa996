"""Packing documents into fixed-length training sequences with a steady mix of sources.

Deficit round-robin: every sequence grants each source credit in proportion to its target
share, and a document leaves its source's queue in the first round whose credit covers it.
Credit left over, or overdrawn by a long document, carries on to the next sequence. A source that
is used up leaves its share to the others. So it is known beforehand which stretch of the token
stream takes which part of each source, and documents are dealt into buckets by stretch: no task
holds a whole source, and every bucket can fill its sequences to the target shares. A small table
of tokens per bucket and source tells each bucket where its tokens begin and which credit earlier
buckets left behind. Sequences run on across buckets, so none is padded.
"""

from __future__ import annotations

import json
import math
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import slices
from quarry.llm.tokens import TextEncoder, read_tokenizer
from quarry.session import read_table, run_folder, write_and_reload

BUCKET_TOKENS = 4_000_000


def sequence_edges(first: int, last: int, total: int, length: int) -> np.ndarray:
    """Starts of all sequences that touch tokens ``first`` to ``last`` of a stream of ``total``.

    Sequences are ``length`` long; what is left at the stream's end goes to sequences of
    falling powers of two, which need no padding.
    """
    full = total // length * length
    edges = np.arange(first // length, min(last, full) // length + 1) * length
    edges = edges[edges < full]
    at, tail = full, []
    while at < total:
        tail.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return np.concatenate([edges, np.array([t for t in tail if t < last], np.int64)]).astype(np.int64)


def stream_place(level: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Tokens that all sources have given once each has given ``weights`` times ``level``, or all it has."""
    ends = np.append(0.0, np.sort(sizes / weights))
    return np.interp(level, ends, [np.minimum(sizes, weights * end).sum() for end in ends])


def stream_level(place: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The level at which the stream reaches ``place``: the inverse of ``stream_place``."""
    ends = np.append(0.0, np.sort(sizes / weights))
    return np.interp(place, [np.minimum(sizes, weights * end).sum() for end in ends], ends)


def round_robin_order(sizes: np.ndarray, source: np.ndarray, stretch: tuple[float, float], totals: np.ndarray,
                      weights: np.ndarray, served: np.ndarray, length: int) -> np.ndarray:
    """Order in which deficit round-robin serves documents queued by source.

    The documents are those for one ``stretch`` of a stream to which sources with ``totals`` tokens
    give by ``weights``. Each round fills ``length`` tokens. A document is served in the round in
    which its source's credit first covers it and all documents queued before it. What ``served``
    falls short of the plan, or exceeds it, is credit from earlier stretches. At most an eighth of a
    round's share is settled at once, so that no sequence strays from the weights for it.
    """
    queued = np.lexsort((np.arange(len(sizes)), source))
    of = source[queued]
    total = np.cumsum(sizes[queued])
    begins = np.searchsorted(of, of)
    given = total - (total[begins] - sizes[queued][begins])
    held = np.bincount(source, sizes, len(totals))

    first, last = stream_level(np.array(stretch), totals, weights)
    until = np.minimum(last, totals / weights)
    most = held * length / max(held.sum(), 1) / 8
    credit = np.clip(np.minimum(totals, weights * first) - served, -most, most)
    level = first + (given - credit[of]) / held[of] * np.maximum(until - first, 0)[of]
    turn = np.empty(len(sizes))
    turn[queued] = np.ceil((stream_place(level, totals, weights) - stretch[0]) / length)
    place = np.empty(len(sizes), np.int64)
    place[queued] = np.arange(len(sizes))
    return np.lexsort((place, turn))


def pack_sequences(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
                   weights: dict[str | None, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and lay all ids into sequences of ``length``.

    Sources share each sequence by ``weights``, or by their part of all tokens; every token is
    placed, so a source that runs out early leaves its share to the others, and sources without
    a weight follow when all others are used up. One row per piece of a document: its id, start,
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id, offset. Null texts count as empty, null sources are one source, repeated rows
    are packed each, an empty table gives no rows, other columns are ignored. A task holds about
    ``bucket_tokens`` tokens, or one document if that is longer. The number of sources is that of a
    mix's settings: their sums pass through Spark's driver.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    shared, key = spark.sparkContext.broadcast(definition), os.path.basename(tokenizer_path)
    small = max(json.loads(definition)["model"]["vocab"].values()) < 1 << 16 and end_id < 1 << 16
    dtype = "<u2" if small else "<u4"

    def tokenize(batches):
        encoder = TextEncoder.of_worker(shared.value, key)
        for part in slices(batches):
            ids = [np.append(np.frombuffer(x, "<u4"), end_id).astype(dtype) for x in encoder.ids(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("source"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())], ["id", "source", "n", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    folder = run_folder(spark, "packing")
    # The draw between 0 and 1 is a document's place in its source's queue.
    draw = F.shiftrightunsigned(F.xxhash64("id", "ids"), 11) / F.lit(float(1 << 53))
    tokens = write_and_reload(rows.mapInArrow(tokenize, f"id {kind}, source string, n long, ids binary")
                              .withColumn("draw", draw), f"{folder}/tokens")

    sources = {r.source: r.n for r in tokens.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    total = sum(sources.values())
    buckets = max(1, math.ceil(total / bucket_tokens))
    given = sources if weights is None else {s: weights.get(s, 0.0) for s in sources}
    least = 1e-9 * (sum(given.values()) or 1.0) / max(total, 1)
    given = {s: float(w) if w > 0 else least * sources[s] for s, w in given.items()}
    known = spark.createDataFrame([(s, n, given[s]) for s, n in sources.items()], "name string, total long, weight double")
    place = F.col("draw") * total
    if weights is not None:
        level = F.col("draw") * F.col("total") / F.col("weight")
        place = sum((F.least(F.lit(float(n)), level * given[s]) for s, n in sources.items()), F.lit(0.0))
    tokens = tokens.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "bucket", F.least(F.floor(place * buckets / max(total, 1)), F.lit(buckets - 1)).cast("int")).select(
        "id", "source", "n", "ids", "draw", "bucket")

    # Every bucket gets a row for every source, also where the source has no document.
    per = tokens.groupBy("bucket", "source").agg(F.sum("n").alias("n"))
    grid = known.select(F.col("name").alias("source"), "total", "weight",
                        F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    held = per.select(F.col("bucket").alias("b"), F.col("source").alias("s"), "n")
    plan = grid.join(held, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")), "left").select(
        "bucket", "source", "total", "weight", F.coalesce("n", F.lit(0)).alias("n"))
    starts = per.groupBy("bucket").agg(F.sum("n").alias("n_bucket")).withColumn(
        "base", F.coalesce(F.sum("n_bucket").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("served", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(starts, "bucket").select(
        "bucket", "source", "total", "weight", "base", "served")
    plan = write_and_reload(plan, f"{folder}/plan")

    def lay_out(table: pa.Table, plan: pa.Table) -> pa.Table:
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        types = [table.schema.field("id").type, *[pa.int64()] * 6]
        if not table.num_rows:
            return pa.table([pa.array([], t) for t in types], names)
        table = table.sort_by([("draw", "ascending"), ("id", "ascending")])
        place = {s: i for i, s in enumerate(plan.column("source").to_pylist())}
        source = np.array([place[s] for s in table.column("source").to_pylist()])
        sizes = table.column("n").to_numpy()
        number = table.column("bucket")[0].as_py()
        order = round_robin_order(
            sizes, source, (number * total / buckets, (number + 1) * total / buckets),
            *(plan.column(c).to_numpy().astype(float) for c in ("total", "weight", "served")), length)
        parts = table.column("ids").to_pylist()
        stream = np.frombuffer(b"".join(parts[i] for i in order), dtype).astype("<u4")

        base = plan.column("base")[0].as_py()
        begins = base + np.cumsum(sizes[order]) - sizes[order]
        end = base + len(stream)
        edges = sequence_edges(base, end, total, length)
        cuts = np.union1d(begins, edges[edges > base])
        lengths = np.diff(cuts, append=end)
        doc = np.searchsorted(begins, cuts, side="right") - 1
        sequence = np.searchsorted(edges, cuts, side="right") - 1
        sums = [zlib.crc32(stream[a: a + n]) for a, n in zip((cuts - base).tolist(), lengths.tolist())]
        first = edges[sequence]
        # Sequences are numbered by their place in the stream; those of the tail follow one by one.
        full = total // length * length
        tail = sequence_edges(full, total, total, length)
        number = np.where(first < full, first // length, full // length + np.searchsorted(tail, first))
        return pa.table([table.column("id").take(pa.array(order[doc])), cuts - begins[doc], lengths,
                         pa.array(sums, pa.int64()), sizes[order][doc], number, cuts - first], names)

    return tokens.groupBy("bucket").cogroup(plan.groupBy("bucket")).applyInArrow(
        lay_out, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each ended by id 2."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(read_table(spark, data_dir, "documents"), path)
