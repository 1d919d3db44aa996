"""A store of token ids in document order, packed with Simple-8b coding.

Layout: a Parquet table of segments, each holding the ids of whole consecutive documents (about
``SEGMENT`` ids, more only for a longer document). ``words``, ``offsets`` and ``tops`` are the
packed ids (see ``simple8b``), ``doc_ids`` and ``lengths`` the documents in them. ``part`` and
``segment`` number the segments in document order, ``before`` counts the ids of the part's
earlier segments. Spark writes and commits the files, so the store can lie wherever Spark can write.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import simple8b
from quarry.llm.texts import slices
from quarry.llm.tokens import TextEncoder, read_tokenizer
from quarry.session import read_table, run_folder

SEGMENT = 1 << 20


def write_token_store(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenize every text, append ``end_id`` to each and store the ids in ascending id order.

    Documents are range-partitioned by id, so each task writes one stretch of the order. Null
    texts count as empty (``end_id`` alone), null ids come first, repeated rows stay side by side.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    key = os.path.basename(tokenizer_path)
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = ordered.schema["id"].dataType.simpleString()
    id_type = pa.list_({"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64()))
    end = np.array([end_id], "<u4").tobytes()

    def segment(number, before, doc_ids, ids):
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        packed = simple8b.encode(np.frombuffer(b"".join(ids), "<u4").astype(np.uint64))
        row = (TaskContext.get().partitionId(), number, before, packed.n, [doc_ids], [lengths],
               packed.words.tobytes(), packed.offsets.tobytes(), packed.tops.tobytes())
        types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), id_type, pa.list_(pa.int64()), *[pa.binary()] * 3)
        names = ["part", "segment", "before", "n", "doc_ids", "lengths", "words", "offsets", "tops"]
        return pa.RecordBatch.from_arrays(
            [pa.array(v if isinstance(v, list) else [v], t) for v, t in zip(row, types)], names)

    def pack(batches):
        encoder = TextEncoder.of_worker(shared.value, key)
        number = before = held = 0
        doc_ids, ids = [], []
        for part in slices(batches):
            for doc_id, own in zip(part.column("id").to_pylist(), encoder.ids(part.column("text"))):
                doc_ids.append(doc_id)
                ids.append(own + end)
                held += len(own) // 4 + 1
                if held >= SEGMENT:
                    yield segment(number, before, doc_ids, ids)
                    number, before, held, doc_ids, ids = number + 1, before + held, 0, [], []
        if ids:
            yield segment(number, before, doc_ids, ids)

    schema = (f"part int, segment int, before long, n long, doc_ids array<{kind}>, lengths array<long>, "
              "words binary, offsets binary, tops binary")
    (ordered.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, schema).write.parquet(folder))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document in no particular order: id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum is taken over the decoded
    ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(folder)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written part, so the running total over them stays small.
    parts = segments.groupBy("part").agg(F.sum("n").alias("n_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n_part").over(earlier), F.lit(0)).alias("base"))
    placed = segments.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("before"))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(simple8b.Packed(row["n"], np.frombuffer(row["words"], np.uint64),
                                                      np.frombuffer(row["offsets"], np.uint32),
                                                      np.frombuffer(row["tops"], np.uint8))).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n: e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"])

    return placed.select("start", "n", "doc_ids", "lengths", "words", "offsets", "tops").mapInArrow(
        unpack, f"id {kind}, start long, n_tokens long, ids_crc32 long")


def document_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all documents, each ended by id 0, and list the documents read back."""
    folder = run_folder(spark, "token_store")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_store(read_table(spark, data_dir, "documents"), path, folder, end_id=0)
    return read_token_store(spark, folder).withColumnRenamed("id", "doc_id")
