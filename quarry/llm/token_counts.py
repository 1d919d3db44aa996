"""Token counts of documents by table lookup, without moving a single word between executors.

Two tiers answer for a word's length in tokens: a broadcast table of frequent words, and a
cache in each Python worker that encodes the rest once. The frequent words are the
tokenizer's own vocabulary, whose entries were chosen by frequency, so the table needs no
pass over the corpus and can never outgrow the vocabulary.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import slices, worker_state
from quarry.llm.tokens import PieceCache, PieceEncoder, read_tokenizer
from quarry.session import read_table


def vocabulary_lengths(definition: str) -> dict[str, int]:
    """Length in tokens of each vocabulary entry that is a whole word, as ``PieceEncoder`` cuts them."""
    encoder = PieceEncoder(definition)
    vocabulary = json.loads(definition)["model"]["vocab"]
    if encoder.keeps_blanks:
        words = {t[1:] for t in vocabulary if t[:1] == encoder.letters[32]}
    else:
        words = {t.removesuffix("</w>") for t in vocabulary if t.endswith("</w>")}
    plain = {w for w in words if w.isascii() and w.isalnum()}
    return {w: len(encoder.piece(w)) for w in plain}


class TokenLengths:
    """Counts tokens: frequent words from the broadcast table, others from the worker's cache."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.encoder = PieceEncoder(definition)
        self.known = PieceCache(lambda p: len(self.encoder.piece(p)), frequent)

    def count(self, texts: pa.Array) -> list[int]:
        self.known.trim()
        encoder, find = self.encoder, self.known.__getitem__
        lead = int(encoder.keeps_blanks)  # the line feed put before the text
        return [len(encoder.whole(text)) if odd else sum(map(find, encoder.split(text))) - lead
                for odd, text in zip(encoder.odd(texts), texts.to_pylist())]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it is longer than ``limit`` tokens.

    Counts are those of the ``tokenizers`` library without added special tokens; special
    strings inside a text count as the library reads them. Null texts count as empty, repeated
    rows and null ids give a row each, an empty table gives no rows, other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    definition = read_tokenizer(tokenizer_path)
    shared = context.broadcast((definition, vocabulary_lengths(definition)))
    key = ("lengths", os.path.basename(tokenizer_path), len(definition))

    def count(batches):
        state = worker_state()
        if key not in state:
            state[key] = TokenLengths(*shared.value)
        for part in slices(batches, "text"):
            n_tokens = state[key].count(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), pa.array(n_tokens, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return source.mapInArrow(count, schema).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the byte-level vocabulary; marks those over 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
