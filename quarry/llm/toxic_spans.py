"""Toxic spans and document scores from a linear-chain conditional random field.

Every sentence is a chain of words, each of them toxic or not. A word speaks through its own form and
its first letters; neighbours speak through the transitions between tags. Only documents carry labels,
so the words to learn from are labelled first: in a toxic document, those whose form or beginning is far
more common in toxic documents than in others. The chain is then fitted to these tags by its exact
likelihood, and the forward-backward probabilities of a document's words make up its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import BYTE_BASE, Words, mix, run_hashes, slices
from quarry.session import read_table, run_folder, write_and_reload

#: Beginnings of a word that count beside its whole form, in bytes (8 at most).
BEGINNINGS = (4, 5, 6, 7, 8)
#: Words of a longer sentence go into several chains; none is left out.
MAX_CHAIN = 256
MAX_FEATURES = 5_000
MIN_EVIDENCE = 8.0
#: A form or beginning marks a toxic word if it is ``MARKED_RATIO`` times more common in toxic documents, and so
#: in enough of them: their number times the logarithm of the ratio, its evidence, must reach ``MARKED_EVIDENCE``.
#: Features below ``MIN_EVIDENCE`` are left out of the model.
MARKED_RATIO = 12.0
MARKED_EVIDENCE = 18.0
MIN_TOXIC_DOCS = 3


class Chains:
    """Words (runs of letters, in small letters) of an Arrow text column, and the sentences they form.

    ``features`` has a row of hashes for each word; ``chain`` numbers its sentence, ``text`` its document.
    """

    def __init__(self, texts: pa.Array):
        found = Words(texts)
        data = found.data.copy()
        data[(data >= 65) & (data <= 90)] += 32
        accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
        data[accented] += 32
        letter = np.zeros(len(data) + 2, bool)
        letter[1:-1] = ((data >= 97) & (data <= 122)) | (data >= 0x80)
        edge = np.zeros(len(data) + 1, bool)
        edge[found.offsets] = True
        self.starts = np.flatnonzero(letter[1:-1] & (~letter[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(letter[1:-1] & (~letter[2:] | edge[1:])) + 1
        self.offsets, self.data = found.offsets, found.data
        self.text = np.searchsorted(found.offsets, self.starts, side="right") - 1

        stops = np.cumsum((data == 46) | (data == 33) | (data == 63) | (data == 10), dtype=np.int64)
        new = (np.diff(self.text, prepend=-1) != 0) | (np.diff(stops[self.starts], prepend=-1) != 0)
        begins = np.flatnonzero(new)
        place = np.arange(len(new)) - (begins[np.cumsum(new) - 1] if len(new) else 0)
        self.chain = np.cumsum(place % MAX_CHAIN == 0) - 1

        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))[data]
        self.features = np.empty((len(self.starts), len(BEGINNINGS) + 1), np.uint64)
        self.features[:, 0] = run_hashes(codes, self.starts, self.ends, BYTE_BASE)
        padded, size = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64), self.ends - self.starts
        begins = np.zeros(len(self.starts), np.uint64)
        for k in range(8):
            begins += np.where(k < size, padded[self.starts + k], np.uint64(0)) << np.uint64(8 * k)
            if k + 1 in BEGINNINGS:
                self.features[:, BEGINNINGS.index(k + 1) + 1] = mix(begins + np.uint64(k + 1))

    def character(self, at: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Place within its text of the character at each byte of ``at``."""
        before = np.append(0, np.cumsum((self.data & 0xC0) != 0x80))
        return before[at] - before[self.offsets[text]]


def looked_up(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each feature in the sorted array ``known``, and its length where it is not there."""
    at = np.searchsorted(known, features)
    return np.where(np.append(known, 0)[at] == features, at, len(known)) if len(known) else np.zeros(features.shape, np.int64)


def with_known(places: np.ndarray, chain: np.ndarray, unknown: int) -> np.ndarray:
    """Mask of the words whose sentence holds a known feature."""
    known = np.zeros(chain[-1] + 1 if len(chain) else 0, bool)
    known[chain[(places < unknown).any(axis=1)]] = True
    return known[chain]


def marginals(score: np.ndarray, chain: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward probabilities of a two-tag chain.

    ``score`` is the log-weight of the toxic tag of each word against the other tag, ``steps`` the 2 x 2
    log-weights of transitions. Returns each word's probability of being toxic, the 2 x 2 probabilities
    of its tag and the next one's (0 at a chain's end), and the log-partition of each chain.
    """
    n = len(score)
    if not n:
        return score, np.zeros((0, 2, 2)), np.zeros(0)
    begins = np.flatnonzero(np.diff(chain, prepend=-1))
    size = np.diff(begins, append=n)
    order = np.argsort(-size, kind="stable")
    begins, size = begins[order], size[order]
    running = np.searchsorted(-size, -np.arange(size[0]), side="left")  # chains longer than t words
    move = np.exp(steps)
    own = np.stack([np.ones(n), np.exp(np.clip(score, -50, 50))], axis=1)

    forward, scale = np.empty((n, 2)), np.empty(n)
    for t, m in enumerate(running):
        here = begins[:m] + t
        a = own[here] * (forward[here - 1] @ move if t else 1.0)
        scale[here] = a.sum(axis=1)
        forward[here] = a / scale[here, None]
    backward = np.ones((n, 2))
    for t in range(len(running) - 2, -1, -1):
        here = begins[: running[t + 1]] + t
        backward[here] = (own[here + 1] * backward[here + 1]) @ move.T / scale[here + 1, None]
    both = np.zeros((n, 2, 2))
    inner = np.flatnonzero(np.diff(chain) == 0)
    both[inner] = forward[inner, :, None] * move * ((own * backward)[inner + 1] / scale[inner + 1, None])[:, None, :]
    return forward[:, 1] * backward[:, 1], both, np.add.reduceat(np.log(scale), np.sort(begins))


@dataclass
class SpanModel:
    """Weights of a chain's features and transitions, and how a document's score follows from its words.

    The last of ``weights`` belongs to all words.
    """

    known: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    base: float = 0.0
    by_count: float = 0.0
    by_peak: float = 0.0

    def tag(self, chains: Chains) -> np.ndarray:
        """Probability of being toxic for each word; 0 in sentences without a known feature."""
        places = looked_up(chains.features, self.known)
        kept = with_known(places, chains.chain, len(self.known))
        toxic = np.zeros(len(kept))
        score = np.append(self.weights[:-1], 0.0)[places[kept]].sum(axis=1) + self.weights[-1]
        toxic[kept] = marginals(score, chains.chain[kept], self.steps)[0]
        return toxic

    def summed(self, chains: Chains, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithm of the expected number of toxic words, and the greatest probability, of each text."""
        n = len(chains.offsets) - 1
        peak = np.zeros(n)
        np.maximum.at(peak, chains.text, toxic)
        return np.log1p(np.bincount(chains.text, toxic, n)), peak

    def score(self, count: np.ndarray, peak: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + self.by_count * count + self.by_peak * peak)))


def marked_features(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features that tell toxic documents from others, sorted, and which of them mark a toxic word.

    At most ``MAX_FEATURES`` are returned, those with the greatest difference between documents first.
    """
    def count(batches):
        for part in slices(batches):
            chains, toxic = Chains(part.column("text")), part.column("label").to_numpy()
            feature, text = chains.features.ravel(), np.repeat(chains.text, chains.features.shape[1])
            order = np.lexsort((text, feature))
            feature, text = feature[order], text[order]
            once = (np.diff(feature, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0)
            feature, bad = feature[once], toxic[text[once]]
            new = np.flatnonzero(np.diff(feature, prepend=0) != 0) if len(feature) else np.zeros(0, np.int64)
            if len(new):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(feature[new].astype(np.int64)), pa.array(np.add.reduceat(bad, new).astype(np.int64)),
                     pa.array(np.diff(new, append=len(feature)))], ["feature", "toxic", "n"])

    docs = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    bad, good = docs.get(1, 0), docs.get(0, 0)
    if not bad or not good:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    ratio = (F.col("toxic") / bad) / ((F.col("n") - F.col("toxic") + 0.5) / good)
    best = labelled.mapInArrow(count, "feature long, toxic long, n long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(F.col("toxic") >= MIN_TOXIC_DOCS).withColumn("ratio", ratio)
    best = best.withColumn("evidence", F.col("toxic") * F.log("ratio")).where((F.col("ratio") > 3) & (F.col("evidence") >= MIN_EVIDENCE))
    best = best.orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).collect()
    known = np.array([r.feature for r in best], np.int64).astype(np.uint64)
    order = np.argsort(known)
    return known[order], np.array([r.ratio >= MARKED_RATIO and r.evidence >= MARKED_EVIDENCE for r in best], bool)[order]


def fit_chain(labelled: DataFrame, passes: int = 40, rate: float = 0.5, penalty: float = 0.01) -> SpanModel:
    """Fit the chain on documents (text, label 0 or 1): ``passes`` steps of Adam over the whole table.

    Tasks sum the gradient of the likelihood over their documents, so only vectors of the model's
    size reach the driver.
    """
    spark = labelled.sparkSession
    known, marks = marked_features(labelled)
    size = len(known) + 1
    params = np.append(np.zeros(size), [0.0] * 4)
    params[size - 1] = -3.0
    if not len(known):
        return SpanModel(known, params[:size], np.zeros((2, 2)))

    def tagged(batches):
        """Places of features, tags and chain numbers of all sentences that hold a known feature."""
        for part in slices(batches):
            chains, toxic = Chains(part.column("text")), part.column("label").to_numpy()
            places = looked_up(chains.features, known)
            tag = np.append(marks, False)[places].any(axis=1) & (toxic[chains.text] == 1)
            kept = with_known(places, chains.chain, len(known))
            if kept.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[kept].tobytes()], pa.binary()) for x in (places.astype("<i4"), tag.astype("<i1"), chains.chain.astype("<i4"))],
                    ["places", "tags", "chain"])

    words = write_and_reload(labelled.mapInArrow(tagged, "places binary, tags binary, chain binary"), f"{run_folder(spark, 'toxic_spans')}/words")

    def gradient(params: np.ndarray) -> np.ndarray:
        def over(batches):
            total = np.zeros(len(params))
            w, steps = np.append(params[: size - 1], 0.0), params[size:].reshape(2, 2)
            for batch in batches:
                for row in batch.to_pylist():
                    places = np.frombuffer(row["places"], "<i4").reshape(-1, len(BEGINNINGS) + 1)
                    tag, chain = np.frombuffer(row["tags"], "<i1").astype(np.int64), np.frombuffer(row["chain"], "<i4")
                    toxic, both = marginals(w[places].sum(axis=1) + params[size - 1], chain, steps)[:2]
                    off = tag - toxic
                    total[: size - 1] += np.bincount(places.ravel(), np.repeat(off, places.shape[1]), size)[:-1]
                    total[size - 1] += off.sum()
                    inner = np.flatnonzero(np.diff(chain) == 0)
                    total[size:] += np.bincount(2 * tag[inner] + tag[inner + 1], minlength=4) - both.sum(axis=0).ravel()
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        return np.sum([np.frombuffer(r.total) for r in words.mapInArrow(over, "total binary").collect()], axis=0)

    mean, spread = np.zeros(len(params)), np.zeros(len(params))
    for step in range(1, passes + 1):
        g = gradient(params) - penalty * params
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        params = params + rate / np.sqrt(step) * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return SpanModel(known, params[:size], params[size:].reshape(2, 2))


def fit_spans(labelled: DataFrame) -> SpanModel:
    """Fit the chain on three quarters of the documents (id, text, label) and the score on the others.

    Without documents of both labels the score is the same for all: 1 if all known ones are toxic, else 0.
    """
    part = F.pmod(F.xxhash64(F.lit("score"), "id"), F.lit(4))
    model = fit_chain(labelled.where(part > 0))

    def sums(batches):
        for rows in slices(batches):
            chains = Chains(rows.column("text"))
            count, peak = model.summed(chains, model.tag(chains))
            yield pa.RecordBatch.from_arrays([pa.array(count), pa.array(peak), rows.column("label")], ["count", "peak", "label"])

    seen = write_and_reload(labelled.where(part == 0).mapInArrow(sums, "count double, peak double, label int"),
                            f"{run_folder(labelled.sparkSession, 'toxic_spans')}/sums")
    labels = {r.label for r in labelled.select("label").distinct().collect()}
    if len(labels) < 2 or seen.select("label").distinct().count() < 2:
        model.base = 40.0 if labels == {1} else -5.0
        model.by_count = 0.0 if len(labels) < 2 else 10.0
        return model
    fitted = LogisticRegression(regParam=1e-3).fit(
        seen.select(F.col("label").cast("double").alias("label"), array_to_vector(F.array("count", "peak")).alias("features")))
    model.base, (model.by_count, model.by_peak) = float(fitted.intercept), (float(x) for x in fitted.coefficients)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, max_training_rows: int = 8_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a chain learnt from ``labels`` (id, toxic 0 or 1), and say where it offends.

    Documents whose id's CRC-32 is a multiple of 5 are held out of training. Of the others, at
    most ``max_training_rows`` labelled ones are learnt from, chosen by a hash of the id. Only the
    text is scored, all of it. Columns: the id, held_out, score (0 to 1), predicted (1 from ``threshold`` on) and
    spans: first character, character after the last and greatest probability of each stretch of
    words that are more likely toxic than not. Null and blank texts are scored as texts without toxic words,
    null labels are ignored, repeated rows and null ids give a row each, an empty table gives no rows,
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("label"))
    known = known.where(F.crc32(F.col("id").cast("string")) % 5 != 0).dropDuplicates(["id"])
    known = known.orderBy(F.xxhash64("id"), "id").limit(max_training_rows)
    labelled = write_and_reload(rows.join(F.broadcast(known), "id").repartition(16, "id"),
                                f"{run_folder(docs.sparkSession, 'toxic_spans')}/labelled")
    model = fit_spans(labelled)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    def score(batches):
        for part in slices(batches):
            chains = Chains(part.column("text"))
            toxic = model.tag(chains)
            hit = np.flatnonzero(toxic >= 0.5)
            new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(chains.chain[hit], prepend=-1) != 0))
            last = np.append(new[1:], len(hit)) - 1 if len(new) else new
            text = chains.text[hit[new]]
            starts, ends = chains.character(chains.starts[hit[new]], text), chains.character(chains.ends[hit[last]], text)
            peak = np.maximum.reduceat(toxic[hit], new) if len(new) else np.zeros(0)
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends), pa.array(peak)], ["start", "end", "probability"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(model.score(*model.summed(chains, toxic))), pa.ListArray.from_arrays(pa.array(bounds), spans).cast(spans_type)],
                ["id", "score", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, score double, spans array<struct<start:long,end:long,probability:double>>")
    return scored.select(
        F.col("id").alias(id_col), F.coalesce(F.crc32(F.col("id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores and toxic spans of all documents."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
