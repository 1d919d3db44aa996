"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Every distinct run of five words (a shingle) of a text sends a Poisson process of arrivals, at a
rate that grows with how often it occurs, to random places of the signature; each place keeps its
earliest arrival. A shingle stops as soon as its next arrival comes later than all that are kept.
Two texts agree in a place with the probability Jaccard similarity of their weighted shingles.
A second signature gives every shingle the same rate, as a passage that one text repeats more often
than the other must not part them. Texts that agree in a whole band of places of either signature
are candidates, and the exact Jaccard similarity of their shingle sets decides.

Groups of near copies may be huge, so members of a bucket are first compared with two of them
only. Buckets that still hold unlinked texts after that compare them across groups, in blocks of
bounded size, so no link between groups is lost. There each row brings a sample of its shingle set,
all of it unless the text is long, which settles nearly every pair on the spot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filters import may_hold, member_bits
from quarry.llm.texts import Words, mix, slices, window_hashes
from quarry.operators.components import connected_components
from quarry.session import read_table, run_folder, write_and_reload

SHINGLE = 5
BANDS = 20
ROWS = 5
PLACES = BANDS * ROWS
BLOCK_ROWS = 4_000
SAMPLE = 512
_LOW48 = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: text index, 48-bit hash and number of occurrences, sorted.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = Words(texts)
    hashes = words.hashes()
    first, text = words.windows(SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    own = [window_hashes(hashes, first, SHINGLE)]
    own += [window_hashes(hashes, words.bounds[[i]], int(words.counts[i])) for i in short]
    text = np.concatenate([text, short]).astype(np.uint64)
    keys, counts = np.unique(text << np.uint64(48) | np.concatenate(own) & _LOW48, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & _LOW48, counts


def signatures(text: np.ndarray, shingles: np.ndarray, rate: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash signatures (n x PLACES) of texts with the given shingles and their rates."""
    earliest = np.full(n * PLACES, np.inf)
    winner = np.zeros(n * PLACES, np.uint64)
    seed, time = mix(shingles + np.uint64(1)), np.zeros(len(shingles))
    arrival = 0
    while len(seed):
        arrival += 1
        draw = mix(seed + np.uint64(arrival * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)) / rate
        place = text * PLACES + (mix(draw) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        winner[place[won]] = seed[won]
        go_on = time < earliest.reshape(n, PLACES).max(axis=1)[text]
        seed, rate, time, text = seed[go_on], rate[go_on], time[go_on], text[go_on]
    return winner.reshape(n, PLACES)


def both_signatures(text: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Signatures (n x 2 x PLACES) in which repeats weigh 1 + ln(count), and in which they do not count.

    The two are equal for texts that repeat no shingle.
    """
    both = np.repeat(signatures(text, shingles, 1 + np.log(counts), n)[:, None], 2, axis=1)
    repeats = np.bincount(text, counts > 1, n) > 0
    of_these = repeats[text]
    place = np.cumsum(repeats) - 1
    both[repeats, 1] = signatures(place[text[of_these]], shingles[of_these], np.ones(of_these.sum()), int(repeats.sum()))
    return both


def _sketch(batches):
    """id, digest of the shingle set, number of shingles, one byte per place, and the band keys of both signatures."""
    for part in slices(batches):
        text, shingles, counts = shingle_sets(part.column("text"))
        n = part.num_rows
        signature = both_signatures(text, shingles, counts, n)
        bands = np.zeros((n, 2, BANDS), np.uint64)
        for row in range(ROWS):
            bands = mix(bands * np.uint64(31) + signature[:, :, row::ROWS])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        size = np.bincount(text, minlength=n)
        digest = np.zeros((n, 2), np.uint64)
        for k in range(2):
            np.add.at(digest[:, k], text, mix(shingles + np.uint64(k * 77 + 5)))
        has = size > 0
        yield pa.RecordBatch.from_arrays(
            [part.column("id").filter(pa.array(has)), pa.array([d.tobytes() for d in digest[has]], pa.binary()),
             pa.array(size[has], pa.int64()),
             pa.array([s.tobytes() for s in (signature[has] & np.uint64(255)).astype(np.uint8)], pa.binary()),
             pa.array(list(bands[has].reshape(-1, 2 * BANDS).astype(np.int64)), pa.list_(pa.int64()))],
            ["id", "digest", "size", "marks", "bands"])


def _least_agreement(similarity: float) -> float:
    """Places in which similar texts agree at least: their mean less 4.5 standard deviations."""
    return PLACES * similarity - 4.5 * np.sqrt(PLACES * similarity * (1 - similarity))


def agree_enough(marks: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Which rows agree in enough places of either signature."""
    same = (marks == others).reshape(len(others), others.shape[1] // PLACES, PLACES).sum(axis=2)
    return (same >= _least_agreement(similarity)).any(axis=1)


def _plausible(similarity: float):
    """Keep pairs of which either signature agrees often enough."""
    def keep(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 2 * PLACES) for c in ("marks_a", "marks_b"))
            yield batch.filter(pa.array(agree_enough(a, b, similarity))).select(["a", "b"])
    return keep


def may_be_similar(sample: np.ndarray, others: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the other samples may belong to a text similar to that of ``sample``.

    A sample holds the ``SAMPLE`` least shingle hashes of a text, sorted. Two samples are compared up
    to where both are complete. For texts with fewer shingles that is the similarity itself;
    for longer ones, pairs pass down to 4.5 standard deviations below the wanted similarity.
    """
    last = np.iinfo(np.uint32).max
    sizes = np.array([len(other) for other in others])
    text, hashes = np.repeat(np.arange(len(others)), sizes), np.concatenate(others)
    ends = np.array([other[-1] if len(other) == SAMPLE else last for other in others], np.uint32)
    reach = np.minimum(ends, sample[-1] if len(sample) == SAMPLE else last).astype(np.uint32)
    complete = hashes <= reach[text]
    found = complete & (sample[np.minimum(np.searchsorted(sample, hashes), len(sample) - 1)] == hashes)
    shared = np.bincount(text, found, len(others))
    union = np.searchsorted(sample, reach, side="right") + np.bincount(text, complete, len(others)) - shared
    margin = np.where(reach < last, 4.5 * np.sqrt(similarity * (1 - similarity) / np.maximum(union, 1)), 0)
    return shared >= (similarity - margin) * union


def pairs_across(component: np.ndarray, block: np.ndarray, size: np.ndarray, marks: np.ndarray, samples: list[np.ndarray],
                 band: int, similarity: float, bands: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Plausible pairs of rows from different components, where two blocks meet from different blocks.

    With the rows' band keys ``bands`` (rows x signatures x BANDS), a pair that shares a key of an
    earlier band than this one is left to that key's bucket.

    Components are taken from small to large, each against the rows after it, so one large
    component costs no more than its number of rows for each row outside it.
    """
    _, group, count = np.unique(component, return_inverse=True, return_counts=True)
    order = np.lexsort((group, count[group]))
    group, block, size, marks = group[order], block[order], size[order], marks[order]
    ends = np.searchsorted(np.cumsum(np.diff(group, prepend=group[:1]) != 0), np.arange(len(count)), side="right")
    two_blocks, found = block.min() != block.max(), []
    for row, end in enumerate(np.repeat(ends, np.diff(ends, prepend=0)).tolist()):
        near = np.minimum(size[end:], size[row]) >= similarity * np.maximum(size[end:], size[row])
        if two_blocks:
            near &= block[end:] != block[row]
        later = end + np.flatnonzero(near)
        later = order[later[agree_enough(marks[row], marks[later], similarity)]]
        if bands is not None:
            own, theirs = bands[order[row], :, :band], bands[later, :, :band]
            later = later[~(theirs[:, :, None] == own).any(axis=(1, 2, 3))]
        if len(later):
            similar = may_be_similar(samples[order[row]], [samples[x] for x in later], similarity)
            found += [(int(order[row]), int(x)) for x in later[similar]]
    return found


def _similar_across(similarity: float):
    """Plausible pairs of every cell (bucket and pair of blocks) in a group of cells."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending"), ("id", "ascending")])
        ids, key, low, high, component, block, size, band = (
            table.column(c).to_numpy() for c in ("id", "key", "low", "high", "component", "block", "size", "band"))
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, 2 * PLACES)
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, 2, BANDS)
        samples = [np.frombuffer(s, np.uint32) for s in table.column("sample").to_pylist()]
        new = (np.diff(key, prepend=key[0] - 1) != 0) | (np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0)
        starts, found = np.flatnonzero(new), []
        for a, b in zip(starts, np.append(starts[1:], len(ids))):
            if b - a > 1 and (low[a] == high[a] or block[a:b].min() != block[a:b].max()):
                found += [(ids[a + x], ids[a + y]) for x, y in
                          pairs_across(component[a:b], block[a:b], size[a:b], marks[a:b], samples[a:b], int(band[a]), similarity,
                                        bands[a:b])]
        return pa.table([pa.array([max(p) for p in found], pa.int64()), pa.array([min(p) for p in found], pa.int64())], ["a", "b"])
    return compare


def _similar(least: float):
    def keep(batches):
        for batch in batches:
            good = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                good.append(shared >= least * (len(a) + len(b) - shared))
            yield batch.filter(pa.array(good, pa.bool_())).select(["a", "b"])
    return keep


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of each document: columns id, class_id (the least id in it), class_size, kept.

    A class joins documents linked by a similarity of at least ``similarity``; ``kept`` marks the
    document of least id. Null, empty and blank texts are classes of their own. Ids must be
    numbers and tell documents apart; rows that repeat an id are one document, rows without an
    id are left out. An empty table gives no rows, other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near_dedup")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = write_and_reload(texts.mapInArrow(
        _sketch, "id long, digest binary, size long, marks binary, bands array<long>"), f"{folder}/sketches")

    compare = _similar_across(similarity)
    # Equal shingle sets are one text from here on.
    least = sketches.groupBy("digest", "size").agg(F.min("id").alias("text_id"))
    members = write_and_reload(sketches.select("id", "digest", "size").join(least, ["digest", "size"]).select(
        "id", "text_id").distinct(), f"{folder}/members")
    single = members.where("id = text_id").select("id")
    distinct = sketches.join(single, "id").dropDuplicates(["id"])
    # A band has the same key in both signatures where they agree.
    keys = distinct.select("id", F.posexplode("bands").alias("band", "key")).select(
        "id", (F.col("band") % BANDS).alias("band"), "key").distinct()
    centres = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    buckets = write_and_reload(keys.join(centres, "key"), f"{folder}/buckets")
    marks = distinct.select("id", "size", "marks", "bands")

    def shingles_of(ids: DataFrame, name: str, pack) -> DataFrame:
        """The packed shingle set of each text in ``ids``, stored."""
        wanted = write_and_reload(ids.distinct(), f"{folder}/{name}_ids")
        bits = spark.sparkContext.broadcast(member_bits(wanted, "id"))

        def shingle_rows(batches):
            for batch in batches:
                chosen = batch.filter(pa.array(may_hold(bits.value, batch.column("id").to_numpy())))
                for part in slices([chosen]):
                    text, shingles, _ = shingle_sets(part.column("text"))
                    ends = np.searchsorted(text, np.arange(part.num_rows + 1))
                    sets = [pack(shingles[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

        return write_and_reload(texts.mapInArrow(shingle_rows, "id long, shingles binary").join(wanted, "id").dropDuplicates(["id"]),
                                f"{folder}/{name}_sets")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """Those of the plausible pairs (a, b) whose texts are similar, stored."""
        close = write_and_reload(pairs, f"{folder}/{name}_close")
        sets = shingles_of(close.select(F.col("a").alias("id")).union(close.select("b")), name, lambda shingles: shingles)
        a, b = (sets.select(F.col("id").alias(f"id_{side}"), F.col("shingles").alias(f"set_{side}")) for side in "ab")
        checked = close.join(a, F.col("a") == F.col("id_a")).join(b, F.col("b") == F.col("id_b"))
        return write_and_reload(checked.select("a", "b", "set_a", "set_b").mapInArrow(
            _similar(similarity), "a long, b long"), f"{folder}/{name}_links")

    a, b = (marks.select(*[F.col(c).alias(f"{c}_{side}") for c in marks.columns]) for side in "ab")
    stars = buckets.where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).union(
        buckets.where("id < last").select("last", "id")).distinct()
    stars = stars.join(a, F.col("a") == F.col("id_a")).join(b, F.col("b") == F.col("id_b")).where(
        F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b"))
    first = linked(stars.select("a", "b", "marks_a", "marks_b").mapInArrow(_plausible(similarity), "a long, b long"), "first")
    groups = connected_components(first, f"{folder}/first_groups")
    placed = buckets.join(groups, F.col("id") == F.col("node"), "left").select(
        "band", "key", "id", "first", "last", F.coalesce("component", "id").alias("component"))
    # Members were compared with their bucket's first and last already; what is open lies between the others.
    others = placed.where("id != first and id != last")
    open_keys = others.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                          F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("least < most")
    open_rows = write_and_reload(others.join(open_keys, "key").select("band", "key", "id", "component", "blocks"), f"{folder}/open")
    samples = shingles_of(open_rows.select("id"), "open", lambda shingles: (shingles[:SAMPLE] >> np.uint64(16)).astype(np.uint32))
    cells = open_rows.join(marks, "id").join(samples.withColumnRenamed("shingles", "sample"), "id").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("band", "key", "id", "component", "size", "marks", "bands", "sample", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
    groups_of_cells = 1 + open_rows.count() // BLOCK_ROWS
    across = cells.withColumn("group", F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups_of_cells))).groupBy("group").applyInArrow(
        lambda table: compare(table.drop_columns(["group"])), "a long, b long").distinct()
    links = first.unionByName(linked(across, "across"))

    classes = connected_components(links, f"{folder}/classes")
    known = members.join(classes, F.col("text_id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "text_id").alias("class_id"))
    sizes = known.groupBy("class_id").agg(F.count("*").alias("class_size"))
    known = known.join(sizes, "class_id")
    every = texts.select("id").distinct()
    return every.join(known, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.coalesce("class_id", "id") == F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents at a similarity of 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
