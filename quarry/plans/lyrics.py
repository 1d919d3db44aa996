"""Song lyrics jobs: sentinel clean-up, text cleaning, spelling, tokens, stems, term counts, TF-IDF.

Inputs: ``lyrics`` (year-end chart songs with multi-line lyrics; sentinel texts such as
'NA' or 'Instrumental' mean no lyrics) and ``lexicon`` (known lower-case words with a
stop-word flag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import clean_text
from quarry.operators import text as T
from quarry.operators.sampling import seeded_rank
from quarry.session import checked_broadcast, read_table, run_folder, write_and_reload

MIN_YEAR, MAX_YEAR = 1965, 1975


def _lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lyrics")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def lyrics_sentinel_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: instrumental flag and lyrics with sentinel values ('NA', 'Instrumental', blank) unset."""
    inst, present = T.sentinel_flags(F.col("lyrics"))
    return _lyrics(spark, data_dir).select("id", inst.alias("instrumental"), present.alias("lyrics"))


def lyrics_clean_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag instrumentals, unset sentinels, store cleaned text beside each song; report unchanged ids.

    The flag is computed from the original text before it is unset. The new snapshot is
    the lyrics table with the three fields set by id.
    """
    out = out_dir or run_folder(spark, "lyrics_clean_store")
    src = _lyrics(spark, data_dir)
    inst, present = T.sentinel_flags(F.col("lyrics"))
    updated = src.withColumn("instrumental", inst).withColumn("_orig", F.col("lyrics")) \
        .withColumn("lyrics", present).withColumn("lyrics_clean", clean_text(F.col("lyrics")))
    snap = write_and_reload(updated.drop("_orig"), f"{out}/lyrics")
    unchanged = updated.where(F.col("_orig").isNull() & F.col("lyrics").isNull() & ~F.col("instrumental"))
    unchanged.select("id").write.mode("overwrite").parquet(f"{out}/not_modified")
    return snap.select("id", "instrumental", "lyrics", "lyrics_clean")


def lyrics_year_range_scan(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR,
                           sample_size: int | None = None, seed: int = 42) -> DataFrame:
    """Ids and lyrics for years in [min_year, max_year] where text exists; optionally an exact-size sample."""
    rows = _lyrics(spark, data_dir).where(F.col("year").between(min_year, max_year) & F.col("lyrics").isNotNull()) \
        .select("id", "year", "lyrics")
    if sample_size is None:
        return rows
    return seeded_rank(rows, [], ["id"], seed).where(F.col("_rank") <= sample_size).select("id", "year", "lyrics")


def song_field_lookup(spark: SparkSession, data_dir: str, ids) -> DataFrame:
    """Song, artist and year for the requested ids (a list or a one-column DataFrame of ids).

    Unknown ids give no row and an id requested twice gives one row; the request is a
    semi join, so the request list may be as large as the catalogue.
    """
    songs = _lyrics(spark, data_dir)
    req = ids if isinstance(ids, DataFrame) else spark.createDataFrame([(i,) for i in ids], "id string")
    req = req.select(F.col(req.columns[0]).cast("string").alias("id"))
    return songs.join(req, "id", "left_semi").select("id", "song", "artist", "year")


def lyrics_pattern_filter(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR,
                          pattern: str = "(?i)freedom|justice", substring: str | None = None) -> DataFrame:
    """Songs in the year range whose lyrics match ``pattern`` (and contain ``substring``), with match counts."""
    df = _lyrics(spark, data_dir).where(F.col("year").between(min_year, max_year) & F.col("lyrics").isNotNull()
                                        & F.col("lyrics").rlike(pattern))
    if substring is not None:
        df = df.where(F.col("lyrics").contains(substring))
    return df.select("id", "year", F.regexp_count("lyrics", F.lit(pattern)).cast("int").alias("n_matches"))


def lyric_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyrics without number-led words, extra white space and ASCII punctuation."""
    return _lyrics(spark, data_dir).where(F.col("lyrics").isNotNull()).select(
        "id", clean_text(F.col("lyrics")).alias("clean"))


def lyric_spell_correct(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Unknown words replaced by the nearest lexicon word (dropped g restored first), or dropped.

    Work runs on distinct unknown words only; the corrections join back by word.
    """
    songs = _lyrics(spark, data_dir).where(F.col("lyrics").isNotNull())
    words = T.explode_words(songs, "id", F.col("lyrics")).withColumn("lw", F.lower("word"))
    lex = _lexicon(spark, data_dir).select("word").distinct()
    known = lex.unionByName(spark.createDataFrame([(w,) for w in T.KNOWN_EXCEPTIONS], "word string")).distinct()
    known_b = checked_broadcast(known, T.MAX_LEXICON_ROWS)
    unknown = words.select(F.col("lw").alias("word")).distinct().join(known_b, "word", "left_anti")
    g_fix = (unknown.where(F.col("word").endswith("in"))
             .withColumn("_g", F.concat("word", F.lit("g")))
             .join(known_b.withColumnRenamed("word", "_g"), "_g", "left_semi")
             .select("word", F.col("_g").alias("fix")))
    rest = unknown.join(g_fix, "word", "left_anti")
    near = T.nearest_lexicon_words(rest, lex, max_distance).select("word", F.col("best").alias("fix"))
    fixes = g_fix.unionByName(near)
    # Unknown words with no fix map to null and are dropped.
    mapping = unknown.join(fixes, "word", "left").withColumnRenamed("word", "lw").withColumn("_unknown", F.lit(True))
    w2 = words.join(mapping, "lw", "left").withColumn(
        "out", F.when(F.col("_unknown").isNull(), F.col("word")).otherwise(F.col("fix"))).where(F.col("out").isNotNull())
    lists = w2.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("position", "out"))).alias("_w"))
    corrected = lists.select("id", F.concat_ws(" ", F.transform("_w", lambda s: s["out"])).alias("corrected"))
    return songs.select("id").join(corrected, "id", "left").select(
        "id", F.coalesce("corrected", F.lit("")).alias("corrected"))


def _present_docs(spark: SparkSession, data_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    inst, present = T.sentinel_flags(F.col("lyrics"))
    df = _lyrics(spark, data_dir).withColumn("lyrics", present).where(F.col("lyrics").isNotNull())
    if years is not None:
        df = df.where(F.col("year").between(*years))
    return df


def lyric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased content tokens per song in text order (no stop words, no tokens of length <= 2)."""
    docs = _present_docs(spark, data_dir)
    toks = T.content_tokens(docs, "id", F.col("lyrics"), _lexicon(spark, data_dir))
    return T.token_lists(toks, "id", docs)


def lyric_stems(spark: SparkSession, data_dir: str, mapping: DataFrame | None = None) -> DataFrame:
    """(id, position, token, stem): 'in' stripped from tokens of 5+ characters, or a supplied (token, lemma) table."""
    docs = _lyrics(spark, data_dir).where(F.col("lyrics").isNotNull())
    toks = T.content_tokens(docs, "id", F.col("lyrics"), _lexicon(spark, data_dir))
    rule = F.when((F.length("token") >= 5) & F.col("token").endswith("in"),
                  F.expr("substring(token, 1, length(token) - 2)")).otherwise(F.col("token"))
    out = toks.withColumn("stem", rule)
    if mapping is not None:
        m = mapping.select(F.col("token"), F.col("lemma"))
        out = out.join(m, "token", "left").withColumn("stem", F.coalesce("lemma", "stem")).drop("lemma")
    return out.select("id", "position", "token", "stem")


def corpus_counts(spark: SparkSession, data_dir: str, ngram: int = 1, max_df: float = 0.25,
                  max_features: int = 750) -> tuple[DataFrame, DataFrame, int]:
    """(counts (id, term, count), vocabulary, number of documents) of the 1965-1975 lyrics corpus."""
    docs = _present_docs(spark, data_dir, (MIN_YEAR, MAX_YEAR))
    n_docs = docs.count()
    toks = T.content_tokens(docs, "id", F.col("lyrics"), _lexicon(spark, data_dir))
    counts, vocab = T.term_counts(T.ngram_terms(toks, "id", ngram), "id", n_docs, max_df, max_features)
    return counts, vocab, n_docs


def lyric_term_counts(spark: SparkSession, data_dir: str, ngram: int = 1) -> DataFrame:
    """(id, term, count) over the frequent-term vocabulary (terms in at most 25% of songs, top 750)."""
    counts, _, _ = corpus_counts(spark, data_dir, ngram)
    return counts.select("id", "term", F.col("count").cast("bigint"))


def corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, vocab, n_docs = corpus_counts(spark, data_dir)
    return T.tfidf(counts, vocab, "id", n_docs)


def lyric_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, term, weight): unit-length TF-IDF per song over the frequent-term vocabulary."""
    return corpus_tfidf(spark, data_dir)


# --- reference SQL (DuckDB dialect, tables as views named like the inputs) ------------------

LYRICS_SENTINEL_CLEANUP_SQL = """
SELECT id,
       coalesce(starts_with(lower(trim(lyrics)), 'instrumental'), false) AS instrumental,
       CASE WHEN lower(trim(lyrics)) IN ('na', 'instrumental', '') THEN NULL ELSE lyrics END AS lyrics
FROM lyrics
"""

LYRICS_YEAR_RANGE_SCAN_SQL = """
SELECT id, year, lyrics FROM lyrics WHERE year BETWEEN 1965 AND 1975 AND lyrics IS NOT NULL
"""
