"""Text operators on long-format tokens: (doc id, position, token) rows.

Documents are cleaned and split with JVM string functions, then exploded to one row per
token. Stop-word and lexicon lookups are joins with the word list (a bounded dimension,
broadcast after a size check), term statistics are aggregates, and only the outputs that
need an ordered token list regroup by document (bounded by one document's length).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import clean_text
from quarry.session import checked_broadcast

# Extra words dropped from lyric tokens besides the lexicon's stop words.
EXTRA_STOP_WORDS = ["gonna", "wanna", "whews", "dint", "said", "ooh", "ill", "ive", "vie", "hey", "huh",
                    "gon", "got", "yeah", "whoa", "instrumental", "interlude", "miscellaneous"]
# Contractions written without apostrophes that count as known words.
KNOWN_EXCEPTIONS = ["im", "ive", "aint", "dont", "youre"]
SENTINELS = ["na", "instrumental", ""]
MAX_LEXICON_ROWS = 2_000_000


def sentinel_flags(lyrics: Column) -> tuple[Column, Column]:
    """(instrumental flag, lyrics with sentinel values turned into null)."""
    norm = F.lower(F.trim(lyrics))
    instrumental = F.coalesce(norm.startswith("instrumental"), F.lit(False))
    present = F.when(norm.isin(*SENTINELS), F.lit(None).cast("string")).otherwise(lyrics)
    return instrumental, present


def explode_words(df: DataFrame, id_col: str, text: Column) -> DataFrame:
    """(id, position, word) for the words of the cleaned text split on single spaces."""
    words = F.split(clean_text(text), " ")
    return (df.select(F.col(id_col), F.posexplode(words).alias("position", "word"))
            .where(F.col("word") != ""))


def stop_words(lexicon: DataFrame) -> DataFrame:
    """The lexicon's stop words plus the extra lyric filler words, one row per word."""
    extra = lexicon.sparkSession.createDataFrame([(w,) for w in EXTRA_STOP_WORDS], "word string")
    return lexicon.where(F.col("stop")).select("word").unionByName(extra).distinct()


def content_tokens(df: DataFrame, id_col: str, text: Column, lexicon: DataFrame) -> DataFrame:
    """(id, position, token): lower-cased words without stop words and tokens of length <= 2.

    ``position`` is the index in the filtered token list of the document.
    """
    w = explode_words(df, id_col, text).withColumn("token", F.lower("word"))
    stops = checked_broadcast(stop_words(lexicon), MAX_LEXICON_ROWS)
    kept = (w.where(F.length("token") > 2)
            .join(stops.withColumnRenamed("word", "token"), "token", "left_anti"))
    order = Window.partitionBy(id_col).orderBy("position")
    return kept.select(id_col, "position", "token").withColumn(
        "position", (F.row_number().over(order) - 1).cast("int"))


def token_lists(tokens: DataFrame, id_col: str, docs: DataFrame | None = None) -> DataFrame:
    """(id, tokens array) in text order; documents in ``docs`` without tokens get an empty list."""
    lists = tokens.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("position", "token"))).alias("_t")).select(
        id_col, F.transform("_t", lambda s: s["token"]).alias("tokens"))
    if docs is None:
        return lists
    return docs.select(id_col).join(lists, id_col, "left").select(
        id_col, F.coalesce(F.col("tokens"), F.array().cast("array<string>")).alias("tokens"))


def ngram_terms(tokens: DataFrame, id_col: str, n_max: int) -> DataFrame:
    """(id, term) rows for n-grams of 1..n_max consecutive tokens (joined by single spaces)."""
    if n_max <= 1:
        return tokens.select(id_col, F.col("token").alias("term"))
    w = Window.partitionBy(id_col).orderBy("position")
    cols = [F.col("token")] + [F.lead("token", k).over(w) for k in range(1, n_max)]
    t = tokens.select(id_col, *[c.alias(f"_t{k}") for k, c in enumerate(cols)])
    grams = [F.concat_ws(" ", *[F.col(f"_t{j}") for j in range(k + 1)]) for k in range(n_max)]
    valid = [F.col(f"_t{k}").isNotNull() for k in range(n_max)]
    arr = F.array(*[F.when(v, g) for g, v in zip(grams, valid)])
    return t.select(id_col, F.explode(arr).alias("term")).where(F.col("term").isNotNull())


def term_counts(terms: DataFrame, id_col: str, n_docs: int, max_df: float = 0.25,
                max_features: int = 750) -> tuple[DataFrame, DataFrame]:
    """((id, term, count) over the vocabulary, vocabulary (term, df, total)).

    Terms in more than ``max_df`` of the documents are dropped; the vocabulary is the
    ``max_features`` most frequent remaining terms (ties by term). It is a bounded top-k.
    """
    counts = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))
    kept = stats.where(F.col("df") <= F.lit(max_df * n_docs))
    vocab = kept.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    return counts.join(F.broadcast(vocab.select("term")), "term"), vocab


def tfidf(counts: DataFrame, vocab: DataFrame, id_col: str, n_docs: int) -> DataFrame:
    """(id, term, weight): count x (ln((1 + N)/(1 + df)) + 1), scaled to unit L2 norm per document."""
    idf = vocab.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf"))
    raw = counts.join(F.broadcast(idf), "term").withColumn("_w", F.col("count") * F.col("idf"))
    norms = raw.groupBy(id_col).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return raw.join(norms, id_col).select(id_col, "term", (F.col("_w") / F.col("_norm")).alias("weight"))


def deletion_variants(word: Column, max_deletes: int = 2) -> Column:
    """The word and every string obtained by deleting up to ``max_deletes`` characters (as an array)."""
    def drop_one(arr):
        return F.flatten(F.transform(arr, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, 1 << 20)))))
    level = F.array(word)
    out = level
    for _ in range(max_deletes):
        level = F.array_distinct(drop_one(level))
        out = F.array_union(out, level)
    return out


def nearest_lexicon_words(unknown: DataFrame, lexicon_words: DataFrame, max_distance: int = 2) -> DataFrame:
    """(word, best, distance): the lexicon word at the smallest Levenshtein distance <= max_distance.

    Exact blocking by deletion neighbourhoods: two words within edit distance d share a
    string reachable by at most d deletions from each, so an equi-join on those strings
    finds every candidate pair; ``levenshtein`` then scores them. Ties go to the
    alphabetically first word. Words too long for any lexicon word are left out first: the
    number of their deletions grows with the square of their length.
    """
    longest = lexicon_words.agg(F.max(F.length("word"))).first()[0] or 0
    unknown = unknown.where(F.length("word") <= longest + max_distance)
    u = unknown.select("word", F.explode(deletion_variants(F.col("word"), max_distance)).alias("_v"))
    lx = lexicon_words.select(F.col("word").alias("cand"),
                              F.explode(deletion_variants(F.col("word"), max_distance)).alias("_v"))
    pairs = u.join(lx, "_v").select("word", "cand").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("word", "cand")).where(F.col("distance") <= max_distance)
    return scored.groupBy("word").agg(F.min(F.struct("distance", "cand")).alias("b")).select(
        "word", F.col("b.cand").alias("best"), F.col("b.distance").alias("distance"))
