"""Quality rules for documents, with a test of how far a text strays from any known language.

Each language of the table has a reference: which share of a typical text each class of characters
takes, and which share each of its most common words. Medians over the language's documents make the
reference, so junk among them does not bend it. A document is compared with the references by the
Jensen-Shannon distance, from 0 (same distribution) to 1 (nothing shared). Lists, shouting and clutter
stray far from all; prose stays close to one, whatever it is about. A text whose words fit no reference
may be in a language that the table hardly holds, so only its mix of letters, marks and symbols counts
then, in any script. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.statistics import CLASS_COLUMNS, with_class_counts, with_repeats, with_words
from quarry.session import read_table, run_folder, write_and_reload

#: Common words of a language: the ``COMMON`` words of at most ``SHORT`` letters that most of its documents hold.
COMMON, SHORT = 12, 4
#: A text with a smaller share of common words is in none of the languages that have a reference.
MIN_COMMON_SHARE = 0.05
#: Languages with fewer documents have no reference; nor have others than the most frequent ``MAX_LANGUAGES``.
MIN_DOCUMENTS, MAX_LANGUAGES = 20, 60
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def shares(counts: Column) -> Column:
    """Counts as parts of their sum; null if that is 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c)
    return F.when(total > 0, F.transform(counts, lambda c: c / total))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance between two arrays of shares."""
    def part(x, other):
        return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t), F.lit(0.0)))


def common_words(rows: DataFrame, min_words: int, folder: str) -> tuple[list[str], list[str]]:
    """Languages that get a reference, and the common words of all of them; columns lang and _words."""
    typical = rows.where(F.col("lang").isNotNull() & (F.size("_words") >= min_words))
    # No word is empty, so the count of the empty one is that of the documents.
    short = F.array_append(F.array_distinct(F.filter("_words", lambda w: F.char_length(w) <= SHORT)), F.lit(""))
    held = write_and_reload(typical.select("lang", F.explode(short).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")), f"{folder}/words")
    sizes = {r.lang: r.n for r in held.where((F.col("word") == "") & (F.col("n") >= MIN_DOCUMENTS)).orderBy(
        F.desc("n"), "lang").limit(MAX_LANGUAGES).collect()}
    if not sizes:
        return [], []
    # A common word is in a tenth of the documents, so few words of a language are ranked.
    least = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(n / 10))])
    often = held.where(F.col("lang").isin(list(sizes)) & F.col("word").rlike(r"^[\p{Ll}\p{Lo}]+$")).where(F.col("n") >= least[F.col("lang")])
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    ranked = often.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= COMMON)
    return sorted(sizes), sorted({r.word for r in ranked.select("word").collect()})


def language_references(counts: DataFrame, languages: list[str], min_words: int) -> dict[str, dict[str, list[float]]]:
    """Median shares of each histogram for the given languages, made to sum to 1."""
    typical = counts.where(F.col("lang").isin(languages) & (F.col("n_words") >= min_words))
    found: dict[str, dict[str, list[float]]] = {}
    for name in ("classes", "words", "scriptless"):
        medians = typical.select("lang", F.posexplode(shares(F.col(name)))).groupBy("lang", "pos").agg(
            F.percentile_approx("col", 0.5).alias("share"))
        for r in medians.orderBy("lang", "pos").collect():
            found.setdefault(r.lang, {}).setdefault(name, []).append(r.share)
    return {lang: {name: [x / sum(v) for x in v] for name, v in all_three.items()} for lang, all_three in found.items()}


def judge_documents(docs: DataFrame, max_class_distance: float = 0.2, max_word_distance: float = 0.3,
                    min_judged_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """Base statistics of each document and whether the rules keep it.

    ``base_failed``: fewer than 10 words, or over 20% of them in repeated five-word windows. Other
    documents of ``min_judged_words`` or more are dropped unless some language's reference lies
    within both limits, or no reference has such words and one has a like mix of letters, marks and
    symbols; shorter ones pass, since their histograms say little. ``lang`` only chooses
    the documents behind each reference; where a table has none, all pass. Null texts count as
    empty, repeated rows and null ids give a row each, an empty table gives no rows, other columns
    are ignored.
    """
    rows = with_words(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), "text")
    folder = run_folder(docs.sparkSession, "language_profile")
    languages, common = common_words(rows, 2 * min_judged_words, folder)
    listed = ", ".join(f"'{w}'" for w in common) or "''"
    rows = with_repeats(with_class_counts(rows))
    rows = rows.withColumn("_common", F.expr(f"filter(_words, w -> w in ({listed}))")).withColumn("_counts", F.expr(
        f"transform(array({listed}), c -> cast(size(_common) - size(array_remove(_common, c)) as long))"))
    scriptless = F.array(F.col("n_lower") + F.col("n_letter"), *[c for c in CLASS_COLUMNS if c not in ("n_lower", "n_letter")])
    counts = write_and_reload(rows.select(
        "id", "lang", "n_words", (F.col("n_chars") - F.col("n_blank")).alias("word_chars"), "n_symbol", "n_dup_lines",
        "n_repeat_words", F.array(*CLASS_COLUMNS).alias("classes"), scriptless.alias("scriptless"),
        F.array_append("_counts", F.col("n_words") - F.size("_common")).alias("words")),
        f"{folder}/counts")

    names = {"classes": "class_distance", "words": "word_distance", "scriptless": "loose_distance"}
    nearest = []
    for lang, reference in language_references(counts, languages, 2 * min_judged_words).items():
        far = [js_distance(F.col(f"p_{name}"), F.array(*[F.lit(x) for x in reference[name]])).alias(to) for name, to in names.items()]
        nearest.append(F.struct(*far, F.lit(lang).alias("near")))
    none = F.lit(None).cast("array<struct<class_distance:double,word_distance:double,loose_distance:double,near:string>>")
    compared = counts.withColumns({f"p_{name}": shares(F.col(name)) for name in names}).withColumn(
        "distances", F.array(*nearest) if nearest else none)
    # the language whose worse distance, measured by its limit, is least
    compared = compared.withColumn("best", F.array_min(F.transform("distances", lambda d: F.struct(
        F.greatest(d.class_distance / max_class_distance, d.word_distance / max_word_distance).alias("reach"),
        d.near.alias("language"), d.class_distance.alias("class_distance"), d.word_distance.alias("word_distance")))))
    few_common = F.col("n_words") - F.element_at("words", -1) < MIN_COMMON_SHARE * F.col("n_words")
    unknown = (few_common | F.forall("distances", lambda d: d.word_distance > max_word_distance)) & F.exists(
        "distances", lambda d: d.loose_distance <= max_class_distance)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    strays = (F.col("n_words") >= min_judged_words) & F.coalesce((F.col("best.reach") > 1) & ~unknown, F.lit(False))
    return compared.select(
        F.col("id").alias(id_col), "n_words", "word_chars", F.col("n_symbol").alias("n_symbols"), "n_dup_lines",
        "n_repeat_words", failed.alias("base_failed"), (~failed & ~strays).alias("kept"),
        F.col("best.language").alias("nearest_language"), "best.class_distance", "best.word_distance")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules and language distances of all documents."""
    return judge_documents(read_table(spark, data_dir, "documents"))
