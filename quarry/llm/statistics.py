"""Statistics of texts as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Character classes in the order in which they are taken out of a text, with what they match.
#: ``symbol`` is the set that web clutter is made of; what matches none of them is ``other``.
CLASSES = {
    "lower": "[a-z]+",
    "blank": r"[\x20\x09-\x0D]+",
    "upper": "[A-Z]+",
    "letter": r"\p{L}+",
    "mark": "[.,;:!?'\"()-]+",
    "symbol": "[#*$%&|<>]+",
    "digit": "[0-9]+",
}
CLASS_COLUMNS = [f"n_{name}" for name in (*CLASSES, "other")]
WINDOW = 5


def with_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Add _text (null as empty) and its _words, runs of characters other than ASCII blanks."""
    return docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).withColumn(
        "_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""))


def with_class_counts(docs: DataFrame) -> DataFrame:
    """Add n_chars and the number of characters of each class.

    Each class is cut out of what the classes before it left, so the text is read in full once only.
    """
    docs = docs.withColumn("n_chars", F.char_length("_text").cast("long")).withColumn("_rest_0", F.col("_text"))
    for i, (name, pattern) in enumerate(CLASSES.items()):
        docs = docs.withColumn(f"_rest_{i + 1}", F.regexp_replace(f"_rest_{i}", pattern, "")).withColumn(
            f"n_{name}", (F.char_length(f"_rest_{i}") - F.char_length(f"_rest_{i + 1}")).cast("long"))
    docs = docs.withColumn("n_other", F.char_length(f"_rest_{len(CLASSES)}").cast("long"))
    return docs.drop(*[f"_rest_{i}" for i in range(len(CLASSES) + 1)])


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add n_words, n_dup_lines and n_repeat_words.

    n_dup_lines counts lines with a word that equal an earlier line. n_repeat_words counts the words
    covered by five-word windows that occur twice or more in the text. Windows are compared by a
    64-bit hash; only texts with equal hashes sort them to find their places.
    """
    docs = docs.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_lines", F.expr(r"filter(split(_text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')")).withColumn(
        "n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    window = ", ".join(f"_words[i + {k}]" for k in range(WINDOW))
    docs = docs.withColumn("_windows", F.expr(
        f"if(n_words < {WINDOW}, array(), transform(sequence(0, size(_words) - {WINDOW}), i -> xxhash64({window})))"))
    docs = docs.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) < size(_windows), "
        "sort_array(transform(_windows, (h, i) -> struct(h as h, i as i))), null)"))
    docs = docs.withColumn("_places", F.expr(
        "array_sort(transform(filter(_sorted, (x, k) -> x.h <=> get(_sorted, k - 1).h or x.h <=> get(_sorted, k + 1).h), x -> x.i))"))
    docs = docs.withColumn("n_repeat_words", F.expr(
        f"coalesce(aggregate(transform(_places, (p, k) -> coalesce(least({WINDOW}, get(_places, k + 1) - p), {WINDOW})), "
        "0L, (total, n) -> total + n), 0L)"))
    return docs.drop("_lines", "_windows", "_sorted", "_places")
