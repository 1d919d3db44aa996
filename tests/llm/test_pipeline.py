"""The corpus pipeline on made-up documents, some of which share an id or have columns named like its own."""

import random

import corpus_pipeline


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


def test_texts_that_share_an_id_are_judged_separately(spark, sf001, tmp_path):
    good = [prose(i, 120) for i in range(60)]
    near = good[0].replace(" ", " q ", 1)
    rows = [(i, t, "en", f"s{i % 3}", 1, "x") for i, t in enumerate(good)]
    rows += [(5, near, "en", "s1", 1, "x"), (5, good[5], "en", "s2", 1, "x"), (None, "no id", "en", "s1", 1, "x"), (100, None, None, None, 1, "x")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _key int, _copies string")

    left = corpus_pipeline.keep_one_copy(spark, docs, sf001)
    assert left.columns == docs.columns and left.count() == len(rows) - 1  # the row that was there twice
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_near_copy(spark, left, sf001).collect()]
    assert (5, good[5]) in kept and len(kept) == left.count() - 1
    assert ((5, near) in kept) != ((0, good[0]) in kept)

    mixed = corpus_pipeline.mix(spark, left, sf001)
    assert mixed.columns == docs.columns
    words = mixed.selectExpr("sum(size(split(trim(text), '\\\\s+')))").first()[0]
    assert abs(words / left.selectExpr("sum(size(split(trim(text), '\\\\s+')))").first()[0] - 1.5) < 0.1


def test_all_stages_in_a_row(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    left = {r.doc_id for r in pieces}
    assert max(r.length for r in pieces) == 4096
    assert sum(labels[d] == 0 for d in left & set(labels)) <= 0.1 * sum(q == 0 for q in labels.values())
    assert len([d for d in left & set(labels) if labels[d]]) > 0.4 * sum(q == 1 for q in labels.values())
