import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import text as T
from quarry.plans import lyrics


def _lev(a, b):
    d = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        prev, d[0] = d[0], i
        for j, cb in enumerate(b, 1):
            prev, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, prev + (ca != cb))
    return d[-1]


def test_nearest_lexicon_words_match_brute_force(spark):
    lexicon = ["running", "ruin", "rain", "train", "brain", "stone", "store", "stare", "apple", "a", "on"]
    # Made-up misspellings, including ties, short words and words beyond distance 2.
    unknown = ["runnin", "rainn", "stoe", "aple", "xyzzy", "tain", "o", "staree", "runningly", "running" * 10_000]
    lx = spark.createDataFrame([(w,) for w in lexicon], "word string")
    un = spark.createDataFrame([(w,) for w in unknown], "word string")
    got = {r.word: (r.best, r.distance) for r in T.nearest_lexicon_words(un, lx).collect()}
    for w in unknown:
        best = min((_lev(w, c), c) for c in lexicon)
        if best[0] <= 2:
            assert got[w] == (best[1], best[0])
        else:
            assert w not in got


def test_tokens_drop_stop_words_and_short_tokens(spark):
    lex = spark.createDataFrame([("the", True), ("love", False), ("baby", False)], "word string, stop boolean")
    docs = spark.createDataFrame([("d1", "The love, baby! ooh yeah 2nd time of love"), ("d2", "NA")], "id string, text string")
    toks = T.content_tokens(docs, "id", F.col("text"), lex)
    got = {r.id: r.tokens for r in T.token_lists(toks, "id", docs).collect()}
    assert got["d1"] == ["love", "baby", "time", "love"]


def test_ngrams(spark):
    toks = spark.createDataFrame([("d", 0, "a"), ("d", 1, "b"), ("d", 2, "c")], "id string, position int, token string")
    terms = sorted(r.term for r in T.ngram_terms(toks, "id", 2).collect())
    assert terms == ["a", "a b", "b", "b c", "c"]


@pytest.fixture(scope="module")
def tfidf(spark, sf001):
    return lyrics.lyric_tfidf(spark, sf001).cache()


def test_tfidf_rows_have_unit_norm(tfidf):
    norms = tfidf.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert norms and all(abs(r.s - 1.0) < 1e-9 for r in norms)
    assert tfidf.select("term").distinct().count() <= 750


def _reference_dbscan(ids, pts, eps, min_samples):
    d = np.linalg.norm(pts[:, None] - pts[None], axis=2)
    nb = d <= eps
    core = nb.sum(axis=1) >= min_samples
    label = {}
    for i in np.argsort(ids):
        if not core[i] or i in label:
            continue
        stack, comp = [i], []
        label[i] = i
        while stack:
            j = stack.pop()
            comp.append(j)
            for k in np.where(nb[j] & core)[0]:
                if k not in label:
                    label[k] = i
                    stack.append(k)
    out = {}
    for i in range(len(ids)):
        if core[i]:
            out[i] = label[i]
        else:
            cands = [k for k in np.where(nb[i] & core)[0]]
            if cands:
                out[i] = label[min(cands, key=lambda k: ids[k])]
    groups = {}
    for i, l in out.items():
        groups.setdefault(l, []).append(ids[i])
    order = sorted(groups, key=lambda l: min(groups[l]))
    num = {l: n for n, l in enumerate(order)}
    return {ids[i]: (num[out[i]] if i in out else -1, bool(core[i])) for i in range(len(ids))}
