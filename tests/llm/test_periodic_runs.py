import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.periodic_runs import collapse_runs, find_runs, summarise_runs


def plain_runs(words):
    """All runs by comparing every word with the one p words before, for every p."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            n = j - i + p
            stretch = words[i:i + n]
            if n >= max(6, 4 * p) and not any(stretch[:-q] == stretch[q:] for q in range(1, p)):
                found.append((i, n, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=5), max_size=4))
def test_runs_equal_a_plain_search(texts):
    texts = [[x for block, times in parts for x in block * times] for parts in texts]
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = np.array([x for t in texts for x in t], np.uint64)
    got = list(zip(*(a.tolist() for a in find_runs(hashes, bounds))))
    assert got == [(s + b, n, p) for t, b in zip(texts, bounds.tolist()) for s, n, p in plain_runs(t)]


def test_documents_with_runs(spark, corpus, texts):
    # Made-up texts: one period inside another, a very long one, one long unbroken word.
    more = ["x " * 9 + "end", "a b a b a b a b a b\nc " * 5, "p q r s t u v " * 30_000 + "last", "y" * 300_000]
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(more)] + [(None, "k k k k k k"), (1000, more[0])], "doc_id long, text string")
    rows = collapse_runs(corpus.select("doc_id", "text").unionByName(extra)).collect()
    assert len(rows) == len(texts) + len(more) + 2
    known = texts | {1000 + i: t for i, t in enumerate(more)} | {None: "k k k k k k"}
    for r in rows:
        words = [w for w in known[r.doc_id].replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = [tuple(x) for x in r.runs]
        assert r.n_words == len(words)
        assert runs == ([(0, 210_000, 7)] if r.doc_id == 1002 else plain_runs(words))
        if r.doc_id != 1002:
            assert r.collapsed == collapsed(words, runs)
        else:
            assert r.collapsed == "p q r s t u v last"


def test_summary_names_the_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c"), (2, None), (3, "d d d d d d e f f f f f f")], "doc_id long, text string")
    rows = {r.doc_id: r for r in summarise_runs(collapse_runs(docs)).collect()}
    assert tuple(rows[1])[2:7] == (2, 8, 6, 1, 6000)
    assert tuple(rows[3])[2:7] == (2, 0, 6, 1, 6000)
    assert tuple(rows[2])[1:7] == (0, 0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert collapse_runs(docs.limit(0)).count() == 0
