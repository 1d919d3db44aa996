import itertools
import random

import numpy as np
import pyarrow as pa

from quarry.llm.toxic_spans import MAX_CHAIN, Chains, marginals, score_toxicity


def test_marginals_equal_a_sum_over_all_taggings():
    r = np.random.default_rng(3)
    steps, chain = r.normal(size=(2, 2)), np.repeat([0, 1, 2, 3], [1, 5, 2, 7])
    score = r.normal(size=len(chain)) * 2
    toxic, both, log_z = marginals(score, chain, steps)
    for c in range(4):
        own = np.flatnonzero(chain == c)
        weight = {}
        for tags in itertools.product((0, 1), repeat=len(own)):
            moves = sum(steps[a, b] for a, b in zip(tags, tags[1:]))
            weight[tags] = np.exp((score[own] * tags).sum() + moves)
        z = sum(weight.values())
        assert np.isclose(log_z[c], np.log(z))
        for i, at in enumerate(own):
            assert np.isclose(toxic[at], sum(w for t, w in weight.items() if t[i]) / z)
            pair = [[sum(w for t, w in weight.items() if t[i:i + 2] == (a, b)) / z for b in (0, 1)] for a in (0, 1)]
            assert np.allclose(both[at], pair if i + 1 < len(own) else 0)


def test_words_sentences_and_characters():
    chains = Chains(pa.array(["Été, BON jour.Ça va", None, "", "x " * (MAX_CHAIN + 1)]))
    assert chains.text.tolist() == [0] * 5 + [3] * (MAX_CHAIN + 1)
    assert chains.chain.tolist() == [0, 0, 0, 1, 1] + [2] * MAX_CHAIN + [3]
    assert chains.character(chains.starts[:5], chains.text[:5]).tolist() == [0, 5, 9, 14, 17]
    assert chains.character(chains.ends[:5], chains.text[:5]).tolist() == [3, 8, 13, 16, 19]
    lower = Chains(pa.array(["été bon"]))
    assert (chains.features[:2] == lower.features).all()


def test_toxic_documents_are_found_with_their_words(spark):
    # Made-up documents: rude words are invented, and a few labels are wrong on purpose.
    r = random.Random(5)
    rude = ["grobulus", "snerk", "blarghead"]
    rows, labels = [], []
    for i in range(900):
        words = ["".join(r.choice("abcdeilmnorst") for _ in range(r.randint(2, 7))) for _ in range(r.randint(20, 80))]
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words[r.randrange(len(words))] = r.choice(rude).upper()
        rows.append((i, " ".join(w + r.choice(["", "", "", ".", ","]) for w in words), "x", 1))
        labels.append((i, int(toxic) if i % 97 else 1))
    rows += [(10_000, None, "x", 1), (10_001, "", "x", 1), (10_002, "snerk " + "lorem " * 60_000 + "grobulus blarghead", "x", 1), (None, "snerk. snerk snerk", "x", 1), (0, rows[0][1], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score int")
    known = spark.createDataFrame(labels + [(3, None), (5, 0)], "doc_id long, toxic int")
    got = score_toxicity(docs, known).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    right = [r.predicted == (r.doc_id % 6 == 0) for r in got if r.doc_id is not None and r.doc_id < 900 and r.held_out]
    assert len(right) > 100 and sum(right) >= 0.97 * len(right)
    by_id = {r.doc_id: r for r in got}
    assert by_id[10_000].predicted == by_id[10_001].predicted == 0 and by_id[10_000].spans == []
    assert by_id[10_002].predicted == by_id[None].predicted == 1 and not by_id[None].held_out
    found = {w.strip(".,") for r in got for s in r.spans for w in texts[r.doc_id][s.start:s.end].lower().split()}
    assert set(rude) <= found and len(found) <= 5
    assert all(0 <= r.score <= 1 and all(0.5 <= s.probability <= 1 for s in r.spans) for r in got)


def test_tables_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs.limit(0), none).count() == 0
    assert [r.predicted for r in score_toxicity(docs, none).collect()] == [0, 0]
