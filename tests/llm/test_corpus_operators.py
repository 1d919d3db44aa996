"""Corpus operators against plain Python on small made-up tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_copy
from quarry.llm import simple8b
from quarry.llm.exact_dedup import copy_groups
from quarry.llm.host_reputation import judge_pages
from quarry.llm.language_profile import judge_documents
from quarry.llm.mixing import mix_sources
from quarry.llm.near_dedup import SAMPLE, may_be_similar, near_duplicates, pairs_across, shingle_sets
from quarry.llm.packing import pack_sequences
from quarry.llm.passages import remove_repeated_passages
from quarry.llm.quality_model import score_quality
from quarry.llm.texts import slices
from quarry.llm.token_counts import count_tokens
from quarry.llm.token_store import read_token_store, write_token_store
from quarry.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def ids_of(path, texts, end=()):
    encoded = Tokenizer.from_file(path).encode_batch(list(texts.values()), add_special_tokens=False)
    return {d: np.array([*e.ids, *end], "<u4") for d, e in zip(texts, encoded)}


@pytest.mark.parametrize("top", [1, 300, 50_000, (1 << 64) - 1])
def test_packed_integers_come_back(top):
    values = np.random.default_rng(top % 97).integers(0, top, 3000, dtype=np.uint64, endpoint=True)
    for n in (0, 1, 1023, 1024, 3000):
        assert (simple8b.decode(simple8b.encode(values[:n])) == values[:n]).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts(corpus, texts, tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(corpus, path, limit=100).collect()}
    assert got == {d: (len(texts[d].encode()), len(i), len(i) > 100) for d, i in ids_of(path, texts).items()}


def test_token_store(spark, corpus, texts, tokenizers_dir):
    path, folder = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), run_folder(spark, "store_test")
    write_token_store(corpus, path, folder, end_id=0)
    want, start = [], 0
    for d, ids in sorted(ids_of(path, texts, end=[0]).items()):
        want.append((d, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_store(spark, folder).collect()) == want


def test_packing_places_every_token_once(corpus, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    ids, done, sequences = ids_of(path, texts, end=[2]), Counter(), defaultdict(list)
    for r in sorted(pack_sequences(corpus, path, length=256).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == done[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start: r.start + r.length].tobytes())
        done[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert done == {d: len(i) for d, i in ids.items()}
    lengths = []
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    assert all(n & (n - 1) == 0 for n in lengths) and lengths.count(256) == sum(map(len, ids.values())) // 256


@pytest.mark.parametrize("weights", [{"a": 0.8, "b": 0.2}, None])
def test_sequences_keep_the_shares_of_their_sources(spark, tokenizers_dir, weights):
    numbers = np.random.default_rng(1)
    docs = spark.createDataFrame([(i, " ".join(map(str, numbers.integers(0, 999, 60 + i % 50))), "abc"[i % 3] if i < 1800 else "a")
                                  for i in range(2000)], "doc_id long, text string, source string")
    sources = {r.doc_id: r.source for r in docs.collect()}
    pieces = pack_sequences(docs, os.path.join(tokenizers_dir, "word_bpe_49k.json"), 4096, weights=weights, bucket_tokens=100_000).collect()
    total, held = Counter(), defaultdict(Counter)
    for r in pieces:
        total[sources[r.doc_id]] += r.length
        held[r.sequence_id][sources[r.doc_id]] += r.length
    full = [held[i] for i in sorted(held) if sum(held[i].values()) == 4096]
    assert len(full) > 60
    # A bucket holds some 600 documents dealt at random, whose shares stray by up to 0.06; whole documents add as much.
    if weights is None:
        assert all(abs(h[s] / 4096 - total[s] / sum(total.values())) < 0.13 for h in full for s in "abc")
        return
    # "a" is used up first, then "b" goes on alone, and "c", which has no weight, comes last.
    first, second = total["a"] / 0.8 / 4096, (total["a"] + total["b"]) / 4096
    for i, h in enumerate(full):
        if i < 0.9 * first:
            assert abs(h["a"] / 4096 - 0.8) < 0.13 and h["c"] == 0
        elif first * 1.1 < i < 0.9 * second:
            assert h["b"] > 4000
        elif i > second * 1.1:
            assert h["c"] > 4000


def test_copies(corpus, texts):
    groups = defaultdict(list)
    for d, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append((-len(t), d))
    want = {d: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, d in g}
    rows = copy_groups(corpus).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_passages(corpus, texts):
    seen, want = {}, {}
    for d, t in sorted(texts.items()):
        words = re.findall(WORD, t)
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i: i + 50]), d) < d:
                gone[i: i + 50] = [True] * 50
        want[d] = (len(words), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r.doc_id: (r.n_words, r.kept_text) for r in remove_repeated_passages(corpus).collect()} == want


def test_near_duplicates(corpus, texts):
    def shingles(t):
        w = re.findall(WORD, t)
        return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, root = {d: shingles(t) for d, t in texts.items()}, {d: d for d in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and both >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates(corpus).collect()} == root


def test_repeated_passages_do_not_part_near_duplicates(spark):
    # Made-up words: each text has a copy with a footer of its own, repeated ten times.
    texts = []
    for i in range(30):
        body, footer = (" ".join(f"{part}{i}x{k}" for k in range(n)) for part, n in (("w", 104), ("f", 16)))
        texts += [body, " ".join([body, *[footer] * 10])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {d: d - d % 2 for d in range(60)}


def test_pairs_across_components():
    r = np.random.default_rng(0)
    component, size = r.integers(0, 4, 40), r.integers(80, 110, 40)
    marks = np.where(r.random((40, 100)) < 0.83, 0, r.integers(0, 255, (40, 100))).astype(np.uint8)
    samples = [np.flatnonzero(r.random(100) < 0.9).astype(np.uint32) for _ in range(40)]
    similar = [[len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for b in samples] for a in samples]
    got = {tuple(sorted(p)) for p in pairs_across(component, np.zeros(40, int), size, marks, samples, 0, 0.8)}
    assert got == {(i, j) for j in range(40) for i in range(j) if component[i] != component[j]
                   and similar[i][j] and min(size[i], size[j]) >= 0.8 * max(size[i], size[j]) and (marks[i] == marks[j]).sum() >= 62}


def test_only_pairs_of_an_earlier_bucket_are_left_out():
    """Equal marks may be chance; a pair was met before only if a whole key of an earlier band is equal."""
    marks, sample = np.zeros((2, 100), np.uint8), np.arange(100, dtype=np.uint32)
    pair = (np.arange(2), np.zeros(2, int), np.full(2, 100), marks, [sample, sample], 3, 0.8)
    keys = np.arange(80).reshape(2, 2, 20)
    assert pairs_across(*pair) == pairs_across(*pair, keys) == [(0, 1)]
    keys[1, :, 3:] = keys[0, :, 3:]
    assert pairs_across(*pair, keys) == [(0, 1)]
    keys[1, 0, 2] = keys[0, 1, 2]
    assert pairs_across(*pair, keys) == []


def test_samples_pass_every_similar_pair():
    """Whole samples decide like the sets themselves; trimmed ones of long texts may pass more, never fewer."""
    r = np.random.default_rng(5)
    for n in (1, 4, 150, 20_000):
        base = np.unique(r.integers(0, 1 << 32, n, np.uint32))
        others = [np.unique(np.concatenate([base[r.random(len(base)) >= cut], r.integers(0, 1 << 32, int(n * cut), np.uint32)]))
                  for cut in np.repeat([0, 0.05, 0.1, 0.12, 0.3, 0.9], 5)]
        others = [o for o in others if len(o)]
        true = np.array([len(np.intersect1d(base, o)) / len(np.union1d(base, o)) for o in others])
        got = may_be_similar(base[:SAMPLE], [o[:SAMPLE] for o in others], 0.8)
        assert got[true >= 0.8].all() and not got[true < (0.8 if n < SAMPLE else 0.6)].any()


def test_mix_meets_targets_and_repeats_itself(corpus, texts):
    rows = {r.doc_id: r for r in mix_sources(corpus).collect()}
    assert {d: r.size for d, r in rows.items()} == {d: len(re.findall(WORD, t)) for d, t in texts.items()}
    source = {r.doc_id: r.source for r in corpus.select("doc_id", "source").collect()}
    taken = Counter()
    for d, r in rows.items():
        taken[source[d], r.target] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert len(taken) == 4 and all(abs(n - target) <= 0.05 * target for (_, target), n in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(r.size for r in rows.values()))
    assert {r.doc_id: r.copies for r in mix_sources(corpus).collect()} == {d: r.copies for d, r in rows.items()}


def test_quality_rules(corpus, texts):
    for r in judge_documents(corpus).collect():
        text = texts[r.doc_id]
        words = re.findall(WORD, text)
        windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        count, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if count[w] > 1:
                covered |= set(range(i, i + 5))
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)
        assert not (r.kept and failed)


def test_clutter_strays_from_its_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    clutter = spark.createDataFrame([(-1, "word### other$$$ thing%%% more&&& " * 3 + " ".join(f"w{i}***" for i in range(90)), "en")], docs.schema)
    judged = judge_documents(docs.unionByName(clutter))
    assert [r.kept for r in judged.where("doc_id = -1").collect()] == [False]
    good = judged.join(spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1"), "doc_id").where("not base_failed")
    assert good.where("not kept").count() <= 0.01 * good.count()


def test_prose_in_rare_languages_stays(spark, sf001):
    # Short made-up stories, in languages that the table does not hold; the last is clutter.
    russian = ("Вчера вечером мы долго шли вдоль реки, потому что мост был закрыт. Старый рыбак сказал нам, что дорога станет лучше "
               "после деревни, и дал немного хлеба. Дети смеялись, собака бежала впереди, а над полем уже стоял туман. ")
    italian = ("Ieri sera abbiamo camminato a lungo lungo il fiume, perché il ponte era chiuso. Un vecchio pescatore ci disse che la strada "
               "sarebbe migliorata dopo il villaggio e ci diede un po' di pane. I bambini ridevano e il cane correva avanti. ")
    ends = "Потом наступила тихая ночь без звёзд и ветра, и каждый думал о своём доме.", "Poi venne una notte calma senza stelle, e ognuno pensava alla propria casa."
    clutter = " ".join(f"{w}|||{i}###" for i, w in enumerate(russian.split() * 3))
    rows = [(-1, russian + ends[0], "ru"), (-2, italian + ends[1], "it"), (-3, russian + ends[0], None), (-4, italian + ends[1], "en"), (-5, clutter, "ru")]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge_documents(docs.unionByName(spark.createDataFrame(rows, docs.schema))).where("doc_id < 0").collect()
    assert {r.doc_id: r.kept for r in judged} == {-1: True, -2: True, -3: True, -4: True, -5: False} and all(r.n_words >= 50 for r in judged)


def test_many_short_texts_in_one_batch_keep_their_own_shingles():
    batch = pa.RecordBatch.from_arrays([pa.array([f"text {i}" for i in range(70_000)])], ["text"])
    sets = [shingle_sets(part.column("text")) for part in slices([batch])]
    assert sum(len(np.unique(text)) for text, *_ in sets) == 70_000


def test_quality_classifier_on_held_out_rows(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score_quality(spark.read.parquet(f"{sf001}/documents.parquet"), labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_classifier_without_labels_keeps_all(spark, corpus):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.predicted for r in score_quality(corpus, none).collect()} == {1}


def test_page_verdicts(spark):
    # Addresses made up for the test: a bad host, a good one, and odd ones.
    rows = [(i, f"http://bad.shop.net/{i}", 0) for i in range(40)] + [(100 + i, f"http://good.site.net/{i}", 1) for i in range(200)]
    odd = {900: (None, "", "", None), 901: ("no scheme", "", "", None), 902: ("HTTP://A.Org?x=/y", "a.org", "", None),
           903: ("http://x.org/a#b", "x.org", "/a", "org/"), 904: ("http://a.example.org/es/1", "a.example.org", "/es/1", "example.org/es/")}
    pages = spark.createDataFrame(rows + [(k, v[0], None) for k, v in odd.items()], "page_id long, url string, outcome int")
    got = {r.page_id: r for r in judge_pages(pages).collect()}
    assert {k: (got[k].host, got[k].path, got[k].rule) for k in odd} == {k: v[1:] for k, v in odd.items()}
    assert {got[i].verdict for i in range(40)} == {"block"} and {got[100 + i].verdict for i in range(200)} == {"allow"}
    assert (got[903].verdict, got[904].verdict) == ("allow", "block")


def test_hosts_without_labels_follow_their_domain(spark):
    # Addresses made up for the test: two domains with labelled hosts, and hosts that have no label.
    rows = [(i, f"http://h{i % 4}.bad.net/{i}", 0) for i in range(80)] + [(100 + i, f"http://h{i % 4}.good.net/{i}", 1) for i in range(800)]
    new = {1000: ("new.bad.net", "block"), 1001: ("new.good.net", "allow"), 1002: ("www.unknown.info", "allow"), 1003: ("www.other.net", None)}
    pages = spark.createDataFrame(rows + [(k, f"http://{h}/", None) for k, (h, _) in new.items()], "page_id long, url string, outcome int")
    got = {r.page_id: r for r in judge_pages(pages).collect()}
    assert len(got) == 884 and all(got[k].verdict == v for k, (_, v) in new.items() if v)
    assert got[1002].bound is None and got[1000].bound < got[1003].bound < got[1001].bound


def test_one_id_with_two_texts_keeps_the_unique_one(spark):
    rows = [(1, "a copy"), (5, "a copy"), (5, "only here"), (6, "first"), (6, "second"), (6, "second"), (None, "acopy"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in keep_one_copy(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, "a copy"), (5, "only here"), (6, "first"), (6, "second"), (None, None)], key=str)


def test_empty_tables(spark, corpus, tokenizers_dir):
    empty, labels = corpus.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    byte_path, word_path = (os.path.join(tokenizers_dir, n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    pages = spark.createDataFrame([], "page_id long, url string, outcome int")
    for frame in (copy_groups(empty), near_duplicates(empty), remove_repeated_passages(empty), count_tokens(empty, byte_path),
                  pack_sequences(empty, word_path), mix_sources(empty), judge_documents(empty), score_quality(empty, labels), judge_pages(pages)):
        assert frame.count() == 0
    folder = run_folder(spark, "empty_store")
    write_token_store(empty, byte_path, folder, end_id=0)
    assert read_token_store(spark, folder).count() == 0
