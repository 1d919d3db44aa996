import math
import os
from collections import Counter

from pyspark.sql import functions as F

from quarry.plans import delays, lyrics


def test_retry_list_and_miss_streak_from_parsed_pages(spark, sf001):
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(sf001, "flight_pages.parquet")).collect()}
    parsed = {r.page_id: r for r in delays.flight_page_extract(spark, sf001).collect()}
    by_url = {}
    for pid, p in pages.items():
        by_url.setdefault(p.url, []).append((p.fetched_at, pid))
    want_retry = {}
    for url, fetches in by_url.items():
        _, pid = max(fetches)
        if parsed[pid].status == "error":
            want_retry[url] = (len(fetches), pages[pid].fetched_at)
    got_retry = {r.url: (r.attempts, r.last_fetched_at) for r in delays.crawl_retry_list(spark, sf001).collect()}
    assert got_retry == want_retry

    latest = {}
    for pid, p in parsed.items():
        key = (p.f_num, p.flight_date)
        cand = (pages[pid].fetched_at, pid)
        if key not in latest or cand > latest[key][0]:
            latest[key] = (cand, p.status)
    per_flight = {}
    for (f, d), (_, st) in latest.items():
        per_flight.setdefault(f, []).append((d, st))
    want = {}
    for f, days in per_flight.items():
        misses = 0
        for d, st in sorted(days, reverse=True):
            if st == "no flight":
                misses += 1
            elif st in ("arrived", "cancelled"):
                misses = 0
            want[(f, d)] = (st, misses)
            if misses >= 7:
                break
    got = {(r.f_num, r.flight_date): (r.status, r.misses) for r in delays.miss_streak_cutoff(spark, sf001).collect()}
    assert got == want


def test_term_counts_and_tfidf_from_tokens(spark, sf001):
    docs = lyrics._present_docs(spark, sf001, (1965, 1975)).select("id")
    toks = {r.id: r.tokens for r in lyrics.lyric_tokens(spark, sf001).join(docs, "id").collect()}
    n = docs.count()
    counts = {d: Counter(t) for d, t in toks.items()}
    df = Counter(t for c in counts.values() for t in c)
    total = Counter()
    for c in counts.values():
        total.update(c)
    kept = [t for t in total if df[t] <= 0.25 * n]
    vocab = set(sorted(kept, key=lambda t: (-total[t], t))[:750])
    want = {(d, t): c for d, cs in counts.items() for t, c in cs.items() if t in vocab}
    got = {(r.id, r.term): r["count"] for r in lyrics.lyric_term_counts(spark, sf001).collect()}
    assert got == want
    weights = {}
    for (d, t), c in want.items():
        weights.setdefault(d, {})[t] = c * (math.log((1 + n) / (1 + df[t])) + 1)
    tf = {(r.id, r.term): r.weight for r in lyrics.lyric_tfidf(spark, sf001).collect()}
    for d, ws in weights.items():
        norm = math.sqrt(sum(v * v for v in ws.values()))
        for t, v in ws.items():
            assert abs(tf[(d, t)] - v / norm) < 1e-12
    assert len(tf) == len(want)


def _lev(a, b):
    d = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        prev, d[0] = d[0], i
        for j, cb in enumerate(b, 1):
            prev, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, prev + (ca != cb))
    return d[-1]


def test_spelling_on_real_unknown_words(spark, sf001):
    from quarry.operators import text as T
    lex = [r.word for r in spark.read.parquet(os.path.join(sf001, "lexicon.parquet")).select("word").distinct().collect()]
    known = set(lex) | set(T.KNOWN_EXCEPTIONS)
    songs = spark.read.parquet(os.path.join(sf001, "lyrics.parquet")).where(F.col("lyrics").isNotNull())
    words = sorted({r.w for r in T.explode_words(songs, "id", F.col("lyrics")).select(F.lower("word").alias("w")).distinct().collect()})
    unknown = [w for w in words if w not in known][:: max(1, len(words) // 400)][:25]
    assert unknown
    lx = spark.createDataFrame([(w,) for w in lex], "word string")
    got = {r.word: (r.best, r.distance) for r in
           T.nearest_lexicon_words(spark.createDataFrame([(w,) for w in unknown], "word string"), lx).collect()}
    for w in unknown:
        best = min((_lev(w, c), c) for c in lex if abs(len(c) - len(w)) <= 2)
        if best[0] <= 2:
            assert got[w] == (best[1], best[0]), w
        else:
            assert w not in got


def test_ingest_quarantine_reasons(spark, data_root, tmp_path):
    import duckdb
    from quarry.plans import turnstiles
    data = os.path.join(data_root, "odd")
    clean = turnstiles.turnstile_ingest(spark, data, out_dir=str(tmp_path)).count()
    q = spark.read.parquet(str(tmp_path / "quarantine"))
    got = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW turnstile_log AS SELECT * FROM read_parquet('{os.path.join(data, 'turnstile_log.parquet')}')")
    nulls = con.execute("SELECT count(*) FROM turnstile_log WHERE entries IS NULL OR exits IS NULL").fetchone()[0]
    bad_ts = con.execute("""SELECT count(*) FROM turnstile_log WHERE entries IS NOT NULL AND exits IS NOT NULL
                             AND try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S') IS NULL""").fetchone()[0]
    conflicts, distinct_ok = con.execute("""
        WITH v AS (SELECT DISTINCT * FROM turnstile_log WHERE entries IS NOT NULL AND exits IS NOT NULL
                   AND try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S') IS NOT NULL),
        k AS (SELECT *, count(*) OVER (PARTITION BY control_area, unit, scp, station,
                                      try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S')) AS c FROM v)
        SELECT count(*) FILTER (WHERE c > 1), count(*) FILTER (WHERE c = 1) FROM k""").fetchone()
    assert got.get("null counter", 0) == nulls and got.get("bad date or time", 0) == bad_ts
    assert got.get("conflicting duplicate", 0) == conflicts and clean == distinct_ok


def test_bigram_term_counts_from_tokens(spark, sf001):
    docs = lyrics._present_docs(spark, sf001, (1965, 1975)).select("id")
    toks = {r.id: r.tokens for r in lyrics.lyric_tokens(spark, sf001).join(docs, "id").collect()}
    n = docs.count()
    counts = {}
    for d, t in toks.items():
        grams = t + [f"{a} {b}" for a, b in zip(t, t[1:])]
        counts[d] = Counter(grams)
    df = Counter(g for c in counts.values() for g in c)
    total = Counter()
    for c in counts.values():
        total.update(c)
    vocab = set(sorted([g for g in total if df[g] <= 0.25 * n], key=lambda g: (-total[g], g))[:750])
    want = {(d, g): c for d, cs in counts.items() for g, c in cs.items() if g in vocab}
    got = {(r.id, r.term): r["count"] for r in lyrics.lyric_term_counts(spark, sf001, ngram=2).collect()}
    assert got == want
