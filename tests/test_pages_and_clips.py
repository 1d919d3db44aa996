from datetime import date, datetime

from pyspark.sql import functions as F

from quarry.plans import clips as CL

BASE = "https://tracker.invalid/live/flight"


def _page(cells, airline="Made-up Air", summary="Arrived"):
    # Made-up tracker markup for the test, shaped like the stored pages.
    meta = f'<meta name="airline" content="{airline}">' if airline else ""
    tds = "".join(f'<div class="flightPageTimeData"><span>{c}</span></div>' for c in cells)
    return f'<html><head>{meta}</head><body><div class="flightPageSummary"><span>X1</span> {summary}</div>{tds}</body></html>'


def test_miss_streak_example(spark, tmp_path):
    from quarry.plans import delays
    # 6 misses, an error, a miss, an arrival (newest first): stops at the 7th miss.
    statuses = ["no flight"] * 6 + ["error", "no flight", "arrived"]
    rows = []
    for i, s in enumerate(statuses):
        day = 28 - i
        url = f"{BASE}/Z9/history/202406{day:02d}/1000Z/AAA/BBB"
        html = {"no flight": _page([], airline=None), "error": None, "arrived": _page(["x"] * 9 + ["9:00AM EST"] * 6)}[s]
        rows.append((i, url, datetime(2024, 6, day, 12), 200 if html else 500, html))
    df = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")
    df.write.parquet(str(tmp_path / "flight_pages.parquet"))
    out = delays.miss_streak_cutoff(spark, str(tmp_path)).orderBy(F.col("flight_date").desc()).collect()
    assert [r.status for r in out] == statuses[:8] and out[-1].misses == 7


def test_balanced_group_and_folds(spark, sf001):
    g = CL.build_datagroup(spark, sf001, seed=3)
    counts = {r.actual: r["count"] for r in g.groupBy("actual").count().collect()}
    assert counts[0] == counts[1] > 0
    again = CL.build_datagroup(spark, sf001, seed=3)
    assert sorted(g.collect()) == sorted(again.collect())
    f = CL.clip_fold_assignment(spark, sf001, k=5).where(F.col("kind") == "table").collect()
    for cls in (0, 1):
        sizes = [r.n for r in f if r.actual == cls]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == counts[cls]


def test_next_clips_are_unlabelled_and_repeatable(spark, sf001):
    pool = {r.chunk_id for r in CL.unlabeled_clips(spark, sf001).collect()}
    a = CL.next_clips_to_label(spark, sf001, n=10, seed=9).collect()
    b = CL.next_clips_to_label(spark, sf001, n=10, seed=9).collect()
    assert len(a) == 10 and {r.chunk_id for r in a} <= pool and sorted(a) == sorted(b)
