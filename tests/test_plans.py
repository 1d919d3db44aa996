"""Physical-plan checks: no Cartesian products, no nested-loop joins, no row-at-a-time Python."""

import pytest

from quarry.plans import auctions, delays, lyrics, turnstiles

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    turnstiles.station_traffic_totals, turnstiles.counter_anomaly_context, turnstiles.station_proximity_weight,
    auctions.multi_radius_features, auctions.auction_radius_neighbors, auctions.permit_counts,
    auctions.neighborhood_rate_null_band, delays.miss_streak_cutoff, delays.flight_arrivals_upsert,
    lyrics.lyric_spell_correct, lyrics.lyric_tfidf,
])
def test_no_pairwise_or_row_python_operators(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(b in plan for b in BANNED), plan


def test_counter_chain_shuffles_once_by_device(spark, sf001):
    from quarry.operators import counters as C
    df = C.with_deltas(C.clean_readings(turnstiles._raw(spark, sf001)))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(auctions.permit_owner_flags(spark, sf001))
    assert "ReadSchema: struct<permitnumber:string,owner_city:string,owner_state:string>" in plan
