import glob
import os

import duckdb
import pytest

from quarry.plans import auctions, clips, delays, lyrics, turnstiles

CASES = {
    "permit_owner_flags": (auctions.permit_owner_flags, auctions.PERMIT_OWNER_FLAGS_SQL),
    "price_bins": (auctions.price_bins, auctions.PRICE_BINS_SQL),
    "auctions_in_box": (auctions.auctions_in_box, auctions.AUCTIONS_IN_BOX_SQL),
    "permit_counts": (auctions.permit_counts, auctions.PERMIT_COUNTS_SQL),
    "sale_renovation_followup": (auctions.sale_renovation_followup, auctions.SALE_RENOVATION_FOLLOWUP_SQL),
    "turnstile_health_report": (turnstiles.turnstile_health_report, turnstiles.TURNSTILE_HEALTH_REPORT_SQL),
    "neighborhood_investor_rate": (auctions.neighborhood_investor_rate, auctions.NEIGHBORHOOD_INVESTOR_RATE_SQL),
    "counter_deltas": (turnstiles.counter_deltas, turnstiles.COUNTER_DELTAS_SQL),
    "station_traffic_totals": (turnstiles.station_traffic_totals, turnstiles.STATION_TRAFFIC_TOTALS_SQL),
    "busiest_stations": (turnstiles.busiest_stations, turnstiles.BUSIEST_STATIONS_SQL),
    "flight_delay_clean": (delays.flight_delay_clean, delays.FLIGHT_DELAY_CLEAN_SQL),
    "lateness_by_calendar": (delays.lateness_by_calendar, delays.LATENESS_BY_CALENDAR_SQL),
    "unlabeled_clips": (clips.unlabeled_clips, clips.UNLABELED_CLIPS_SQL),
    "station_canonical_key": (turnstiles.station_canonical_key, turnstiles.STATION_CANONICAL_KEY_SQL),
    "counter_delta_filter": (turnstiles.counter_delta_filter, turnstiles.COUNTER_DELTA_FILTER_SQL),
    "entries_exits_stacked": (turnstiles.entries_exits_stacked, turnstiles.ENTRIES_EXITS_STACKED_SQL),
    "traffic_histogram": (turnstiles.traffic_histogram, turnstiles.TRAFFIC_HISTOGRAM_SQL),
    "readings_sorted_page": (turnstiles.readings_sorted_page, turnstiles.READINGS_SORTED_PAGE_SQL),
    "counter_delta_summary": (turnstiles.counter_delta_summary, turnstiles.COUNTER_DELTA_SUMMARY_SQL),
    "auction_complete_rows": (auctions.auction_complete_rows, auctions.AUCTION_COMPLETE_ROWS_SQL),
    "auction_column_profile": (auctions.auction_column_profile, auctions.AUCTION_COLUMN_PROFILE_SQL),
    "purchaser_class_balance": (auctions.purchaser_class_balance, auctions.PURCHASER_CLASS_BALANCE_SQL),
    "purchaser_mix_by_price_band": (auctions.purchaser_mix_by_price_band, auctions.PURCHASER_MIX_BY_PRICE_BAND_SQL),
    "auction_permit_join": (auctions.auction_permit_join, auctions.AUCTION_PERMIT_JOIN_SQL),
    "auction_permit_features": (auctions.auction_permit_features, auctions.AUCTION_PERMIT_FEATURES_SQL),
    "neighborhood_frequency_coverage": (auctions.neighborhood_frequency_coverage,
                                        auctions.NEIGHBORHOOD_FREQUENCY_COVERAGE_SQL),
    "neighborhood_rate_bins": (auctions.neighborhood_rate_bins, auctions.NEIGHBORHOOD_RATE_BINS_SQL),
    "apply_label_events": (clips.apply_label_events, clips.APPLY_LABEL_EVENTS_SQL),
    "label_status": (clips.label_status, clips.LABEL_STATUS_SQL),
    "lyrics_sentinel_cleanup": (lyrics.lyrics_sentinel_cleanup, lyrics.LYRICS_SENTINEL_CLEANUP_SQL),
    "lyrics_year_range_scan": (lyrics.lyrics_year_range_scan, lyrics.LYRICS_YEAR_RANGE_SCAN_SQL),
    "delay_temporal_split": (delays.delay_temporal_split, delays.DELAY_TEMPORAL_SPLIT_SQL),
    "lateness_iqr_filter": (delays.lateness_iqr_filter, delays.LATENESS_IQR_FILTER_SQL),
    "lateness_box_stats": (delays.lateness_box_stats, delays.LATENESS_BOX_STATS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v if v is None or isinstance(v, (int, str, bool)) else str(v)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data, "*.parquet")):
        table = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)
    got_df = job(spark, data)
    assert got_df.columns == cols
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=repr)
    assert got == want
