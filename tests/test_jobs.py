"""Each warehouse job against its reference SQL over the small and the odd extracts."""

import os

import pytest

from starprep.plans import cards, dimensions, facts, journeys, loads, marts, quality, reports, transforms
from tests.oracle import assert_same

JOBS = {
    "oslo_daily_event_counts": (reports.run_oslo_daily_event_counts, reports.OSLO_DAILY_EVENT_COUNTS_SQL),
    "daily_taps_by_stop": (reports.run_daily_taps_by_stop, reports.DAILY_TAPS_BY_STOP_SQL),
    "hourly_check_ins_by_line": (reports.run_hourly_check_ins_by_line, reports.HOURLY_CHECK_INS_BY_LINE_SQL),
    "dst_change_hour_profile": (reports.run_dst_change_hour_profile, reports.DST_CHANGE_HOUR_PROFILE_SQL),
    "top_stops_by_month": (reports.run_top_stops_by_month, reports.TOP_STOPS_BY_MONTH_SQL),
    "taps_by_zone_and_category": (reports.run_taps_by_zone_and_category, reports.TAPS_BY_ZONE_AND_CATEGORY_SQL),
    "late_tap_arrivals": (reports.run_late_tap_arrivals, reports.LATE_TAP_ARRIVALS_SQL),
    "card_first_last_use": (reports.run_card_first_last_use, reports.CARD_FIRST_LAST_USE_SQL),
    "card_journeys": (reports.run_card_journeys, reports.CARD_JOURNEYS_SQL),
    "daily_trip_punctuality": (reports.run_daily_trip_punctuality, reports.DAILY_TRIP_PUNCTUALITY_SQL),
    "monthly_revenue_by_product": (reports.run_monthly_revenue_by_product, reports.MONTHLY_REVENUE_BY_PRODUCT_SQL),
    "top_up_price_check": (reports.run_top_up_price_check, reports.TOP_UP_PRICE_CHECK_SQL),
    "fact_tap_card_version_asof": (reports.run_fact_tap_card_version_asof, reports.FACT_TAP_CARD_VERSION_ASOF_SQL),
    "resolve_card_replacements": (reports.run_resolve_card_replacements, reports.RESOLVE_CARD_REPLACEMENTS_SQL),
    "trip_occupancy": (reports.run_trip_occupancy, reports.TRIP_OCCUPANCY_SQL),
    "stop_pair_flows": (reports.run_stop_pair_flows, reports.STOP_PAIR_FLOWS_SQL),
    "load_dim_zone": (dimensions.run_load_dim_zone, dimensions.LOAD_DIM_ZONE_SQL),
    "load_dim_line": (dimensions.run_load_dim_line, dimensions.LOAD_DIM_LINE_SQL),
    "load_dim_stop": (dimensions.run_load_dim_stop, dimensions.LOAD_DIM_STOP_SQL),
    "load_dim_fare_product": (dimensions.run_load_dim_fare_product, dimensions.LOAD_DIM_FARE_PRODUCT_SQL),
    "load_dim_card_current": (dimensions.run_load_dim_card_current, dimensions.LOAD_DIM_CARD_CURRENT_SQL),
    "load_dim_card_history": (dimensions.run_load_dim_card_history, dimensions.LOAD_DIM_CARD_HISTORY_SQL),
    "load_dim_date": (dimensions.run_load_dim_date, dimensions.LOAD_DIM_DATE_SQL),
    "load_fact_tap": (facts.run_load_fact_tap, facts.LOAD_FACT_TAP_SQL),
    "load_fact_trip": (facts.run_load_fact_trip, facts.LOAD_FACT_TRIP_SQL),
    "load_fact_top_up": (facts.run_load_fact_top_up, facts.LOAD_FACT_TOP_UP_SQL),
    "load_fact_journey": (journeys.run_load_fact_journey, journeys.LOAD_FACT_JOURNEY_SQL),
    "operator_revenue": (journeys.run_operator_revenue, journeys.OPERATOR_REVENUE_SQL),
    "incremental_fact_tap_load": (loads.run_incremental_fact_tap_load, facts.LOAD_FACT_TAP_SQL),
    "backfill_fact_tap_by_month": (loads.run_backfill_fact_tap_by_month, facts.LOAD_FACT_TAP_SQL),
    "rewrite_fact_tap_day": (loads.run_rewrite_fact_tap_day, loads.REWRITE_FACT_TAP_DAY_SQL),
    "upsert_dim_card": (loads.run_upsert_dim_card, loads.UPSERT_DIM_CARD_SQL),
    "merge_card_history": (cards.run_merge_card_history, cards.MERGE_CARD_HISTORY_SQL),
    "load_inferred_cards": (cards.run_load_inferred_cards, cards.LOAD_INFERRED_CARDS_SQL),
    "load_fact_card_month": (cards.run_load_fact_card_month, cards.LOAD_FACT_CARD_MONTH_SQL),
    "erase_card_holders": (cards.run_erase_card_holders, cards.ERASE_CARD_HOLDERS_SQL),
    "load_mart_line_day": (marts.run_load_mart_line_day, marts.LOAD_MART_LINE_DAY_SQL),
    "publish_rider_statistics": (marts.run_publish_rider_statistics, marts.PUBLISH_RIDER_STATISTICS_SQL),
    "duplicate_delivery_report": (quality.run_duplicate_delivery_report, quality.DUPLICATE_DELIVERY_REPORT_SQL),
    "stop_register_conflicts": (quality.run_stop_register_conflicts, quality.STOP_REGISTER_CONFLICTS_SQL),
    "quarantine_invalid_taps": (quality.run_quarantine_invalid_taps, quality.QUARANTINE_INVALID_TAPS_SQL),
    "orphan_references": (quality.run_orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "unknown_member_counts": (quality.run_unknown_member_counts, quality.UNKNOWN_MEMBER_COUNTS_SQL),
    "null_profile": (quality.run_null_profile, quality.NULL_PROFILE_SQL),
    "validate_landing_schemas": (quality.run_validate_landing_schemas, quality.VALIDATE_LANDING_SCHEMAS_SQL),
    "select_rename_map": (transforms.run_select_rename_map, transforms.SELECT_RENAME_MAP_SQL),
    "select_rename_ordered": (transforms.run_select_rename_ordered, transforms.SELECT_RENAME_ORDERED_SQL),
    "fill_nulls": (transforms.run_fill_nulls, transforms.FILL_NULLS_SQL),
    "fill_nulls_prefixed": (transforms.run_fill_nulls_prefixed, transforms.FILL_NULLS_PREFIXED_SQL),
    "fill_zero": (transforms.run_fill_zero, transforms.FILL_ZERO_SQL),
    "fill_minus_one": (transforms.run_fill_minus_one, transforms.FILL_MINUS_ONE_SQL),
    "fill_minus_two": (transforms.run_fill_minus_two, transforms.FILL_MINUS_TWO_SQL),
    "fill_nd": (transforms.run_fill_nd, transforms.FILL_ND_SQL),
    "fill_na": (transforms.run_fill_na, transforms.FILL_NA_SQL),
    "date_key": (transforms.run_date_key, transforms.DATE_KEY_SQL),
    "date_key_month": (transforms.run_date_key_month, transforms.DATE_KEY_MONTH_SQL),
    "date_key_hour": (transforms.run_date_key_hour, transforms.DATE_KEY_HOUR_SQL),
    "time_key_hhmm": (transforms.run_time_key_hhmm, transforms.TIME_KEY_HHMM_SQL),
    "date_key_overflow": (transforms.run_date_key_overflow, transforms.DATE_KEY_OVERFLOW_SQL),
    "utc_to_zone": (transforms.run_utc_to_zone, transforms.UTC_TO_ZONE_SQL),
    "utc_to_oslo": (transforms.run_utc_to_oslo, transforms.UTC_TO_OSLO_SQL),
    "surrogate_key_dense": (transforms.run_surrogate_key_dense, transforms.SURROGATE_KEY_DENSE_SQL),
    "schema_gate": (transforms.run_schema_gate, transforms.SCHEMA_GATE_SQL),
}

SLOW = {"incremental_fact_tap_load", "backfill_fact_tap_by_month", "rewrite_fact_tap_day", "erase_card_holders"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = JOBS[name]
    source = os.path.join(data_dir, "sf0.001")
    assert_same(job(spark, source), sql, source)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_job_on_odd_rows_in_another_session_zone(spark, data_dir, name):
    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd extracts next to the scale folders")
    job, sql = JOBS[name]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, odd), sql, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
