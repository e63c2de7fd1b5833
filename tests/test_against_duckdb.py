"""Every query against a DuckDB statement of the same result, on the small and the odd tables."""

import pytest

from flightdeck import queries as q
from flightdeck.operators import integrity, validation, versions
from flightdeck.plans import audits, disruptions, incremental, jobs, promotion, reports, restatements, silver
from flightdeck.streaming import reports as stream_reports
from tests.helpers import assert_same_rows, duck_result, duck_rows, spark_rows

CASES = {
    "airline_performance": (q.airline_performance, reports.AIRLINE_PERFORMANCE_SQL),
    "daily_summary": (q.daily_summary, reports.DAILY_SUMMARY_SQL),
    "airline_delay_profile": (q.airline_delay_profile, reports.AIRLINE_DELAY_PROFILE_SQL),
    "airline_scorecard": (q.airline_scorecard, reports.AIRLINE_SCORECARD_SQL),
    "cancellation_ranking": (q.cancellation_ranking, reports.CANCELLATION_RANKING_SQL),
    "worst_days": (q.worst_days, reports.WORST_DAYS_SQL),
    "top_delayed_airlines": (q.top_delayed_airlines, reports.TOP_DELAYED_AIRLINES_SQL),
    "first_days": (q.first_days, reports.FIRST_DAYS_SQL),
    "january_by_year": (q.january_by_year, reports.JANUARY_BY_YEAR_SQL),
    "origin_airport_performance": (q.origin_airport_performance, reports.ORIGIN_AIRPORT_PERFORMANCE_SQL),
    "destination_airport_performance": (
        q.destination_airport_performance,
        reports.DESTINATION_AIRPORT_PERFORMANCE_SQL,
    ),
    "route_performance": (q.route_performance, reports.ROUTE_PERFORMANCE_SQL),
    "airline_daily_performance": (q.airline_daily_performance, reports.AIRLINE_DAILY_PERFORMANCE_SQL),
    "origin_daily_summary": (q.origin_daily_summary, reports.ORIGIN_DAILY_SUMMARY_SQL),
    "state_daily_summary": (q.state_daily_summary, reports.STATE_DAILY_SUMMARY_SQL),
    "status_breakdown": (q.status_breakdown, reports.STATUS_BREAKDOWN_SQL),
    "daily_status_breakdown": (q.daily_status_breakdown, reports.DAILY_STATUS_BREAKDOWN_SQL),
    "long_delay_by_airline": (q.long_delay_by_airline, reports.LONG_DELAY_BY_AIRLINE_SQL),
    "worst_airport_days": (q.worst_airport_days, reports.WORST_AIRPORT_DAYS_SQL),
    "full_history_silver": (q.full_history_silver, silver.FULL_HISTORY_SILVER_SQL),
    "full_airline_performance": (q.full_airline_performance, reports.FULL_AIRLINE_PERFORMANCE_SQL),
    "full_daily_summary": (q.full_daily_summary, reports.FULL_DAILY_SUMMARY_SQL),
    "airline_month_performance": (q.airline_month_performance, reports.AIRLINE_MONTH_PERFORMANCE_SQL),
    "cancelled_flights": (q.cancelled_flights, integrity.CANCELLED_FLIGHTS_SQL),
    "date_parts_check": (q.date_parts_check, integrity.DATE_PARTS_CHECK_SQL),
    "orphan_flights": (q.orphan_flights, integrity.ORPHAN_FLIGHTS_SQL),
    "orphan_flight_count": (q.orphan_flight_count, integrity.ORPHAN_FLIGHT_COUNT_SQL),
    "distinct_airline_codes": (q.distinct_airline_codes, integrity.DISTINCT_AIRLINE_CODES_SQL),
    "unknown_airline_codes": (q.unknown_airline_codes, integrity.UNKNOWN_AIRLINE_CODES_SQL),
    "unknown_airport_codes": (q.unknown_airport_codes, integrity.UNKNOWN_AIRPORT_CODES_SQL),
    "orphan_airport_flights": (q.orphan_airport_flights, integrity.ORPHAN_AIRPORT_FLIGHTS_SQL),
    "shared_airline_names": (q.shared_airline_names, integrity.SHARED_AIRLINE_NAMES_SQL),
    "duplicate_dimension_codes": (q.duplicate_dimension_codes, integrity.DUPLICATE_DIMENSION_CODES_SQL),
    "flight_latest_version": (q.flight_latest_version, versions.FLIGHT_LATEST_VERSION_SQL),
    "exact_duplicate_flights": (q.exact_duplicate_flights, versions.EXACT_DUPLICATE_FLIGHTS_SQL),
    "flight_corrections": (q.flight_corrections, versions.FLIGHT_CORRECTIONS_SQL),
    "late_loaded_flights": (q.late_loaded_flights, validation.LATE_LOADED_FLIGHTS_SQL),
    "raw_schema_check": (q.raw_schema_check, validation.RAW_SCHEMA_CHECK_SQL),
    "quarantine_invalid_flights": (q.quarantine_invalid_flights, validation.QUARANTINE_INVALID_FLIGHTS_SQL),
    "load_promotion_gate": (q.load_promotion_gate, promotion.LOAD_VERDICTS_SQL),
    "bronze_ingest": (q.bronze_ingest, jobs.BRONZE_FLIGHTS_SQL),
    "silver_build": (q.silver_build, silver.SILVER_SQL),
    "gold_build": (q.gold_build, reports.AIRLINE_PERFORMANCE_SQL),
    "end_to_end_refresh": (q.end_to_end_refresh, reports.AIRLINE_PERFORMANCE_SQL),
    "layer_row_counts": (q.layer_row_counts, audits.LAYER_ROW_COUNTS_SQL),
    "layer_reconciliation": (q.layer_reconciliation, audits.LAYER_RECONCILIATION_SQL),
    "gold_consistency_check": (q.gold_consistency_check, audits.GOLD_CONSISTENCY_CHECK_SQL),
    "bronze_incremental_append": (q.bronze_incremental_append, jobs.BRONZE_FLIGHTS_SQL),
    "silver_upsert": (q.silver_upsert, incremental.UPSERTED_SILVER_SQL),
    "lake_upkeep": (q.lake_upkeep, incremental.UPDATED_AIRLINE_PERFORMANCE_SQL),
    "gold_incremental_refresh": (q.gold_incremental_refresh, incremental.UPSERTED_DAILY_SUMMARY_SQL),
    "streaming_bronze_ingest": (q.streaming_bronze_ingest, jobs.BRONZE_FLIGHTS_SQL),
    "streaming_silver_enrich": (q.streaming_silver_enrich, silver.SILVER_SQL),
    "streaming_daily_summary": (q.streaming_daily_summary, reports.DAILY_SUMMARY_SQL),
    "streaming_airline_kpis": (q.streaming_airline_kpis, reports.AIRLINE_PERFORMANCE_SQL),
    "streaming_load_volume": (q.streaming_load_volume, stream_reports.LOAD_VOLUME_SQL),
    "streaming_orphan_flights": (q.streaming_orphan_flights, integrity.ORPHAN_FLIGHTS_SQL),
    "streaming_aircraft_alerts": (q.streaming_aircraft_alerts, disruptions.LATE_TWICE_IN_A_ROW_SQL),
    "cancellation_reasons": (q.cancellation_reasons, reports.CANCELLATION_REASONS_SQL),
    "departure_hour_performance": (q.departure_hour_performance, reports.DEPARTURE_HOUR_PERFORMANCE_SQL),
    "day_of_week_performance": (q.day_of_week_performance, reports.DAY_OF_WEEK_PERFORMANCE_SQL),
    "airline_rolling_delay": (q.airline_rolling_delay, reports.AIRLINE_ROLLING_DELAY_SQL),
    "storm_day_impact": (q.storm_day_impact, reports.STORM_DAY_IMPACT_SQL),
    "storm_hub_impact": (q.storm_hub_impact, reports.STORM_HUB_IMPACT_SQL),
    "silver_overview": (q.silver_overview, silver.SILVER_OVERVIEW_SQL),
    "aircraft_delay_chains": (q.aircraft_delay_chains, disruptions.AIRCRAFT_DELAY_CHAINS_SQL),
    "route_disruption_recovery": (q.route_disruption_recovery, disruptions.ROUTE_DISRUPTION_RECOVERY_SQL),
    "daily_summary_restatements": (q.daily_summary_restatements, restatements.DAILY_SUMMARY_RESTATEMENTS_SQL),
    "silver_code_repair": (q.silver_code_repair, jobs.REPAIRED_SILVER_SQL),
    "parquet_scan": (q.parquet_scan, q.PARQUET_SCAN_SQL),
    "parquet_sink": (q.parquet_sink, q.PARQUET_SINK_SQL),
    "ingest_dimensions": (q.ingest_dimensions, q.INGEST_DIMENSIONS_SQL),
    "ingest_flights": (q.ingest_flights, q.MONTH_FILTER_SQL),
    "month_filter": (q.month_filter_query, q.MONTH_FILTER_SQL),
    "dimension_projection": (q.dimension_projection, q.DIMENSION_PROJECTION_SQL),
    "flight_date": (q.flight_date_query, q.FLIGHT_DATE_SQL),
    "cast_integers": (q.cast_integers, q.CAST_INTEGERS_SQL),
    "flight_status": (q.flight_status_query, q.FLIGHT_STATUS_SQL),
    "long_delay_flag": (q.long_delay_flag, q.LONG_DELAY_FLAG_SQL),
    "clean_flights": (q.clean_flights_query, q.CLEAN_FLIGHTS_SQL),
    "rate_percent": (q.rate_percent_query, q.RATE_PERCENT_SQL),
    "join_airline": (q.join_airline, q.JOIN_AIRLINE_SQL),
    "join_origin_airport": (q.join_origin_airport, q.JOIN_ORIGIN_AIRPORT_SQL),
    "join_dest_airport": (q.join_dest_airport, q.JOIN_DEST_AIRPORT_SQL),
    "enrich_flights": (q.enrich_flights_query, silver.SILVER_SQL),
    "group_count": (q.group_count, q.GROUP_COUNT_SQL),
    "group_sum": (q.group_sum, q.GROUP_SUM_SQL),
    "group_avg_rounded": (q.group_avg_rounded, q.GROUP_AVG_ROUNDED_SQL),
    "group_conditional_count": (q.group_conditional_count, q.GROUP_CONDITIONAL_COUNT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, data_root, name, folder):
    query, sql = CASES[name]
    root = f"{data_root}/{folder}"
    df = query(spark, root)
    columns, rows = duck_result(sql, root)
    assert df.columns == columns
    assert_same_rows(spark_rows(df), rows)


SORTED = {
    "airline_performance": (q.airline_performance, reports.AIRLINE_PERFORMANCE_SQL),
    "daily_summary": (q.daily_summary, reports.DAILY_SUMMARY_SQL),
    "cancellation_ranking": (q.cancellation_ranking, reports.CANCELLATION_RANKING_SQL),
    "worst_days": (q.worst_days, reports.WORST_DAYS_SQL),
    "airline_delay_profile": (q.airline_delay_profile, reports.AIRLINE_DELAY_PROFILE_SQL),
    "gold_build": (q.gold_build, reports.AIRLINE_PERFORMANCE_SQL),
    "streaming_daily_summary": (q.streaming_daily_summary, reports.DAILY_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(SORTED))
def test_ranked_reports_keep_their_order(spark, data_root, name):
    query, sql = SORTED[name]
    root = f"{data_root}/sf0.01"
    assert spark_rows(query(spark, root)) == duck_rows(sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unrounded_peer_delays_agree(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    expected = {row[0]: row[1:] for row in duck_rows(disruptions.AIRLINE_PEER_COMPARISON_SQL, root)}
    found = {row[0]: row[1:] for row in spark_rows(q.airline_peer_comparison(spark, root))}
    assert found.keys() == expected.keys() and found
    assert all(found[name] == pytest.approx(expected[name]) for name in found)
