"""Every named query as a function of (spark, root).

``root`` is a folder holding the raw tables ``flights.parquet``,
``airlines.parquet`` and ``airports.parquet``. Queries that only read build
their inputs lazily (bronze as a pushed-down month filter, silver as cleaning
plus broadcast lookups), so each runs as one Spark plan over the whole raw
tables. Queries that exercise the jobs write a fresh lake under the shared
``spark.checkpoint.dir`` folder and return what the job stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.casts import to_int
from flightdeck.functions.dates import flight_date
from flightdeck.functions.measures import rate_percent
from flightdeck.functions.status import flight_status, long_delay
from flightdeck.operators import integrity, sketches, validation, versions
from flightdeck.operators.cleaning import clean_flights, month_filter
from flightdeck.operators.lookups import (
    AIRLINE_LOOKUP,
    DEST_LOOKUP,
    ORIGIN_LOOKUP,
    broadcast_if_small,
    lookup,
    narrow_dimension,
)
from flightdeck.operators.summaries import summarize
from flightdeck.plans import audits, delay_summaries, disruptions, forecast, incremental, jobs, joint_disruptions, network, promotion, regimes, reports, restatements
from flightdeck.plans.duckdb_sql import naive_utc, rate, silver_cte, summary_sql
from flightdeck.plans.gold import read_gold, refresh_gold
from flightdeck.plans.silver import full_history_silver as _full_history_silver
from flightdeck.plans.silver import january_silver
from flightdeck.sources.files import read_parquet, write_parquet
from flightdeck.sources.lake import Lake, new_run_folder, raw_table
from flightdeck.sources.schemas import INTEGER_COLUMNS, silver_columns
from flightdeck.streaming import alerts, feeds, landing
from flightdeck.streaming import reports as stream_reports

log = logging.getLogger(__name__)


def raw_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw flights, airlines and airports tables under root."""
    return (
        raw_table(spark, root, "flights"),
        raw_table(spark, root, "airlines"),
        raw_table(spark, root, "airports"),
    )


def bronze_flights(spark: SparkSession, root: str) -> DataFrame:
    """January flights of every year, read lazily from the raw table."""
    return month_filter(raw_table(spark, root, "flights"))


def silver(spark: SparkSession, root: str) -> DataFrame:
    """January silver, built lazily from the raw tables."""
    return january_silver(*raw_tables(spark, root))


def full_silver(spark: SparkSession, root: str) -> DataFrame:
    """Full-history silver, built lazily from the raw tables."""
    return _full_history_silver(*raw_tables(spark, root))


# Reports over January silver.


def airline_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.airline_performance(silver(spark, root))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_summary(silver(spark, root))


def airline_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.airline_delay_profile(silver(spark, root))


def airline_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.airline_scorecard(silver(spark, root))


def cancellation_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.cancellation_ranking(silver(spark, root))


def worst_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.worst_days(silver(spark, root))


def top_delayed_airlines(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_delayed_airlines(airline_performance(spark, root), k)


def first_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.first_days(daily_summary(spark, root), k)


def january_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.january_by_year(silver(spark, root))


def origin_airport_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.origin_airport_performance(silver(spark, root))


def destination_airport_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.destination_airport_performance(silver(spark, root))


def route_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_performance(silver(spark, root))


def airline_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.airline_daily_performance(silver(spark, root))


def origin_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.origin_daily_summary(silver(spark, root))


def state_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_daily_summary(silver(spark, root))


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_breakdown(silver(spark, root))


def daily_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_status_breakdown(silver(spark, root))


def long_delay_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return reports.long_delay_by_airline(silver(spark, root))


def worst_airport_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.worst_airport_days(silver(spark, root), k)


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    return reports.cancellation_reasons(silver(spark, root))


def departure_hour_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.departure_hour_performance(silver(spark, root))


def day_of_week_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.day_of_week_performance(silver(spark, root))


def airline_rolling_delay(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """The trailing mean arrival delay per airline name over the whole history."""
    return reports.airline_rolling_delay(full_silver(spark, root), days)


def storm_day_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.storm_day_impact(silver(spark, root))


def storm_hub_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.storm_hub_impact(silver(spark, root))


def silver_overview(spark: SparkSession, root: str) -> DataFrame:
    """Each silver flight's date, airline name, origin city and status."""
    return silver(spark, root).select("FLIGHT_DATE", "AIRLINE_NAME", "ORIGIN_CITY", "FLIGHT_STATUS")


# Reports over full-history silver.


def full_airline_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.airline_performance(full_silver(spark, root))


def full_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_summary(full_silver(spark, root))


def airline_month_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.airline_month_performance(full_silver(spark, root))


# Checks over bronze flights and the dimensions.


def cancelled_flights(spark: SparkSession, root: str) -> DataFrame:
    return integrity.cancelled_flights(bronze_flights(spark, root))


def date_parts_check(spark: SparkSession, root: str) -> DataFrame:
    return integrity.date_parts_check(bronze_flights(spark, root))


def orphan_flights(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_flights(bronze_flights(spark, root), raw_table(spark, root, "airlines"))


def orphan_flight_count(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_flight_count(bronze_flights(spark, root), raw_table(spark, root, "airlines"))


def distinct_airline_codes(spark: SparkSession, root: str) -> DataFrame:
    return integrity.distinct_airline_codes(bronze_flights(spark, root))


def unknown_airline_codes(spark: SparkSession, root: str) -> DataFrame:
    return integrity.unknown_airline_codes(bronze_flights(spark, root), raw_table(spark, root, "airlines"))


def unknown_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    return integrity.unknown_airport_codes(bronze_flights(spark, root), raw_table(spark, root, "airports"))


def orphan_airport_flights(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_airport_flights(bronze_flights(spark, root), raw_table(spark, root, "airports"))


def shared_airline_names(spark: SparkSession, root: str) -> DataFrame:
    return integrity.shared_airline_names(raw_table(spark, root, "airlines"))


def duplicate_dimension_codes(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_dimension_codes(
        raw_table(spark, root, "airlines"), raw_table(spark, root, "airports")
    )


# Version handling and validation over raw flights.


def flight_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_versions(raw_table(spark, root, "flights"))


def exact_duplicate_flights(spark: SparkSession, root: str) -> DataFrame:
    return versions.exact_duplicates(raw_table(spark, root, "flights"))


def flight_corrections(spark: SparkSession, root: str) -> DataFrame:
    return versions.corrections(raw_table(spark, root, "flights"))


def late_loaded_flights(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    return validation.late_loaded(raw_table(spark, root, "flights"), days)


def raw_schema_check(spark: SparkSession, root: str) -> DataFrame:
    return validation.raw_schema_check(spark, raw_table(spark, root, "flights"))


def quarantine_invalid_flights(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation job into a fresh lake; return the quarantined rows."""
    return jobs.quarantine_build(spark, _fresh_lake(spark, root, "quarantine"))


def load_promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass each daily load on to a fresh lake or hold it back; return the verdicts."""
    return promotion.promote_loads(spark, _fresh_lake(spark, root, "promotion"))


# Sketches.


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.arrival_delay_quantiles(silver(spark, root))


def approx_route_count_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_route_count(full_silver(spark, root))


def approx_daily_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_aircraft(full_silver(spark, root))


# How delays spread and last, over the full history.


def airline_peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    return disruptions.airline_peer_comparison(full_silver(spark, root))


def aircraft_delay_chains(spark: SparkSession, root: str) -> DataFrame:
    return disruptions.aircraft_delay_chains(raw_table(spark, root, "flights"))


def route_disruption_recovery(spark: SparkSession, root: str) -> DataFrame:
    return disruptions.route_disruption_recovery(full_silver(spark, root))


def daily_summary_restatements(spark: SparkSession, root: str) -> DataFrame:
    return restatements.daily_summary_restatements(raw_table(spark, root, "flights"))


def airport_network_influence(spark: SparkSession, root: str) -> DataFrame:
    return network.airport_network_influence(raw_table(spark, root, "flights"), raw_table(spark, root, "airports"))


def airports_disrupted_together(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    return joint_disruptions.airports_disrupted_together(raw_table(spark, root, "flights"), min_share)


def route_delay_regimes(spark: SparkSession, root: str) -> DataFrame:
    return regimes.route_delay_regimes(raw_table(spark, root, "flights"))


def delay_forecast(spark: SparkSession, root: str, cutoff: str = "2024-01-01") -> DataFrame:
    return forecast.delay_forecast(raw_table(spark, root, "flights"), cutoff)


# Jobs, each run into a fresh lake under the shared scratch folder.


def _fresh_lake(spark: SparkSession, root: str, label: str) -> Lake:
    return Lake(new_run_folder(spark, label), raw=root)


def bronze_ingest(spark: SparkSession, root: str, month: int = 1) -> DataFrame:
    return jobs.bronze_ingest(spark, _fresh_lake(spark, root, "bronze"), month=month).flights


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    lake = _fresh_lake(spark, root, "silver")
    jobs.bronze_ingest(spark, lake)
    return jobs.silver_build(spark, lake)


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    lake = _fresh_lake(spark, root, "gold")
    jobs.bronze_ingest(spark, lake)
    jobs.silver_build(spark, lake)
    return jobs.gold_build(spark, lake)


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    return jobs.end_to_end_refresh(spark, _fresh_lake(spark, root, "refresh"))


def full_history_silver(spark: SparkSession, root: str) -> DataFrame:
    """Build and store full-history silver in a fresh lake; return the stored table."""
    return jobs.full_history_silver_build(spark, _fresh_lake(spark, root, "full-history"))


def silver_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Build and store full-history silver over flights with repaired codes in a fresh lake."""
    return jobs.repaired_silver_build(spark, _fresh_lake(spark, root, "code-repair"))


def _refreshed_lake(spark: SparkSession, root: str, label: str) -> Lake:
    lake = _fresh_lake(spark, root, label)
    jobs.end_to_end_refresh(spark, lake)
    return lake


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.layer_row_counts(spark, _refreshed_lake(spark, root, "row-counts"))


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audits.layer_reconciliation(spark, _refreshed_lake(spark, root, "reconciliation"))


def gold_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return audits.gold_consistency_check(spark, _refreshed_lake(spark, root, "consistency"))


# Incremental loads.


def bronze_incremental_append(spark: SparkSession, root: str, t0=None, t1=None) -> DataFrame:
    """Append the January rows with t0 < LOADED_AT <= t1 to a bronze that holds those up to t0.

    Without t0 bronze starts empty; t1 defaults to the latest load.
    """
    lake, flights = _fresh_lake(spark, root, "bronze-append"), raw_table(spark, root, "flights")
    if t0 is not None:
        incremental.append_bronze_window(spark, flights, lake, t1=t0)
    return incremental.append_bronze_window(spark, flights, lake, t1=t1)


def _half_merged(spark: SparkSession, root: str, label: str) -> tuple[Lake, list[DataFrame]]:
    """A lake whose silver holds the first of two load batches, and the second batch and dimensions.

    The batches split the load history at the median load time of the January
    rows, so the second batch carries late rows and corrected versions of
    flights already merged.
    """
    flights, airlines, airports = raw_tables(spark, root)
    lake, cut = _fresh_lake(spark, root, label), incremental.median_load_micros(flights)
    first = incremental.loaded_between(flights, None, cut)
    incremental.merge_into_silver(spark, first, airlines, airports, lake.silver)
    return lake, [incremental.loaded_between(flights, cut), airlines, airports]


def silver_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the loads up to the January median load time into silver, then the rest."""
    lake, second = _half_merged(spark, root, "silver-upsert")
    incremental.merge_into_silver(spark, *second, lake.silver)
    return incremental.read_silver(spark, lake.silver, silver_columns(second[0].columns))


def gold_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build gold from the first merged batch, merge the second, refresh only touched dates."""
    lake, second = _half_merged(spark, root, "gold-refresh")
    jobs.gold_build(spark, lake)
    refresh_gold(spark, lake, incremental.merge_into_silver(spark, *second, lake.silver))
    return read_gold(spark, lake, "daily_summary")


def lake_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Build a lake from the first half of all loads, then bring it up to date in two runs."""
    lake, flights = _fresh_lake(spark, root, "upkeep"), raw_table(spark, root, "flights")
    cut = incremental.median_load_micros(flights)
    for name in ("airlines", "airports"):
        write_parquet(raw_table(spark, root, name), lake.bronze(name))
    incremental.append_bronze_window(spark, flights, lake, t1=cut)
    jobs.silver_build(spark, lake)
    jobs.gold_build(spark, lake)
    incremental.update_lake(spark, lake, t1=incremental.median_load_micros(incremental.loaded_between(flights, cut)))
    return incremental.update_lake(spark, lake)


def delay_summary_store(spark: SparkSession, root: str, ranges=None) -> DataFrame:
    """Store the delay summaries of the first half of all loads, renew the dates of the rest, and read all ranges."""
    flights, airlines, airports = raw_tables(spark, root)
    path = f"{_fresh_lake(spark, root, 'delay-summaries').root}/gold/delay_summaries"
    cut = incremental.median_load_micros(flights)
    build = lambda rows: _full_history_silver(rows, airlines, airports)
    delay_summaries.store_delay_summaries(build(incremental.loaded_between(flights, None, cut)), path)
    new = build(incremental.loaded_between(flights, cut)).select("FLIGHT_DATE").dropna().distinct()
    delay_summaries.store_delay_summaries(build(flights), path, [row[0] for row in new.collect()])
    return delay_summaries.delays_in_ranges(spark, path, ranges)


# Streaming jobs, each run until it has caught up with the landed files.


def _stream_source(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parquet_stream(spark, f"{root}/flights.parquet")


def streaming_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "stream-bronze")
    bronze = f"{run}/bronze/flights"
    feeds.run_to_completion(
        landing.start_bronze_landing(_stream_source(spark, root), bronze, f"{run}/_checkpoints/bronze")
    )
    return read_parquet(spark, bronze)


def streaming_silver_enrich(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "stream-silver")
    bronze, silver_path = f"{run}/bronze/flights", f"{run}/silver/flights_enriched"
    feeds.run_to_completion(
        landing.start_bronze_landing(_stream_source(spark, root), bronze, f"{run}/_checkpoints/bronze")
    )
    _, airlines, airports = raw_tables(spark, root)
    feeds.run_to_completion(
        landing.start_silver_enrichment(
            feeds.parquet_stream(spark, bronze),
            airlines,
            airports,
            silver_path,
            f"{run}/_checkpoints/silver",
        )
    )
    return read_parquet(spark, silver_path)


def _maintained(spark: SparkSession, root: str, label: str, build, order) -> DataFrame:
    run = new_run_folder(spark, label)
    table = f"{run}/gold/{label}"
    feeds.run_to_completion(
        stream_reports.start_maintained_report(
            _stream_source(spark, root), build, table, f"{run}/_checkpoints/{label}", label
        )
    )
    return read_parquet(spark, table).orderBy(*order)


def streaming_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    _, airlines, airports = raw_tables(spark, root)
    return _maintained(
        spark,
        root,
        "daily_summary",
        lambda rows: reports.daily_summary(january_silver(rows, airlines, airports), ordered=False),
        reports.date_order(),
    )


def streaming_airline_kpis(spark: SparkSession, root: str) -> DataFrame:
    _, airlines, airports = raw_tables(spark, root)
    return _maintained(
        spark,
        root,
        "airline_performance",
        lambda rows: reports.airline_performance(january_silver(rows, airlines, airports), ordered=False),
        reports.worst_arrival_first(),
    )


def streaming_load_volume(spark: SparkSession, root: str) -> DataFrame:
    return _maintained(
        spark, root, "load_volume", stream_reports.load_volume, (F.asc("window_start"),)
    )


def streaming_orphan_flights(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "stream-orphans")
    table = f"{run}/alerts/orphan_flights"
    feeds.run_to_completion(
        landing.start_orphan_alerts(
            _stream_source(spark, root),
            raw_table(spark, root, "airlines"),
            table,
            f"{run}/_checkpoints/orphans",
        )
    )
    return read_parquet(spark, table)


def streaming_aircraft_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft that arrive late twice in a row, from flights read as a stream."""
    run = new_run_folder(spark, "stream-aircraft")
    table = f"{run}/alerts/late_twice"
    feeds.run_to_completion(
        alerts.start_aircraft_alerts(_stream_source(spark, root), f"{run}/seen/flights", table, f"{run}/_checkpoints/aircraft")
    )
    return alerts.read_alerts(spark, table)


# Building blocks, each applied to the whole tables.


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw flights table as stored."""
    return read_parquet(spark, f"{root}/flights.parquet")


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw flights table through the Parquet sink into a fresh folder; read it back."""
    path = f"{new_run_folder(spark, 'parquet-sink')}/flights"
    write_parquet(raw_table(spark, root, "flights"), path)
    return read_parquet(spark, path)


def _bronze_lake(spark: SparkSession, root: str, label: str) -> Lake:
    return _fresh_lake(spark, root, label)


def ingest_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Land airlines and airports whole as bronze tables; return the landed airports."""
    lake = _bronze_lake(spark, root, "dimensions")
    for name in ("airlines", "airports"):
        write_parquet(lake.read_raw(spark, name), lake.bronze(name))
    return read_parquet(spark, lake.bronze("airports"))


def ingest_flights(spark: SparkSession, root: str, month: int = 1) -> DataFrame:
    """Land the month's flights as the bronze flights table; return the landed rows."""
    result = jobs.bronze_ingest(spark, _bronze_lake(spark, root, "flights"), month=month)
    log.info("bronze flights: %d rows kept", result.flights_kept)
    return result.flights


def month_filter_query(spark: SparkSession, root: str, month: int = 1) -> DataFrame:
    return month_filter(raw_table(spark, root, "flights"), month)


def dimension_projection(spark: SparkSession, root: str) -> DataFrame:
    """The airports lookup in its origin role: key and renamed attributes."""
    return narrow_dimension(raw_table(spark, root, "airports"), "IATA_CODE", ORIGIN_LOOKUP, "IATA_CODE")


def flight_date_query(spark: SparkSession, root: str) -> DataFrame:
    """Bronze flights with the date built from their parts."""
    return bronze_flights(spark, root).withColumn("FLIGHT_DATE", flight_date())


def cast_integers(spark: SparkSession, root: str) -> DataFrame:
    """Bronze flights with delays, flags and distance cast to int in place."""
    bronze = bronze_flights(spark, root)
    types = {f.name: f.dataType for f in bronze.schema.fields}
    return bronze.withColumns({c: to_int(c, types[c]) for c in INTEGER_COLUMNS})


def flight_status_query(spark: SparkSession, root: str) -> DataFrame:
    """Cast bronze flights with their status label."""
    return cast_integers(spark, root).withColumn("FLIGHT_STATUS", flight_status())


def long_delay_flag(spark: SparkSession, root: str) -> DataFrame:
    """Cast bronze flights with the long-delay flag."""
    return cast_integers(spark, root).withColumn("IS_LONG_DELAY", long_delay())


def clean_flights_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_flights(bronze_flights(spark, root))


def rate_percent_query(spark: SparkSession, root: str) -> DataFrame:
    """Per raw airline code: flights, cancellations and the cancellation rate."""
    counts = bronze_flights(spark, root).groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("CANCELLED").alias("total_cancelled"),
    )
    return counts.withColumn("cancellation_rate", rate_percent("total_cancelled", "total_flights"))


def _single_lookup(spark: SparkSession, root: str, dim_name: str, fact_key: str, columns: dict) -> DataFrame:
    dim = narrow_dimension(raw_table(spark, root, dim_name), "IATA_CODE", columns, "__code")
    return lookup(bronze_flights(spark, root), broadcast_if_small(dim), fact_key, "__code")


def join_airline(spark: SparkSession, root: str) -> DataFrame:
    return _single_lookup(spark, root, "airlines", "AIRLINE", AIRLINE_LOOKUP)


def join_origin_airport(spark: SparkSession, root: str) -> DataFrame:
    return _single_lookup(spark, root, "airports", "ORIGIN_AIRPORT", ORIGIN_LOOKUP)


def join_dest_airport(spark: SparkSession, root: str) -> DataFrame:
    return _single_lookup(spark, root, "airports", "DESTINATION_AIRPORT", DEST_LOOKUP)


def enrich_flights_query(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root)


def _by_airline(spark: SparkSession, root: str, measure: str) -> DataFrame:
    return summarize(silver(spark, root), ["AIRLINE_NAME"], [measure])


def group_count(spark: SparkSession, root: str) -> DataFrame:
    return _by_airline(spark, root, "total_flights")


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    return _by_airline(spark, root, "total_cancelled")


def group_avg_rounded(spark: SparkSession, root: str) -> DataFrame:
    return _by_airline(spark, root, "avg_arrival_delay")


def group_conditional_count(spark: SparkSession, root: str) -> DataFrame:
    return _by_airline(spark, root, "total_delayed_flights")


# DuckDB statements of the same results, for the tests: the building blocks.
_JANUARY = "(SELECT * FROM flights WHERE MONTH = 1)"
_CASTS = (
    "* REPLACE (CAST(trunc(DEPARTURE_DELAY) AS INTEGER) AS DEPARTURE_DELAY, "
    "CAST(trunc(ARRIVAL_DELAY) AS INTEGER) AS ARRIVAL_DELAY, CAST(DISTANCE AS INTEGER) AS DISTANCE, "
    "CAST(DIVERTED AS INTEGER) AS DIVERTED, CAST(CANCELLED AS INTEGER) AS CANCELLED)"
)
_STATUS = (
    "CASE WHEN CANCELLED = 1 THEN 'Cancelled' WHEN DIVERTED = 1 THEN 'Diverted' "
    "WHEN ARRIVAL_DELAY > 15 THEN 'Delayed' ELSE 'OnTime' END"
)
_FLIGHT_DATE = f"SELECT *, make_date(YEAR, MONTH, DAY) AS FLIGHT_DATE FROM {_JANUARY}"
_CAST_INTEGERS = f"SELECT {_CASTS} FROM {_JANUARY}"
PARQUET_SCAN_SQL = naive_utc("SELECT * FROM flights")
PARQUET_SINK_SQL = naive_utc("SELECT * FROM flights")
INGEST_DIMENSIONS_SQL = "SELECT * FROM airports"
MONTH_FILTER_SQL = naive_utc("SELECT * FROM flights WHERE MONTH = 1")
DIMENSION_PROJECTION_SQL = (
    "SELECT IATA_CODE, AIRPORT AS ORIGIN_AIRPORT_NAME, CITY AS ORIGIN_CITY, STATE AS ORIGIN_STATE FROM airports"
)
FLIGHT_DATE_SQL = naive_utc(_FLIGHT_DATE)
CAST_INTEGERS_SQL = naive_utc(_CAST_INTEGERS)
FLIGHT_STATUS_SQL = naive_utc(f"SELECT *, {_STATUS} AS FLIGHT_STATUS FROM ({_CAST_INTEGERS})")
LONG_DELAY_FLAG_SQL = naive_utc(
    f"SELECT *, coalesce(ARRIVAL_DELAY > 60, false) AS IS_LONG_DELAY FROM ({_CAST_INTEGERS})"
)
CLEAN_FLIGHTS_SQL = naive_utc(
    f"SELECT *, {_STATUS} AS FLIGHT_STATUS, coalesce(ARRIVAL_DELAY > 60, false) AS IS_LONG_DELAY "
    f"FROM (SELECT *, make_date(YEAR, MONTH, DAY) AS FLIGHT_DATE FROM ({_CAST_INTEGERS}))"
)
RATE_PERCENT_SQL = (
    "SELECT AIRLINE, CAST(count(*) AS BIGINT) AS total_flights, CAST(sum(CANCELLED) AS BIGINT) AS total_cancelled, "
    + rate("sum(CANCELLED)", "count(*)")
    + f" AS cancellation_rate FROM {_JANUARY} GROUP BY AIRLINE"
)
JOIN_AIRLINE_SQL = naive_utc(
    f"SELECT f.*, a.AIRLINE AS AIRLINE_NAME FROM {_JANUARY} f LEFT JOIN airlines a ON f.AIRLINE = a.IATA_CODE"
)
JOIN_ORIGIN_AIRPORT_SQL = naive_utc(
    "SELECT f.*, a.AIRPORT AS ORIGIN_AIRPORT_NAME, a.CITY AS ORIGIN_CITY, a.STATE AS ORIGIN_STATE "
    f"FROM {_JANUARY} f LEFT JOIN airports a ON f.ORIGIN_AIRPORT = a.IATA_CODE"
)
JOIN_DEST_AIRPORT_SQL = naive_utc(
    "SELECT f.*, a.AIRPORT AS DEST_AIRPORT_NAME, a.CITY AS DEST_CITY, a.STATE AS DEST_STATE "
    f"FROM {_JANUARY} f LEFT JOIN airports a ON f.DESTINATION_AIRPORT = a.IATA_CODE"
)
GROUP_COUNT_SQL = silver_cte() + summary_sql(["AIRLINE_NAME"], ["total_flights"])
GROUP_SUM_SQL = silver_cte() + summary_sql(["AIRLINE_NAME"], ["total_cancelled"])
GROUP_AVG_ROUNDED_SQL = silver_cte() + summary_sql(["AIRLINE_NAME"], ["avg_arrival_delay"])
GROUP_CONDITIONAL_COUNT_SQL = silver_cte() + summary_sql(["AIRLINE_NAME"], ["total_delayed_flights"])
