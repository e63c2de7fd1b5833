"""Single-purpose variants of the edge fixture, one trap each."""

import pytest
from pyspark.sql import functions as F

from flightdeck.operators.cleaning import clean_flights
from flightdeck.operators.integrity import orphan_flights, unknown_airline_codes
from flightdeck.operators.lookups import enrich_flights
from flightdeck.plans import jobs, reports
from flightdeck.sources.lake import Lake
from tests.edge_fixture import AIRLINES_CSV, FLIGHTS_HEADER, FLIGHT_ROWS, flights_csv, write_raw


def _lake(work_dir, **tables):
    raw = write_raw(f"{work_dir}/raw", **tables)
    return Lake(f"{work_dir}/lake", raw=raw, raw_format="csv")


def _parts(spark, rows):
    return spark.createDataFrame(rows, "YEAR int, MONTH int, DAY int")


def test_null_date_part_gives_null_date(spark):
    df = _parts(spark, [(2015, 1, None), (None, 1, 5), (2015, 1, 5)])
    df = df.withColumns(
        {c: F.lit(0) for c in ("DEPARTURE_DELAY", "ARRIVAL_DELAY", "CANCELLED", "DIVERTED", "DISTANCE")}
    )
    dates = [r.FLIGHT_DATE for r in clean_flights(df).collect()]
    assert dates[:2] == [None, None] and str(dates[2]) == "2015-01-05"


def test_impossible_date_fails_strict_and_is_null_lenient(spark):
    df = _parts(spark, [(2015, 1, 32)]).withColumns(
        {c: F.lit(0) for c in ("DEPARTURE_DELAY", "ARRIVAL_DELAY", "CANCELLED", "DIVERTED", "DISTANCE")}
    )
    with pytest.raises(Exception):
        clean_flights(df).collect()
    assert clean_flights(df, lenient=True).first().FLIGHT_DATE is None


def test_malformed_delay_fails_strict_and_is_null_lenient(spark):
    df = spark.createDataFrame(
        [(2015, 1, 1, "abc", "15.9", 0, 0, 100)],
        "YEAR int, MONTH int, DAY int, ARRIVAL_DELAY string, DEPARTURE_DELAY string, "
        "CANCELLED int, DIVERTED int, DISTANCE int",
    )
    with pytest.raises(Exception):
        clean_flights(df).collect()
    row = clean_flights(df, lenient=True).first()
    assert row.ARRIVAL_DELAY is None and row.DEPARTURE_DELAY == 15


def test_numeric_airport_codes_match_nothing(spark, work_dir):
    rows = [r.replace(",AAA,BBB,", ",10397,10398,") for r in FLIGHT_ROWS]
    lake = _lake(work_dir, flights=flights_csv(rows))
    jobs.bronze_ingest(spark, lake)
    silver = jobs.silver_build(spark, lake)
    assert dict(silver.dtypes)["ORIGIN_AIRPORT"] in ("int", "string")
    numeric = silver.where(F.col("ORIGIN_AIRPORT").cast("string") == "10397")
    assert numeric.count() > 0
    assert numeric.where(F.col("ORIGIN_AIRPORT_NAME").isNotNull()).count() == 0


def test_repeated_dimension_code_fans_out(spark, work_dir):
    lake = _lake(work_dir, airlines=AIRLINES_CSV + "AA,Alpha Air Again\n")
    jobs.bronze_ingest(spark, lake)
    silver = jobs.silver_build(spark, lake)
    assert silver.where(F.col("AIRLINE") == "AA").count() == 2 * 5
    assert silver.count() == 12 + 5


def test_null_code_in_airlines(spark, work_dir):
    lake = _lake(work_dir, airlines=AIRLINES_CSV + ",Nobody Air\n")
    bronze = jobs.bronze_ingest(spark, lake).flights
    airlines = spark.read.parquet(lake.bronze("airlines"))
    assert sorted(r.FLIGHT_NUMBER for r in orphan_flights(bronze, airlines).collect()) == [9, 10]
    assert [r.AIRLINE for r in unknown_airline_codes(bronze, airlines).collect()] == ["ZZ"]


def _silver_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "AIRLINE_NAME string, CANCELLED int, FLIGHT_STATUS string, ARRIVAL_DELAY int, "
        "DEPARTURE_DELAY int, IS_LONG_DELAY boolean, FLIGHT_DATE date",
    )


def test_rate_divides_before_multiplying(spark):
    rows = [("X", 1 if i < 23 else 0, "OnTime", 0, 0, False, None) for i in range(160)]
    got = reports.airline_performance(_silver_rows(spark, rows)).first()
    assert got.cancellation_rate == 14.37


def test_mean_rounds_half_away_from_zero(spark):
    delays = [1] * 23 + [0] * 17
    rows = [("X", 0, "OnTime", d, 0, False, None) for d in delays]
    assert reports.airline_performance(_silver_rows(spark, rows)).first().avg_arrival_delay == 0.58


def test_top_k_ranks_the_whole_table_first(spark):
    import random

    means = list(range(12))
    random.Random(7).shuffle(means)
    rows = [(f"Air {m:02d}", 0, "OnTime", m, 0, False, None) for m in means]
    performance = reports.airline_performance(_silver_rows(spark, rows))
    top = reports.top_delayed_airlines(performance, 10)
    assert [r.AIRLINE_NAME for r in top.collect()] == [f"Air {m:02d}" for m in range(11, 1, -1)]


def test_extra_column_passes_through(spark, work_dir):
    header = FLIGHTS_HEADER + ",GATE"
    rows = [r + f",G{i}" for i, r in enumerate(FLIGHT_ROWS)]
    lake = _lake(work_dir, flights=flights_csv(rows, header))
    jobs.bronze_ingest(spark, lake)
    silver = jobs.silver_build(spark, lake)
    assert "GATE" in silver.columns
    assert silver.columns.index("GATE") == silver.columns.index("CANCELLED") + 1
    assert {r.GATE for r in silver.collect()} == {f"G{i}" for i in (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12)}


def test_no_january_rows_gives_empty_tables_with_schemas(spark, work_dir):
    rows = [r for r in FLIGHT_ROWS if r.split(",")[1] == "2"]
    lake = _lake(work_dir, flights=flights_csv(rows))
    performance = jobs.end_to_end_refresh(spark, lake)
    assert performance.count() == 0
    assert performance.columns == list(("AIRLINE_NAME",) + reports.AIRLINE_PERFORMANCE_MEASURES)
    daily = spark.read.parquet(lake.gold("daily_summary"))
    assert daily.count() == 0 and daily.columns == ["FLIGHT_DATE"] + list(reports.DAILY_SUMMARY_MEASURES)


def test_missing_airports_lands_the_rest_and_raises(spark, work_dir):
    lake = _lake(work_dir, airports=False)
    with pytest.raises(jobs.BronzeIngestError) as err:
        jobs.end_to_end_refresh(spark, lake)
    assert set(err.value.failures) == {"airports"}
    assert spark.read.parquet(lake.bronze("airlines")).count() == 5
    assert spark.read.parquet(lake.bronze("flights")).count() == 12
    with pytest.raises(Exception):
        spark.read.parquet(lake.silver).count()


def test_unreadable_bronze_stops_silver(spark, work_dir):
    lake = Lake(f"{work_dir}/empty-lake")
    with pytest.raises(jobs.TableReadError):
        jobs.silver_build(spark, lake)
    with pytest.raises(jobs.TableReadError):
        jobs.gold_build(spark, lake)


def test_enrichment_without_broadcast_gives_the_same_rows(spark, work_dir):
    lake = _lake(work_dir)
    bronze = jobs.bronze_ingest(spark, lake).flights
    airlines = spark.read.parquet(lake.bronze("airlines"))
    airports = spark.read.parquet(lake.bronze("airports"))
    cleaned = clean_flights(bronze)
    hinted = enrich_flights(cleaned, airlines, airports)
    planned = enrich_flights(cleaned, airlines, airports, broadcast_limit_bytes=0)
    assert sorted(map(tuple, hinted.collect()), key=str) == sorted(map(tuple, planned.collect()), key=str)
