"""Version handling, validation and dimension checks on small hand-built rows.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from flightdeck.operators import integrity, validation, versions
from flightdeck.plans import audits, jobs
from flightdeck.sources.lake import Lake
from flightdeck.sources.schemas import FLIGHTS_SCHEMA

UTC = dt.timezone.utc


def _flight(year=2023, month=1, day=5, airline="NV", number=100, origin="AAA", dest="BBB",
            dep_delay=0.0, arr_delay=0.0, cancelled=0, diverted=0, loaded=None, tail="N1"):
    loaded = loaded or dt.datetime(2023, 1, 6, 1, 0, tzinfo=UTC)
    return (year, month, day, 4, airline, number, tail, origin, dest, 900, 905, dep_delay, arr_delay,
            500, diverted, cancelled, None, loaded)


def _flights(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def test_latest_version_keeps_last_load_and_collapses_repeats(spark):
    t1 = dt.datetime(2023, 1, 6, 1, tzinfo=UTC)
    t2 = dt.datetime(2023, 1, 9, 1, tzinfo=UTC)
    rows = [
        _flight(loaded=t1, arr_delay=10.0),
        _flight(loaded=t2, arr_delay=50.0, cancelled=1),
        _flight(loaded=t2, arr_delay=50.0, cancelled=1),
        _flight(airline=None, loaded=t1),
        _flight(airline=None, loaded=t1),
        _flight(day=None, loaded=t1, arr_delay=1.0),
        _flight(day=None, loaded=t2, arr_delay=2.0),
    ]
    got = versions.latest_versions(_flights(spark, rows)).collect()
    assert len(got) == 3
    by_key = {(r.DAY, r.AIRLINE): r for r in got}
    assert by_key[(5, "NV")].ARRIVAL_DELAY == 50.0 and by_key[(5, "NV")].CANCELLED == 1
    assert by_key[(None, "NV")].ARRIVAL_DELAY == 2.0
    assert (5, None) in by_key
    assert versions.latest_versions(_flights(spark, rows)).columns == [f.name for f in FLIGHTS_SCHEMA]


def test_latest_version_tie_is_stable(spark):
    t = dt.datetime(2023, 1, 6, 1, tzinfo=UTC)
    rows = [_flight(loaded=t, arr_delay=5.0), _flight(loaded=t, arr_delay=7.0)]
    for order in (rows, rows[::-1]):
        assert versions.latest_versions(_flights(spark, order)).first().ARRIVAL_DELAY == 7.0


def test_exact_duplicates_and_corrections(spark):
    t1 = dt.datetime(2023, 1, 6, 1, tzinfo=UTC)
    t2 = dt.datetime(2023, 1, 8, 1, tzinfo=UTC)
    rows = [_flight(loaded=t1)] * 3 + [_flight(loaded=t2, arr_delay=30.0), _flight(number=7, loaded=t1)]
    dups = versions.exact_duplicates(_flights(spark, rows)).collect()
    assert [(r.FLIGHT_NUMBER, r.copies) for r in dups] == [(100, 3)]
    fixes = versions.corrections(_flights(spark, rows)).collect()
    assert len(fixes) == 1
    assert fixes[0].versions == 2
    assert fixes[0].first_loaded_at.astimezone(UTC) == t1 and fixes[0].last_loaded_at.astimezone(UTC) == t2


def test_reject_reasons_in_order(spark):
    airports = spark.createDataFrame([("AAA", "A", "a", "AS"), ("BBB", "B", "b", "BS")],
                                     "IATA_CODE string, AIRPORT string, CITY string, STATE string")
    rows = [
        _flight(number=1),
        _flight(number=2, day=None, origin="ZZZ"),
        _flight(number=3, month=2, day=30, origin="ZZZ"),
        _flight(number=4, year=2043, origin="ZZZ"),
        _flight(number=5, origin="aaa", dest="ZZZ"),
        _flight(number=6, dest="BBB "),
        _flight(number=7, day=6),
    ]
    accepted, rejected = validation.split_valid(validation.with_reject_reason(_flights(spark, rows), airports))
    reasons = {r.FLIGHT_NUMBER: r.reject_reason for r in rejected.collect()}
    assert reasons == {
        2: "missing_date_part",
        3: "impossible_date",
        4: "future_date",
        5: "unknown_origin",
        6: "unknown_destination",
    }
    assert sorted(r.FLIGHT_NUMBER for r in accepted.collect()) == [1, 7]
    assert accepted.columns == [f.name for f in FLIGHTS_SCHEMA]


def test_late_loads_use_the_utc_load_date(spark):
    late = dt.datetime(2023, 1, 8, 23, 30, tzinfo=UTC)
    rows = [
        _flight(number=1, loaded=late),
        _flight(number=2, loaded=dt.datetime(2023, 1, 9, 0, 30, tzinfo=UTC)),
        _flight(number=3, month=2, day=30, loaded=dt.datetime(2023, 6, 1, tzinfo=UTC)),
    ]
    got = validation.late_loaded(_flights(spark, rows), days=3).collect()
    assert [(r.FLIGHT_NUMBER, r.lateness_days) for r in got] == [(2, 4)]


def test_schema_check_reports_missing_and_mistyped(spark):
    flights = _flights(spark, [_flight()]).drop("DISTANCE").withColumn("CANCELLED", F.col("CANCELLED").cast("string"))
    got = {r.column_name: r for r in validation.raw_schema_check(spark, flights).collect()}
    assert len(got) == 13
    assert not got["DISTANCE"].present and got["DISTANCE"].found_type is None and not got["DISTANCE"].ok
    assert got["CANCELLED"].present and got["CANCELLED"].found_type == "string" and not got["CANCELLED"].ok
    assert got["ARRIVAL_DELAY"].ok


def test_shared_names_and_repeated_codes(spark):
    airlines = spark.createDataFrame(
        [("SR", "Same Air"), ("S2", "Same Air"), ("S2", "Same Air"), (None, "Same Air"), ("GU", "One"),
         ("GU", "Two"), (None, "Ghost"), ("XX", "Same Air ")],
        "IATA_CODE string, AIRLINE string",
    )
    shared = integrity.shared_airline_names(airlines).collect()
    assert [(r.AIRLINE, r.codes, r.n_codes) for r in shared] == [("Same Air", ["S2", "SR"], 2)]
    airports = spark.createDataFrame([("AAA", "A"), ("AAA", "a")], "IATA_CODE string, AIRPORT string")
    dups = {(r.dimension, r.IATA_CODE): r.n_rows for r in integrity.duplicate_dimension_codes(airlines, airports).collect()}
    assert dups == {("airlines", "S2"): 2, ("airlines", "GU"): 2, ("airlines", None): 2, ("airports", "AAA"): 2}


def test_unknown_airport_codes_count_each_role(spark):
    airports = spark.createDataFrame([("AAA",), ("BBB",)], "IATA_CODE string")
    rows = [_flight(origin="AAA", dest="12345"), _flight(origin="AAA ", dest="12345"), _flight(origin="BBB", dest="BBB")]
    got = {(r.role, r.code): r.flights for r in integrity.unknown_airport_codes(_flights(spark, rows), airports).collect()}
    assert got == {("destination", "12345"): 2, ("origin", "AAA "): 1}
    flagged = integrity.orphan_airport_flights(_flights(spark, rows), airports).collect()
    assert sorted((r.ORIGIN_AIRPORT, r.unknown_origin, r.unknown_destination) for r in flagged) == [
        ("AAA", False, True), ("AAA ", True, True)]


def test_gold_check_reports_a_table_that_does_not_match(spark, data_root, work_dir):
    lake = Lake(f"{work_dir}/lake", raw=f"{data_root}/sf0.001")
    jobs.end_to_end_refresh(spark, lake)
    found = {r.table_name: r.matches for r in audits.gold_consistency_check(spark, lake).collect()}
    assert found == {"airline_performance": True, "daily_summary": True}
    stored = spark.read.parquet(lake.gold("daily_summary")).withColumn("total_flights", F.col("total_flights") + 1)
    spark.createDataFrame(stored.collect(), stored.schema).write.mode("overwrite").parquet(lake.gold("daily_summary"))
    found = {r.table_name: r.matches for r in audits.gold_consistency_check(spark, lake).collect()}
    assert found == {"airline_performance": True, "daily_summary": False}
