"""The whole chain over the hand-written CSV lake: statuses, joins, reports and order."""

import pytest

from flightdeck.operators import integrity
from flightdeck.plans import jobs, reports
from flightdeck.sources.lake import Lake
from tests.edge_fixture import write_raw


@pytest.fixture()
def refreshed(spark, work_dir):
    raw = write_raw(f"{work_dir}/raw")
    lake = Lake(f"{work_dir}/lake", raw=raw, raw_format="csv")
    performance = jobs.end_to_end_refresh(spark, lake)
    return lake, performance


def test_silver_statuses_and_flags(spark, refreshed):
    lake, _ = refreshed
    silver = spark.read.parquet(lake.silver)
    got = {r.FLIGHT_NUMBER: (r.FLIGHT_STATUS, r.IS_LONG_DELAY) for r in silver.collect()}
    assert got == {
        1: ("OnTime", False),
        2: ("Delayed", False),
        3: ("Delayed", False),
        4: ("Delayed", True),
        5: ("OnTime", False),
        6: ("Diverted", False),
        7: ("Cancelled", False),
        8: ("Cancelled", False),
        9: ("OnTime", False),
        10: ("OnTime", False),
        11: ("Cancelled", True),
        13: ("OnTime", False),
    }
    assert silver.count() == 12


def test_silver_columns_and_values(spark, refreshed):
    lake, _ = refreshed
    silver = spark.read.parquet(lake.silver)
    assert silver.columns == [
        "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        "DEPARTURE_TIME", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "DISTANCE", "DIVERTED", "CANCELLED",
        "FLIGHT_DATE", "FLIGHT_STATUS", "IS_LONG_DELAY", "AIRLINE_NAME", "ORIGIN_AIRPORT_NAME",
        "ORIGIN_CITY", "ORIGIN_STATE", "DEST_AIRPORT_NAME", "DEST_CITY", "DEST_STATE",
    ]
    types = dict(silver.dtypes)
    for c in ("DEPARTURE_DELAY", "ARRIVAL_DELAY", "DISTANCE", "DIVERTED", "CANCELLED"):
        assert types[c] == "int"
    rows = {r.FLIGHT_NUMBER: r for r in silver.collect()}
    assert rows[1].DEPARTURE_TIME == 5
    assert rows[10].ARRIVAL_DELAY == 15 and rows[10].AIRLINE_NAME is None
    assert rows[7].ARRIVAL_DELAY is None and rows[7].DEPARTURE_DELAY is None
    assert rows[4].DEST_CITY is None and rows[4].DEST_AIRPORT_NAME == "Ccc Muni"
    assert rows[5].DEST_AIRPORT_NAME is None and rows[5].AIRLINE_NAME == "Beta Air"
    assert rows[9].ORIGIN_AIRPORT_NAME is None and rows[9].AIRLINE_NAME is None
    assert rows[3].ORIGIN_CITY == "Acity" and rows[3].DEST_CITY == "Acity"
    assert str(rows[13].FLIGHT_DATE) == "2016-01-01"


def test_airline_performance_rows_in_order(refreshed):
    _, performance = refreshed
    assert [tuple(r) for r in performance.collect()] == [
        ("Alpha Air", 5, 1, 36.0, 2, 20.0, 40.0),
        ("Beta Air", 3, 0, 20.5, 1, 0.0, 33.33),
        (None, 2, 0, 15.0, 0, 0.0, 0.0),
        ("Gamma Air", 2, 2, None, 0, 100.0, 0.0),
    ]


def test_delay_profile_departure_means(spark, refreshed):
    lake, _ = refreshed
    silver = spark.read.parquet(lake.silver)
    for report in (reports.airline_delay_profile, reports.airline_scorecard):
        got = [(r.AIRLINE_NAME, r.avg_departure_delay) for r in report(silver).collect()]
        assert got == [("Alpha Air", 28.4), ("Beta Air", 30.0), (None, 3.5), ("Gamma Air", None)]


def test_daily_summary_and_worst_days(spark, refreshed):
    lake, _ = refreshed
    daily = jobs.read_gold(spark, lake, "daily_summary")
    assert [(str(r[0]), r[1], r[2], r[3]) for r in daily.collect()] == [
        ("2015-01-01", 3, 0, 20.0),
        ("2015-01-02", 3, 0, 30.0),
        ("2015-01-03", 2, 2, None),
        ("2015-01-04", 3, 1, 29.0),
        ("2016-01-01", 1, 0, 2.0),
    ]
    worst = reports.worst_days(spark.read.parquet(lake.silver))
    assert [(str(r.FLIGHT_DATE), r.total_delayed_flights) for r in worst.collect()] == [
        ("2015-01-01", 2),
        ("2015-01-02", 1),
        ("2015-01-03", 0),
        ("2015-01-04", 0),
        ("2016-01-01", 0),
    ]


def test_cancellation_ranking_breaks_ties_by_name(spark, refreshed):
    lake, _ = refreshed
    ranking = reports.cancellation_ranking(spark.read.parquet(lake.silver))
    assert [r.AIRLINE_NAME for r in ranking.collect()] == ["Gamma Air", "Alpha Air", "Beta Air", None]


def test_orphans_two_ways(spark, refreshed):
    lake, _ = refreshed
    bronze = spark.read.parquet(lake.bronze("flights"))
    airlines = spark.read.parquet(lake.bronze("airlines"))
    orphans = integrity.orphan_flights(bronze, airlines)
    assert sorted(r.FLIGHT_NUMBER for r in orphans.collect()) == [9, 10]
    codes = integrity.unknown_airline_codes(bronze, airlines)
    assert sorted(codes.collect(), key=lambda r: (r.AIRLINE is None, r.AIRLINE)) == [("ZZ",), (None,)]


def test_gold_sums_to_silver_and_second_run_is_identical(spark, work_dir, refreshed):
    lake, performance = refreshed
    silver_rows = spark.read.parquet(lake.silver).count()
    daily = spark.read.parquet(lake.gold("daily_summary"))
    assert sum(r.total_flights for r in performance.collect()) == silver_rows
    assert sum(r.total_flights for r in daily.collect()) == silver_rows
    again = jobs.end_to_end_refresh(spark, lake)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in performance.collect()]
