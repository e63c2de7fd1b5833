"""A hot carrier and a hot repeated row, each a third of the table, give exact results.

The rows are made up for the test.
"""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from flightdeck.operators import versions
from flightdeck.plans import disruptions, reports, restatements
from flightdeck.plans.silver import build_silver
from flightdeck.sources.schemas import FLIGHTS_SCHEMA

UTC = dt.timezone.utc
N = 9000


def _rows():
    rows = []
    base = dt.datetime(2024, 1, 2, tzinfo=UTC)
    for i in range(N):
        if i % 3 == 0:
            # One flight received again and again, unchanged.
            rows.append((2024, 1, 1, 1, "HOT", 1, "N1", "AAA", "BBB", 900, 905, 5.0, 20.0, 500, 0, 0, None, base))
        elif i % 3 == 1:
            # Many different flights of the same busy carrier.
            rows.append((2024, 1, 1 + i % 28, 1, "HOT", 1000 + i, "N2", "AAA", "CCC", 900, 905, float(i % 50),
                         float(i % 70 - 10), 700, 0, int(i % 41 == 0), None, base + dt.timedelta(minutes=i)))
        else:
            rows.append((2024, 1, 1 + i % 28, 1, "CLD", 2000 + i, "N3", "BBB", "AAA", 1000, 1010, 1.0,
                         float(i % 30), 300, int(i % 97 == 0), 0, None, base + dt.timedelta(minutes=i)))
    return rows


def _dims(spark):
    airlines = spark.createDataFrame([("HOT", "Hot Air"), ("CLD", "Cold Air")], "IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame(
        [("AAA", "A", "a", "AS"), ("BBB", "B", "b", "BS"), ("CCC", "C", "c", "CS")],
        "IATA_CODE string, AIRPORT string, CITY string, STATE string",
    )
    return airlines, airports


def test_hot_groups_are_exact(spark):
    flights = spark.createDataFrame(_rows(), FLIGHTS_SCHEMA).repartition(12)
    pdf = pd.DataFrame(_rows(), columns=[f.name for f in FLIGHTS_SCHEMA])

    dups = versions.exact_duplicates(flights).collect()
    assert [(r.FLIGHT_NUMBER, r.copies) for r in dups] == [(1, N // 3)]

    latest = versions.latest_versions(flights)
    keys = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT"]
    assert latest.count() == pdf.drop_duplicates(keys).shape[0]

    airlines, airports = _dims(spark)
    for limit in (64 << 20, 0):
        silver = build_silver(flights, airlines, airports, broadcast_limit_bytes=limit)
        got = {r.AIRLINE_NAME: r for r in reports.airline_performance(silver).collect()}
        for code, name in (("HOT", "Hot Air"), ("CLD", "Cold Air")):
            part = pdf[pdf.AIRLINE == code]
            arrival = part.ARRIVAL_DELAY.astype(int)
            assert got[name].total_flights == len(part)
            assert got[name].total_cancelled == int(part.CANCELLED.sum())
            mean = Decimal(repr(float(arrival.mean()))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert got[name].avg_arrival_delay == float(mean)
            assert got[name].total_delayed_flights == int(
                ((part.CANCELLED != 1) & (part.DIVERTED != 1) & (arrival > 15)).sum()
            )


def test_enrichment_without_broadcast_splits_nothing_away(spark):
    flights = spark.createDataFrame(_rows(), FLIGHTS_SCHEMA).repartition(12)
    airlines, airports = _dims(spark)
    hinted = build_silver(flights, airlines, airports)
    shuffled = build_silver(flights, airlines, airports, broadcast_limit_bytes=0)
    assert hinted.count() == shuffled.count() == N
    assert hinted.exceptAll(shuffled).count() == 0
    assert shuffled.where(F.col("AIRLINE_NAME") == "Hot Air").count() == 2 * N // 3


def test_versions_are_combined_in_small_tasks(spark):
    """Rows of one large partition are dealt to several before they are sorted and combined."""
    flights = spark.createDataFrame(_rows(), FLIGHTS_SCHEMA).coalesce(1)
    for combined in (versions.latest_versions(flights), versions.exact_duplicates(flights), versions.corrections(flights)):
        plan = combined._jdf.queryExecution().sparkPlan().toString()
        assert "RebalancePartitions" in plan or "REBALANCE_PARTITIONS_BY_COL" in plan
        assert plan.rindex("REBALANCE_PARTITIONS_BY_COL") > plan.rindex("Aggregate")


def _deals_rows_first(report) -> bool:
    plan = report._jdf.queryExecution().sparkPlan().toString()
    return "REBALANCE_PARTITIONS_BY_COL" in plan


def test_restatements_combine_versions_in_small_tasks(spark):
    assert _deals_rows_first(restatements.daily_summary_restatements(spark.createDataFrame(_rows(), FLIGHTS_SCHEMA)))


def test_delay_chains_combine_versions_in_small_tasks(spark):
    assert _deals_rows_first(disruptions.aircraft_delay_chains(spark.createDataFrame(_rows(), FLIGHTS_SCHEMA)))


def test_aircraft_alerts_combine_versions_in_small_tasks(spark):
    assert _deals_rows_first(disruptions.late_twice_in_a_row(spark.createDataFrame(_rows(), FLIGHTS_SCHEMA)))
