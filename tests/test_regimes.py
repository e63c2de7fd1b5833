"""Periods of a route's delays are those that trying every cut finds."""

import datetime as dt
import itertools
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flightdeck import queries as q
from flightdeck.operators.cleaning import clean_flights
from flightdeck.operators.versions import latest_versions
from flightdeck.plans.regimes import route_delay_regimes


def _spread(delays):
    return sum(d * d for d in delays) - Fraction(sum(delays) ** 2, len(delays))


def _periods(days):
    """(date, delays) in order, cut by trying every place with exact arithmetic."""
    flat = lambda part: [d for _, delays in part for d in delays]
    cuts = [n for n in range(1, len(days)) if min(len(flat(days[:n])), len(flat(days[n:]))) >= 10]
    whole = _spread(flat(days))
    totals = {n: _spread(flat(days[:n])) + _spread(flat(days[n:])) for n in cuts}
    if totals:
        best = next(n for n in cuts if totals[n] - min(totals.values()) <= whole / 10**9)
        if totals[best] < whole and whole - totals[best] >= whole / 20:
            return _periods(days[:best]) + _periods(days[best:])
    delays = flat(days)
    return [(days[0][0], days[-1][0], len(delays), sum(delays) / len(delays))]


def _expected(flights):
    rows = clean_flights(latest_versions(flights), lenient=True).where("FLIGHT_DATE IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL")
    key = lambda r: (r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT)
    rows = sorted(rows.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "FLIGHT_DATE", "ARRIVAL_DELAY").collect(), key=lambda r: (key(r), r.FLIGHT_DATE))
    expected = {}
    for route, group in itertools.groupby(rows, key):
        days = [(day, [r.ARRIVAL_DELAY for r in same]) for day, same in itertools.groupby(group, lambda r: r.FLIGHT_DATE)]
        for first, last, flights, mean in _periods(days):
            expected[(*route, first)] = (last, flights, pytest.approx(mean, abs=0.00501))
    return expected


def _found(frame):
    rows = frame.collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_periods_of_stored_flights(spark, data_root, table):
    flights = spark.read.parquet(f"{data_root}/{table}/flights.parquet")
    assert _found(q.route_delay_regimes(spark, f"{data_root}/{table}")) == _expected(flights)


def test_levels_that_change_come_apart(spark, data_root):
    """Made-up flights on four routes: two changes, one flat, one noisy, and one with tied cuts."""
    one = spark.read.parquet(f"{data_root}/sf0.001/flights.parquet").limit(1)
    day = F.date_add(F.lit(dt.date(2023, 1, 1)), F.col("n").cast("int"))
    noise = F.pmod(F.xxhash64("n"), F.lit(9)) - 4
    delay = {
        "AAA": F.when(F.col("n") < 40, 0).when(F.col("n") < 70, 50).otherwise(5) + F.col("n") % 2,
        "BBB": F.lit(7),
        "CCC": noise * 20,
        "DDD": F.when(F.col("n").between(30, 59), 10).otherwise(0),
    }
    rows = one.drop("YEAR", "MONTH", "DAY").crossJoin(spark.range(90).withColumnRenamed("id", "n"))
    made = [rows.withColumns({"YEAR": F.year(day), "MONTH": F.month(day), "DAY": F.day(day), "ORIGIN_AIRPORT": F.lit(code), "ARRIVAL_DELAY": d.cast("double")}) for code, d in delay.items()]
    flights = made[0].union(made[1]).union(made[2]).union(made[3]).select(*one.columns)
    found = _found(route_delay_regimes(flights))
    assert found == _expected(flights)
    starts = lambda code: sorted(key[2] for key in found if key[0] == code)
    changes = [dt.date(2023, 1, 1), dt.date(2023, 2, 10), dt.date(2023, 3, 12)]
    assert starts("AAA") == changes and len(starts("BBB")) == 1
    assert starts("DDD") == [dt.date(2023, 1, 1), dt.date(2023, 1, 31), dt.date(2023, 3, 2)]
    assert route_delay_regimes(flights.limit(0)).count() == 0
