"""Airport influence equals the exact solution of the journey's equations."""

from collections import Counter

import numpy as np
import pytest

from flightdeck import queries as q
from flightdeck.plans.network import airport_network_influence


def _exact(legs):
    places = sorted({place for leg in legs for place in leg})
    at = {place: n for n, place in enumerate(places)}
    moves = np.zeros((len(places), len(places)))
    for (start, end), count in Counter(legs).items():
        moves[at[end], at[start]] = count
    left = moves.sum(0)
    moves = np.where(left > 0, 0.85 * moves / np.maximum(left, 1) + 0.15 / len(places), 1 / len(places))
    return dict(zip(places, np.linalg.solve(np.vstack([moves - np.eye(len(places)), np.ones(len(places))])[1:], np.eye(len(places))[-1])))


def _check(found, legs):
    exact = _exact(legs)
    assert {r.AIRPORT_CODE: r.influence for r in found} == pytest.approx(exact, rel=1e-5)
    assert sum(r.influence for r in found) == pytest.approx(1)
    starts, ends = Counter(leg[0] for leg in legs), Counter(leg[1] for leg in legs)
    assert all((r.departures, r.arrivals) == (starts[r.AIRPORT_CODE], ends[r.AIRPORT_CODE]) for r in found)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_influence_of_all_airports(spark, data_root, table):
    root = f"{data_root}/{table}"
    codes = {r[0] for r in spark.read.parquet(f"{root}/airports.parquet").select("IATA_CODE").collect()}
    rows = spark.read.parquet(f"{root}/flights.parquet").select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").collect()
    _check(q.airport_network_influence(spark, root).collect(), [tuple(r) for r in rows if set(r) <= codes])


def test_dead_ends_loops_and_separate_networks(spark):
    legs = [("A", "B")] * 5 + [("B", "A"), ("A", "C"), ("D", "D"), ("E", "D"), ("F", "G"), ("G", "F")]
    flights = spark.createDataFrame([*legs, ("A", "x"), (None, "A")], "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string")
    airports = spark.createDataFrame([(c,) for c in "AABCDEFGH"], "IATA_CODE string")
    _check(airport_network_influence(flights, airports).collect(), legs)
    assert airport_network_influence(flights.limit(0), airports).isEmpty()
