"""Sets of airports disrupted together are those that plain counting finds."""

import math

import pytest

from flightdeck import queries as q
from flightdeck.plans.joint_disruptions import disrupted_airports


def _grown(days, least):
    """All sets with enough dates, grown by one airport at a time."""
    level = {frozenset([code]) for day in days for code in day}
    found = {}
    while level:
        counts = {group: sum(group <= day for day in days) for group in level}
        kept = {group: n for group, n in counts.items() if n >= least}
        found |= kept
        single = {code for group in kept for code in group}
        level = {group | {code} for group in kept for code in single - group}
    return found


@pytest.mark.parametrize(("table", "min_share"), [("sf0.001", 0.01), ("odd", 0.02)])
def test_sets_and_their_dates(spark, data_root, table, min_share):
    root = f"{data_root}/{table}"
    days = [frozenset(r.airports) for r in disrupted_airports(spark.read.parquet(f"{root}/flights.parquet")).collect()]
    expected = _grown(days, min_share * len(days))
    found = q.airports_disrupted_together(spark, root, min_share).collect()
    assert {frozenset(r.AIRPORT_CODES): r.disrupted_dates for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.AIRPORT_CODES == sorted(r.AIRPORT_CODES)
        chance = math.prod(expected[frozenset([code])] / len(days) for code in r.AIRPORT_CODES)
        assert r.expected_dates == pytest.approx(chance * len(days))
