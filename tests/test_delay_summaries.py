"""Answers from stored delay summaries agree with the flights themselves."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right

import pytest

from flightdeck import queries as q
from flightdeck.plans.delay_summaries import store_delay_summaries
from flightdeck.sources.files import child_names

RANGES = [(dt.date(2023, 1, 1), dt.date(2023, 1, 9)), (dt.date(2022, 12, 20), dt.date(2024, 2, 1)), (dt.date(1990, 1, 1), dt.date(1990, 1, 2))]


def _spans(day):
    month = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return [(day.replace(day=1), month), (dt.date(day.year, 1, 1), dt.date(day.year, 12, 31))]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
@pytest.mark.parametrize("ranges", [None, RANGES])
def test_ranges_agree_with_the_flights(spark, data_root, table, ranges):
    groups = {}
    for r in q.full_silver(spark, f"{data_root}/{table}").select("FLIGHT_DATE", "AIRLINE_NAME", "ARRIVAL_DELAY", "TAIL_NUMBER").collect():
        if r.FLIGHT_DATE:
            for span in _spans(r.FLIGHT_DATE) if ranges is None else [s for s in ranges if s[0] <= r.FLIGHT_DATE <= s[1]]:
                groups.setdefault((r.AIRLINE_NAME, *span), []).append((r.ARRIVAL_DELAY, r.TAIL_NUMBER))
    found = {tuple(r[:3]): r for r in q.delay_summary_store(spark, f"{data_root}/{table}", ranges).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        row, delays = found[key], sorted(delay for delay, _ in rows if delay is not None)
        assert row.flights == len(rows)
        assert row.aircraft == pytest.approx(len({tail for _, tail in rows if tail is not None}), rel=0.05)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if not delays:
                assert row[name] is None
                continue
            wanted, slack = math.ceil(round(share * len(delays), 6)), 0.01 * len(delays)
            first, last = bisect_left(delays, row[name]) + 1, bisect_right(delays, row[name])
            assert first <= last and first - slack <= wanted <= last + slack


def test_only_the_given_dates_are_rewritten(spark, data_root, work_dir):
    silver, path = q.silver(spark, f"{data_root}/sf0.001"), f"{work_dir}/summaries"
    store_delay_summaries(silver, path)
    files = lambda: {day: set(child_names(spark, f"{path}/{day}")) for day in child_names(spark, path) if "=" in day}
    before = files()
    store_delay_summaries(silver, path, [dt.date(2023, 1, 5)])
    store_delay_summaries(silver, path, [])
    after = files()
    assert {day for day in before if before[day] != after[day]} == {"FLIGHT_DATE=2023-01-05"}
