"""Aircraft alerts: raised, withdrawn and unharmed by stops, repeats and the order of arrival."""

import datetime as dt

from flightdeck.plans.disruptions import aircraft_delay_chains, late_twice_in_a_row
from flightdeck.sources.schemas import FLIGHTS_SCHEMA
from flightdeck.streaming import alerts, feeds
from tests.helpers import assert_same_rows, spark_rows
from tests.landing_files import write_parts

PARTS = 4


def _flights(spark, *rows):
    """Made-up flights of one aircraft: (flight number, departure, arrival delay, load hour)."""
    made = [
        {
            "YEAR": 2024, "MONTH": 5, "DAY": 3, "AIRLINE": "NV", "FLIGHT_NUMBER": number, "TAIL_NUMBER": "N1",
            "ORIGIN_AIRPORT": "AAA", "DESTINATION_AIRPORT": "BBB", "SCHEDULED_DEPARTURE": departure,
            "ARRIVAL_DELAY": delay, "CANCELLED": 0, "DIVERTED": 0, "LOADED_AT": dt.datetime(2024, 5, 4, hour),
        }
        for number, departure, delay, hour in rows
    ]
    return spark.createDataFrame([tuple(row.get(c) for c in FLIGHTS_SCHEMA.names) for row in made], FLIGHTS_SCHEMA)


def test_later_rows_raise_and_withdraw_alerts(spark, work_dir):
    seen, table = f"{work_dir}/seen", f"{work_dir}/alerts"

    def after(*rows):
        alerts.update_alerts(_flights(spark, *rows), seen, table)
        found = alerts.read_alerts(spark, table).collect()
        return sorted((r.FLIGHT_NUMBER, r.ARRIVAL_DELAY, r.previous_arrival_delay) for r in found)

    assert after((1, 800, 20.0, 1), (3, 1200, 30.0, 1)) == [(3, 30, 20)]
    assert after((2, 1000, 0.0, 2)) == []  # a punctual flight in between
    assert after((2, 1000, 40.0, 3)) == [(2, 40, 20), (3, 30, 40)]  # was late after all
    assert after((2, 1000, 0.0, 2)) == [(2, 40, 20), (3, 30, 40)]  # the older version again
    assert after((1, 800, None, 4), (2, 1000, 5.0, 4)) == []


def test_stream_equals_batch_after_restarts_in_any_order(spark, data_root, work_dir):
    source = f"{data_root}/odd/flights.parquet"
    incoming, seen, table = f"{work_dir}/incoming", f"{work_dir}/seen", f"{work_dir}/alerts"
    for first, last in ((2, 4), (0, 2)):  # the newest rows land first
        write_parts(source, incoming, PARTS, first, last)
        stream = feeds.parquet_stream(spark, incoming, max_files_per_trigger=1)
        feeds.run_to_completion(alerts.start_aircraft_alerts(stream, seen, table, f"{work_dir}/ck"))
    flights = spark.read.parquet(source)
    standing = spark_rows(alerts.read_alerts(spark, table))
    assert_same_rows(standing, spark_rows(late_twice_in_a_row(flights)))
    alerts.update_alerts(flights.limit(500), seen, table)  # as after a stop: rows that were added before
    assert_same_rows(spark_rows(alerts.read_alerts(spark, table)), standing)
    assert len(standing) == sum(r.chain_flights - 1 for r in aircraft_delay_chains(flights).collect()) > 0
