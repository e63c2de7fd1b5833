"""Approximate sketches against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from flightdeck import queries as q


def test_quantiles_are_values_within_rank_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    silver = q.silver(spark, root).where(F.col("ARRIVAL_DELAY").isNotNull())
    values = {}
    for r in silver.select("AIRLINE_NAME", "ARRIVAL_DELAY").collect():
        values.setdefault(r.AIRLINE_NAME, []).append(r.ARRIVAL_DELAY)
    got = {r.AIRLINE_NAME: r for r in q.arrival_delay_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[name].n == n
        for quantile, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[name], field)
            target = math.ceil(quantile * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{field} of {name} is not a value of the group"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_distinct_estimates_within_five_percent(spark, data_root):
    root = f"{data_root}/odd"
    full = q.full_silver(spark, root)
    exact_routes = {
        r.AIRLINE_NAME: (r.flights, r.routes)
        for r in full.groupBy("AIRLINE_NAME")
        .agg(F.count(F.lit(1)).alias("flights"), F.countDistinct("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").alias("routes"))
        .collect()
    }
    for r in q.approx_route_count_by_airline(spark, root).collect():
        flights, routes = exact_routes[r.AIRLINE_NAME]
        assert r.flights == flights
        assert abs(r.routes - routes) <= 0.05 * routes
    exact_aircraft = {
        r.FLIGHT_DATE: (r.flights, r.aircraft)
        for r in full.groupBy("FLIGHT_DATE")
        .agg(F.count(F.lit(1)).alias("flights"), F.countDistinct("TAIL_NUMBER").alias("aircraft"))
        .collect()
    }
    got = q.approx_daily_aircraft(spark, root).collect()
    assert len(got) == len(exact_aircraft)
    for r in got:
        flights, aircraft = exact_aircraft[r.FLIGHT_DATE]
        assert r.flights == flights
        assert abs(r.aircraft - aircraft) <= 0.05 * aircraft
