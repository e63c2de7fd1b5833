"""The route network as a weighted graph: where would a disruption spread furthest?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.lookups import broadcast_if_small, distinct_codes
from flightdeck.sources.lake import remove_staged, stage

# Chance that a traveller flies on rather than jumping to any airport.
FLIES_ON = 0.85
# Steps between two looks at how far the shares still move, and the relative change to stop at.
_STEPS_AT_ONCE = 5
_SETTLED = 1e-7


def registered_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs per route (origin, destination) between registered airports; repeats count.

    Flights are reduced to one row per route before the codes are looked up.
    """
    legs = flights.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination"))
    routes, codes = legs.agg(F.count("*").alias("legs")), broadcast_if_small(distinct_codes(airports))
    for end in ("origin", "destination"):
        routes = routes.join(codes, F.col(end) == F.col("__code"), "left_semi")
    return routes


def _moves(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Where a traveller goes next (from, to, chance).

    Jumps pass through a place of their own, NULL, that leads to every airport alike. It keeps the graph as
    sparse as the route network, and the airports' shares of the time keep their proportions.
    """
    count = F.lit(float(max(1, stops.count())))
    left = stops.select(F.col("AIRPORT_CODE").alias("from"), "departures")
    flown = routes.join(left, F.col("origin") == F.col("from")).select(
        "from", F.col("destination").alias("to"), (F.col("legs") / F.col("departures") * FLIES_ON).alias("chance")
    )
    nowhere = F.lit(None).cast("string")
    jumps = left.select("from", nowhere.alias("to"), F.when(F.col("departures") > 0, 1 - FLIES_ON).otherwise(1.0).alias("chance"))
    landings = left.select(nowhere.alias("from"), F.col("from").alias("to"), (1 / count).alias("chance"))
    return flown.unionByName(jumps).unionByName(landings)


def _step(share: DataFrame, moves: DataFrame) -> DataFrame:
    arrived = moves.join(share, F.col("from").eqNullSafe(F.col("place")))
    return arrived.groupBy(F.col("to").alias("place")).agg(F.sum(F.col("share") * F.col("chance")).alias("share"))


def airport_network_influence(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every airport's legs and its share of an endless random journey through the network.

    The shares are found by following all travellers at once, step by step. Every few steps the shares are
    stored in the shared folder, which keeps the plan short, until none moves by more than a ten-millionth.
    """
    spark = flights.sparkSession
    routes, routes_folder = stage(spark, registered_routes(flights, airports), "routes")
    side = lambda end, name: routes.select(F.col(end).alias("AIRPORT_CODE"), *[(F.col("legs") if n == name else F.lit(0)).alias(n) for n in ("departures", "arrivals")])
    both = side("origin", "departures").unionByName(side("destination", "arrivals"))
    totals = [F.sum(n).cast("bigint").alias(n) for n in ("departures", "arrivals")]
    stops, stops_folder = stage(spark, both.groupBy("AIRPORT_CODE").agg(*totals), "airport-legs")
    moves, moves_folder = stage(spark, _moves(routes, stops), "moves")
    share = moves.select(F.col("to").alias("place")).distinct().withColumn("share", F.lit(1.0))
    folders, moved = [routes_folder, moves_folder], 1.0
    while moved > _SETTLED:
        later = share
        for _ in range(_STEPS_AT_ONCE):
            later = _step(later, moves)
        later, folder = stage(spark, later, "shares")
        before = share.select(F.col("place").alias("was_at"), F.col("share").alias("was"))
        change = F.max(F.abs(F.col("share") / F.col("was") - 1))
        moved = later.join(before, F.col("place").eqNullSafe(F.col("was_at"))).agg(change).first()[0] or 0.0
        share = later
        folders.append(folder)
    total = share.where("place IS NOT NULL").agg(F.sum("share")).first()[0]
    found = stops.join(share, F.col("AIRPORT_CODE") == F.col("place")).select(
        "AIRPORT_CODE", "departures", "arrivals", (F.col("share") / F.lit(total)).alias("influence")
    )
    for folder in folders[:-1]:
        remove_staged(spark, folder)
    return found
