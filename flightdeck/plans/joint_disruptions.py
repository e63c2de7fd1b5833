"""Groups of airports that are disrupted on the same days more often than chance would have it."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.dates import utc_date
from flightdeck.functions.status import CANCELLED, DELAYED
from flightdeck.operators.cleaning import clean_flights
from flightdeck.operators.versions import latest_versions


def disrupted_airports(flights: DataFrame) -> DataFrame:
    """Per flight date, the origin airports with over half of their flights delayed or cancelled.

    Every flight counts once, in its latest version; flights dated after they were loaded are left out.
    """
    dated = clean_flights(latest_versions(flights), lenient=True).where(F.col("FLIGHT_DATE") <= utc_date("LOADED_AT"))
    hit = F.count_if(F.col("FLIGHT_STATUS").isin(DELAYED, CANCELLED))
    days = dated.groupBy("FLIGHT_DATE", "ORIGIN_AIRPORT").agg((hit * 2 > F.count("*")).alias("disrupted"))
    return days.groupBy("FLIGHT_DATE").agg(F.collect_list(F.when(F.col("disrupted"), F.col("ORIGIN_AIRPORT"))).alias("airports"))


def airports_disrupted_together(flights: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of airports that are all disrupted on at least ``min_share`` of the dates with flights.

    Each comes with the number of such dates and the number to expect if airports had nothing to do with
    each other. Flights are reduced to one row per date before sets are grown.
    """
    days = disrupted_airports(flights).cache()
    dates = days.count()
    found = FPGrowth(itemsCol="airports", minSupport=max(0.0, min_share - 1e-9)).fit(days).freqItemsets.where(F.col("freq") >= min_share * dates - 1e-6)
    sets = found.select(F.array_sort("items").alias("AIRPORT_CODES"), F.col("freq").alias("disrupted_dates"))
    alone = sets.where(F.size("AIRPORT_CODES") == 1).select(F.col("AIRPORT_CODES")[0].alias("code"), (F.col("disrupted_dates") / F.lit(dates)).alias("share"))
    members = sets.select("*", F.explode("AIRPORT_CODES").alias("code")).join(alone, "code")
    return members.groupBy("AIRPORT_CODES", "disrupted_dates").agg((F.product("share") * F.lit(dates)).alias("expected_dates"))
