"""Approximate quantiles and distinct counts.

Both sketches merge partial states, so each group is summarised inside every
input partition and only small sketches move in the shuffle, whatever the
size of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def arrival_delay_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per airline name: count of arrival delays and approximate 50th, 90th, 99th percentiles.

    Each percentile is a value of the group whose rank is within n / accuracy
    of ceil(q * n). NULL delays are skipped.
    """
    values = silver.where(F.col("ARRIVAL_DELAY").isNotNull())
    q = F.percentile_approx("ARRIVAL_DELAY", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("AIRLINE_NAME")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "AIRLINE_NAME",
            "n",
            F.col("__q")[0].cast("int").alias("p50"),
            F.col("__q")[1].cast("int").alias("p90"),
            F.col("__q")[2].cast("int").alias("p99"),
        )
    )


def approx_route_count(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per airline name: exact flights and the estimated number of distinct routes."""
    route = F.struct(F.col("ORIGIN_AIRPORT"), F.col("DESTINATION_AIRPORT"))
    return silver.groupBy("AIRLINE_NAME").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct(route, rsd).alias("routes"),
    )


def approx_daily_aircraft(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per flight date: exact flights and the estimated number of distinct tail numbers."""
    return silver.groupBy("FLIGHT_DATE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("TAIL_NUMBER", rsd).alias("aircraft"),
    )
