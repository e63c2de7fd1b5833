"""Small daily delay summaries that answer for any range of dates without the flights.

Each flight date and airline name has a sketch of its arrival delays and one of its aircraft. Sketches
have a bounded size and can be merged, so a month or a year is read from its days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sources.files import read_parquet

# Larger sketches are more exact: these keep ranks within about 0.4 % and counts within about 2.5 %.
_DELAY_SKETCH_SIZE = 800
_AIRCRAFT_SKETCH_BITS = 14
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_delays(silver: DataFrame) -> DataFrame:
    """One summary per flight date and airline name; rows without a date are left out."""
    return silver.where("FLIGHT_DATE IS NOT NULL").groupBy("FLIGHT_DATE", "AIRLINE_NAME").agg(
        F.count("*").alias("flights"),
        F.count("ARRIVAL_DELAY").alias("arrivals"),
        F.kll_sketch_agg_bigint(F.col("ARRIVAL_DELAY").cast("bigint"), F.lit(_DELAY_SKETCH_SIZE)).alias("delays"),
        F.hll_sketch_agg("TAIL_NUMBER", F.lit(_AIRCRAFT_SKETCH_BITS)).alias("aircraft"),
    )


def store_delay_summaries(silver: DataFrame, path: str, dates: Sequence[dt.date] | None = None) -> None:
    """Store the summaries of all dates, or replace only those of ``dates``.

    Every date is a partition of its own. A date's summaries are computed anew from its silver rows, so
    repeating a stopped run is harmless.
    """
    if dates is not None:
        if not dates:
            return
        silver = silver.where(F.col("FLIGHT_DATE").isin(list(dates)))
    mode = "static" if dates is None else "dynamic"
    tasks = silver.sparkSession.sparkContext.defaultParallelism  # a fixed number, or one task would write all the small files
    summaries = summarize_delays(silver).repartition(tasks, "FLIGHT_DATE")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("FLIGHT_DATE").parquet(path)


def delays_in_ranges(
    spark: SparkSession, path: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Flights, delay percentiles and aircraft per airline name and date range, from stored summaries alone.

    ``ranges`` holds first and last days; by default it is every calendar month and year with flights.
    """
    day = F.col("FLIGHT_DATE").cast("date")
    span = lambda first, last: F.struct(first.cast("date").alias("range_start"), last.cast("date").alias("range_end"))
    if ranges is None:
        spans = F.array(span(F.trunc(day, "month"), F.last_day(day)), span(F.trunc(day, "year"), F.make_date(F.year(day), F.lit(12), F.lit(31))))
    else:
        spans = F.filter(F.array(*[span(F.lit(a), F.lit(b)) for a, b in ranges]), lambda s: day.between(s["range_start"], s["range_end"]))
    merged = (
        read_parquet(spark, path)
        .select("*", F.explode(spans).alias("span"))
        .groupBy("AIRLINE_NAME", "span.range_start", "span.range_end")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("arrivals").alias("arrivals"),
            F.kll_merge_agg_bigint("delays", F.lit(_DELAY_SKETCH_SIZE)).alias("delays"),
            F.hll_union_agg("aircraft").alias("aircraft"),
        )
    )
    percentile = lambda q: F.when(F.col("arrivals") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(q))).cast("int")
    return merged.select(
        "AIRLINE_NAME",
        "range_start",
        "range_end",
        "flights",
        *[percentile(q).alias(name) for name, q in _PERCENTILES.items()],
        F.hll_sketch_estimate("aircraft").alias("aircraft"),
    )
