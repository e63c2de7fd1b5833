"""Gold tables from one set of partial aggregates per flight date and airline name.

Counts and integer sums merge exactly, so both gold tables follow from the partials. A full build reads
silver once for both; a refresh recomputes only the dates whose silver rows changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.dates import flight_date
from flightdeck.functions.measures import rate_percent, rounded
from flightdeck.functions.status import DELAYED
from flightdeck.plans import reports
from flightdeck.sources.files import TableReadError, read_parquet, write_parquet
from flightdeck.sources.lake import Lake, remove_staged, stage

GOLD_TABLES = ("airline_performance", "daily_summary")
_NO_DATE = "none"


def day_airline_partials(silver: DataFrame) -> DataFrame:
    """Additive partial aggregates per (flight date, airline name)."""
    return silver.groupBy("FLIGHT_DATE", "AIRLINE_NAME").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("CANCELLED").cast("bigint")).alias("cancelled"),
        F.count_if(F.col("FLIGHT_STATUS") == F.lit(DELAYED)).alias("delayed"),
        F.sum(F.col("ARRIVAL_DELAY").cast("bigint")).alias("arrival_sum"),
        F.count("ARRIVAL_DELAY").alias("arrival_n"),
        F.sum(F.col("DEPARTURE_DELAY").cast("bigint")).alias("departure_sum"),
        F.count("DEPARTURE_DELAY").alias("departure_n"),
    )


def _mean(total: str, n: str) -> Column:
    return rounded(F.when(F.sum(n) > 0, F.sum(total).cast("double") / F.sum(n).cast("double")))


def airline_performance_from_partials(partials: DataFrame) -> DataFrame:
    """airline_performance, unordered; equal to the report over silver."""
    totals = partials.groupBy("AIRLINE_NAME").agg(
        F.sum("rows").alias("total_flights"),
        F.sum("cancelled").alias("total_cancelled"),
        _mean("arrival_sum", "arrival_n").alias("avg_arrival_delay"),
        F.sum("delayed").alias("total_delayed_flights"),
    )
    return totals.select(
        "*",
        rate_percent("total_cancelled", "total_flights").alias("cancellation_rate"),
        rate_percent("total_delayed_flights", "total_flights").alias("delay_rate"),
    )


def daily_summary_from_partials(partials: DataFrame) -> DataFrame:
    """daily_summary, unordered; equal to the report over silver."""
    return partials.groupBy("FLIGHT_DATE").agg(
        F.sum("rows").alias("total_flights"),
        F.sum("cancelled").alias("total_cancelled"),
        _mean("departure_sum", "departure_n").alias("avg_departure_delay"),
    )


def _write_gold(spark: SparkSession, lake: Lake, partials: DataFrame) -> None:
    write_parquet(partials, lake.state("gold_partials"))
    stored = read_parquet(spark, lake.state("gold_partials"))
    write_parquet(airline_performance_from_partials(stored), lake.gold("airline_performance"))
    write_parquet(daily_summary_from_partials(stored), lake.gold("daily_summary"))


def build_gold(spark: SparkSession, lake: Lake) -> None:
    """Replace both gold tables, and the partials they come from, by those of the stored silver."""
    _write_gold(spark, lake, day_airline_partials(read_parquet(spark, lake.silver)))


def _date_text(date: Column) -> Column:
    return F.coalesce(date.cast("string"), F.lit(_NO_DATE))


def silver_of_dates(silver: DataFrame, dates: Iterable[dt.date | None]) -> DataFrame:
    """The silver rows of some dates, found by the date parts, which silver may be partitioned by."""
    wanted = [_NO_DATE if d is None else d.isoformat() for d in dates]
    return silver.where(_date_text(flight_date(lenient=True)).isin(wanted))


def refresh_gold(spark: SparkSession, lake: Lake, dates: Iterable[dt.date | None]) -> None:
    """Recompute the partials of some flight dates, then both gold tables from all partials.

    ``dates`` are those with changed silver rows, None for rows without a date. Dates and airline names
    that vanished from silver lose their rows. Without readable partials all of gold is built again.
    """
    wanted = [_NO_DATE if d is None else d.isoformat() for d in dates]
    try:
        stored = read_parquet(spark, lake.state("gold_partials"))
    except TableReadError:
        build_gold(spark, lake)
        return
    kept = stored.where(~_date_text(F.col("FLIGHT_DATE")).isin(wanted))
    fresh = day_airline_partials(silver_of_dates(read_parquet(spark, lake.silver), dates))
    partials, staged = stage(spark, kept.unionByName(fresh), "gold-partials")
    _write_gold(spark, lake, partials)
    remove_staged(spark, staged)


def read_gold(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A stored gold table in its report order.

    Gold tables are written without a global sort (files keep no row order
    anyway); the report order is applied when they are read.
    """
    order = reports.worst_arrival_first() if name == "airline_performance" else reports.date_order()
    return read_parquet(spark, lake.gold(name)).orderBy(*order)
