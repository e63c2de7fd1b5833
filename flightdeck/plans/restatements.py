"""How published daily figures changed as late and corrected flights arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.dates import utc_date
from flightdeck.functions.measures import rounded
from flightdeck.operators.cleaning import clean_flights
from flightdeck.operators.versions import latest_version_sql, latest_versions
from flightdeck.plans.duckdb_sql import r2
from flightdeck.sources.schemas import FLIGHT_KEY


def daily_summary_restatements(flights: DataFrame) -> DataFrame:
    """The daily summary of each flight date as known at the end of every day on which rows landed for it.

    A flight's latest version of each landing day replaces its last one of earlier days. Only these
    differences are added up per date and landing day, and their running sums are the summaries. So no
    date is joined to all its earlier rows, and a busy date is small before it is put in order.
    """
    landed = flights.withColumn("AS_OF_DATE", utc_date("LOADED_AT"))
    versions = clean_flights(latest_versions(landed, key=(*FLIGHT_KEY, "AS_OF_DATE")), lenient=True)
    earlier = Window.partitionBy(*FLIGHT_KEY).orderBy("AS_OF_DATE")
    parts = {
        "flights": F.lit(1),
        "cancelled": F.coalesce("CANCELLED", F.lit(0)),
        "flagged": F.col("CANCELLED").isNotNull().cast("int"),
        "delay": F.coalesce("DEPARTURE_DELAY", F.lit(0)),
        "timed": F.col("DEPARTURE_DELAY").isNotNull().cast("int"),
    }
    known = versions.select("*", *[c.cast("bigint").alias(f"__{name}") for name, c in parts.items()])
    changes = known.select(
        "FLIGHT_DATE", "AS_OF_DATE", *[(F.col(f"__{n}") - F.lag(f"__{n}", 1, 0).over(earlier)).alias(n) for n in parts]
    )
    by_day = changes.groupBy("FLIGHT_DATE", "AS_OF_DATE").agg(*[F.sum(n).alias(n) for n in parts])
    so_far = Window.partitionBy("FLIGHT_DATE").orderBy("AS_OF_DATE").rowsBetween(Window.unboundedPreceding, 0)
    running = by_day.select("FLIGHT_DATE", "AS_OF_DATE", *[F.sum(n).over(so_far).alias(n) for n in parts])
    return running.select(
        "FLIGHT_DATE",
        "AS_OF_DATE",
        F.col("flights").alias("total_flights"),
        F.when(F.col("flagged") > 0, F.col("cancelled")).alias("total_cancelled"),
        rounded(F.when(F.col("timed") > 0, F.col("delay") / F.col("timed"))).alias("avg_departure_delay"),
    )


# DuckDB statement of the same result, for the tests: every summary computed anew from all rows landed by then.
DAILY_SUMMARY_RESTATEMENTS_SQL = f"""
WITH dated AS (
  SELECT *, try(make_date(YEAR, MONTH, DAY)) AS FLIGHT_DATE, CAST(timezone('UTC', LOADED_AT) AS DATE) AS landed FROM flights
), days AS (SELECT DISTINCT FLIGHT_DATE, landed AS AS_OF_DATE FROM dated),
known AS (
  SELECT y.FLIGHT_DATE AS D, AS_OF_DATE, f.* FROM days y JOIN dated f ON f.FLIGHT_DATE IS NOT DISTINCT FROM y.FLIGHT_DATE AND landed <= AS_OF_DATE
), latest AS (
  {latest_version_sql("known").replace("SELECT ", "SELECT D, AS_OF_DATE, ", 1).replace("PARTITION BY ", "PARTITION BY D, AS_OF_DATE, ", 1)}
)
SELECT D AS FLIGHT_DATE, AS_OF_DATE, count(*) AS total_flights, CAST(sum(CANCELLED) AS BIGINT) AS total_cancelled,
       {r2("avg(CAST(trunc(DEPARTURE_DELAY) AS INTEGER))")} AS avg_departure_delay
FROM latest GROUP BY D, AS_OF_DATE
"""
