"""Hold back whole daily loads that are too faulty for silver and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.dates import utc_date
from flightdeck.operators.validation import QUARANTINE_INVALID_FLIGHTS_SQL, REJECT_REASONS, split_valid, with_reject_reason
from flightdeck.plans.silver import build_silver
from flightdeck.sources.files import read_parquet, write_parquet
from flightdeck.sources.lake import Lake, remove_staged, stage


def load_verdicts(judged: DataFrame, max_percent: int = 10) -> DataFrame:
    """One row per UTC load date: its rows, those rejected by reason, and whether it may pass.

    ``judged`` has a reject_reason. A load passes with at most ``max_percent`` of its rows rejected.
    """
    loads = judged.groupBy(utc_date("LOADED_AT").alias("LOAD_DATE")).agg(
        F.count("*").alias("received_rows"),
        *[F.count_if(F.col("reject_reason") == reason).alias(reason) for reason in REJECT_REASONS],
        F.count("reject_reason").alias("rejected_rows"),
    )
    return loads.withColumn("promoted", F.col("rejected_rows") * 100 <= F.col("received_rows") * max_percent)


def promote_loads(spark: SparkSession, lake: Lake, max_percent: int = 10) -> DataFrame:
    """Judge every daily load of raw flights, and store its rows where they belong.

    Of promoted loads, accepted rows go to validated silver and rejected ones to quarantine. Other loads
    wait whole, with the reasons found, in a table of held flights. Every raw row lands in exactly one of
    the three. Returns the stored verdicts, one row per load.
    """
    flights, airlines, airports = (lake.read_raw(spark, name) for name in ("flights", "airlines", "airports"))
    judged, folder = stage(spark, with_reject_reason(flights, airports), "judged-loads")
    write_parquet(load_verdicts(judged, max_percent), lake.quarantine("loads"))
    verdicts = read_parquet(spark, lake.quarantine("loads"))
    passed = F.broadcast(verdicts.select("LOAD_DATE", "promoted"))  # one row per day
    marked = judged.join(passed, utc_date("LOADED_AT").eqNullSafe(F.col("LOAD_DATE"))).drop("LOAD_DATE")
    accepted, rejected = split_valid(marked.where("promoted").drop("promoted"))
    write_parquet(marked.where("NOT promoted").drop("promoted"), lake.held("flights"))
    write_parquet(rejected, lake.quarantine("flights"))
    write_parquet(build_silver(accepted, airlines, airports, lenient=True), lake.silver_validated)
    remove_staged(spark, folder)
    return verdicts


_REASON_COUNTS = ", ".join(f"count(*) FILTER (WHERE reject_reason = '{reason}') AS {reason}" for reason in REJECT_REASONS)
# DuckDB statement of the same result, for the tests.
LOAD_VERDICTS_SQL = f"""
WITH received AS (
  SELECT CAST(timezone('UTC', LOADED_AT) AS DATE) AS LOAD_DATE, count(*) AS received_rows FROM flights GROUP BY ALL
), rejected AS (
  SELECT CAST(LOADED_AT AS DATE) AS LOAD_DATE, {_REASON_COUNTS}, count(*) AS rejected_rows
  FROM ({QUARANTINE_INVALID_FLIGHTS_SQL}) GROUP BY ALL
)
SELECT LOAD_DATE, received_rows, {", ".join(f"coalesce({c}, 0) AS {c}" for c in (*REJECT_REASONS, "rejected_rows"))},
       coalesce(rejected_rows, 0) * 10 <= received_rows AS promoted
FROM received LEFT JOIN rejected USING (LOAD_DATE)
"""
