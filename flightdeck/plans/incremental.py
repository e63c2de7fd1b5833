"""Incremental loads: appending bronze by load time, merging silver, and the upkeep of a whole lake.

- ``append_bronze_window`` appends the month's rows that landed since the last run.
- ``merge_into_silver`` merges a batch into silver; a later version of a flight replaces every stored
  row of its key, and only the dates the batch touches are rewritten.
- ``update_lake`` does both to a lake that the full refresh built, then refreshes gold.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.cleaning import DEFAULT_MONTH, month_filter
from flightdeck.operators.versions import latest_version_sql, latest_versions
from flightdeck.plans import reports
from flightdeck.plans.duckdb_sql import naive_utc, silver_cte, summary_sql
from flightdeck.plans.gold import build_gold, read_gold, refresh_gold
from flightdeck.plans.jobs import BRONZE_MARK, SILVER_MARK
from flightdeck.plans.silver import build_silver
from flightdeck.sources.files import (
    TableLayoutError,
    child_names,
    kept_by_stream,
    read_parquet,
    table_exists,
    write_parquet,
)
from flightdeck.sources.lake import Lake, remove_staged, stage
from flightdeck.sources.marks import read_mark, write_mark
from flightdeck.sources.schemas import FLIGHT_KEY, silver_columns
from flightdeck.streaming.feeds import apply_trigger, run_name


def to_micros(ts: dt.datetime | int | None) -> int | None:
    """Microseconds since the epoch of a datetime (naive means UTC) or of an int as given."""
    if ts is None or isinstance(ts, int):
        return ts
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def median_load_micros(flights: DataFrame, month: int = DEFAULT_MONTH) -> int | None:
    """The approximate median LOADED_AT of the month's rows, as epoch microseconds."""
    micros = F.unix_micros("LOADED_AT")
    row = month_filter(flights, month).agg(F.percentile_approx(micros, 0.5, 1000).alias("t")).first()
    return row["t"]


def latest_load_micros(flights: DataFrame) -> int | None:
    """The latest LOADED_AT of a table, as epoch microseconds."""
    return flights.agg(F.unix_micros(F.max("LOADED_AT")).alias("t")).first()["t"]


def loaded_between(flights: DataFrame, after: int | None, up_to: int | None = None) -> DataFrame:
    """Rows with after < LOADED_AT <= up_to (epoch microseconds; None sets no bound).

    The bounds are timestamps, so they reach the Parquet scan and skip row groups.
    """
    if up_to is not None:
        flights = flights.where(F.col("LOADED_AT") <= F.timestamp_micros(F.lit(up_to)))
    if after is not None:
        flights = flights.where(F.col("LOADED_AT") > F.timestamp_micros(F.lit(after)))
    return flights


def append_bronze_window(
    spark: SparkSession,
    flights: DataFrame,
    lake: Lake,
    t1: dt.datetime | int | None = None,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Append the month's rows with t0 < LOADED_AT <= t1 to bronze flights; return them.

    t0 is the mark the last run left, be it a full ingest or an append; t1 (a datetime, naive meaning
    UTC, or epoch microseconds) defaults to the latest load time. The mark moves on after the rows are
    stored. So rows loaded after t0 that are already stored come from a run that stopped in between, and
    only the others are appended. Where no mark is known, bronze flights are replaced whole. A table that
    a stream keeps is refused, since its readers would not see the rows.
    """
    path = lake.bronze("flights")
    if kept_by_stream(spark, path):
        raise TableLayoutError(f"a stream keeps {path}; let it land the new flights too")
    t0 = read_mark(spark, lake.state(BRONZE_MARK))
    t1 = to_micros(t1) if t1 is not None else latest_load_micros(flights)
    if t1 is None or (t0 is not None and t1 <= t0):
        return spark.createDataFrame([], flights.schema)
    rows = loaded_between(month_filter(flights, month), t0, t1)
    if t0 is None:
        write_parquet(rows, path)
    else:
        stored = loaded_between(read_parquet(spark, path), t0)
        write_parquet(rows if stored.isEmpty() else rows.exceptAll(stored.select(*rows.columns)), path, mode="append")
    write_mark(spark, lake.state(BRONZE_MARK), t1)
    return loaded_between(read_parquet(spark, path), t0, t1)


# Silver that merges keep is stored by the flight's date parts, which belong to its key.
SILVER_PARTITIONS = ("YEAR", "MONTH", "DAY")


def _null_safe_key(left: Sequence[str], right: Sequence[str]) -> Column:
    return functools.reduce(
        lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)]
    )


def stored_by_date(spark: SparkSession, path: str) -> bool:
    """Whether silver is stored by date parts, as merges leave it."""
    names = child_names(spark, path)
    return "_spark_metadata" not in names and any(n.startswith(f"{SILVER_PARTITIONS[0]}=") for n in names)


def read_silver(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Stored silver with its columns in silver order and types, however it is stored."""
    df = read_parquet(spark, path)
    return df.withColumns({c: F.col(c).cast("int") for c in SILVER_PARTITIONS}).select(*columns)


def _on_days(days: list[tuple]) -> Column:
    """A predicate on the date parts only, so Spark reads just these partitions."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in SILVER_PARTITIONS]
    return F.concat_ws("|", *parts).isin(["|".join("null" if v is None else str(v) for v in d) for d in days])


def _write_by_date(silver: DataFrame, path: str, whole: bool) -> None:
    """Replace all of silver, or only the dates of ``silver``.

    Rebalancing lets adaptive execution split a hot day over several tasks and pack small days together,
    instead of every task writing a file into every day.
    """
    (
        silver.hint("rebalance", *SILVER_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*SILVER_PARTITIONS)
        .parquet(path)
    )


def _with_newer_versions(latest: DataFrame, stored: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Stored silver rows, with those of every key that has a later version replaced."""
    renamed = [f"__k_{c}" for c in FLIGHT_KEY]
    stored_at = stored.groupBy(*[F.col(c).alias(r) for c, r in zip(FLIGHT_KEY, renamed)]).agg(
        F.max("LOADED_AT").alias("__stored_at")
    )
    winners = (
        latest.join(stored_at, _null_safe_key(FLIGHT_KEY, renamed), "left")
        .where(F.col("__stored_at").isNull() | (F.col("LOADED_AT") > F.col("__stored_at")))
        .drop(*renamed, "__stored_at")
    )
    winner_keys = winners.select(*[F.col(c).alias(r) for c, r in zip(FLIGHT_KEY, renamed)])
    kept = stored.join(winner_keys, _null_safe_key(FLIGHT_KEY, renamed), "left_anti")
    return build_silver(winners, airlines, airports).unionByName(kept)


def merge_into_silver(
    spark: SparkSession,
    batch: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    silver_path: str,
    month: int = DEFAULT_MONTH,
) -> list[dt.date | None]:
    """Merge a batch of raw flights into silver by flight key; return the flight dates concerned.

    The batch's rows of the month are reduced to the latest version of each key. A version loaded later
    than everything stored for its key replaces all stored rows of that key (enriched, so a code listed
    twice still fans out); an older or equally old one changes nothing. Merging a batch twice gives the
    same table.

    Only the dates that the batch touches are read and rewritten. Silver that a full build or a stream
    wrote may hold several versions of a flight and is not stored by date. Its first merge rewrites it
    whole, with one version of each flight. The result is first written to the shared folder, because
    the write replaces files that the plan reads; if the write stops part-way, it is still there.
    """
    latest, batch_folder = stage(spark, latest_versions(month_filter(batch, month)), "silver-batch")
    days = [tuple(r) for r in latest.select(*SILVER_PARTITIONS).distinct().collect()]
    if not days:
        remove_staged(spark, batch_folder)
        return []
    whole = not stored_by_date(spark, silver_path)
    if not table_exists(spark, silver_path):
        merged = build_silver(latest, airlines, airports)
    elif whole:
        versions = read_parquet(spark, silver_path).select(*latest.columns).unionByName(latest)
        merged = build_silver(latest_versions(versions), airlines, airports)
    else:
        stored = read_silver(spark, silver_path, silver_columns(latest.columns)).where(_on_days(days))
        merged = _with_newer_versions(latest, stored, airlines, airports)
    merged, merged_folder = stage(spark, merged, "silver-merge")
    _write_by_date(merged, silver_path, whole)
    dates = [r[0] for r in merged.select("FLIGHT_DATE").distinct().collect()]
    for folder in (batch_folder, merged_folder):
        remove_staged(spark, folder)
    return dates


def start_silver_merge(
    flights_stream: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    silver_path: str,
    checkpoint: str,
    month: int = DEFAULT_MONTH,
    trigger: dict | None = None,
):
    """Merge every micro-batch of a flights stream into silver.

    The stream's checkpoint records the last merged batch, so a stopped job
    resumes after it; a batch re-run after a failure merges to the same table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_silver(batch.sparkSession, batch, airlines, airports, silver_path, month)

    writer = (
        flights_stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .queryName(run_name("silver_merge"))
    )
    return apply_trigger(writer, trigger).start()


def update_lake(
    spark: SparkSession,
    lake: Lake,
    t1: dt.datetime | int | None = None,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Bring a built lake up to date with the raw flights loaded up to t1 (default: all).

    New rows are appended to bronze, merged into silver and carried into both gold tables, of which
    airline_performance is returned. A run without new flights changes nothing. While silver is being
    changed its mark says "unknown"; a run that finds that, or silver not stored by date yet, builds
    silver and gold anew from the latest versions in bronze. So a stopped run only has to be repeated.
    """
    append_bronze_window(spark, lake.read_raw(spark, "flights"), lake, t1, month)
    landed, merged = (read_mark(spark, lake.state(m)) for m in (BRONZE_MARK, SILVER_MARK))
    if merged is None or merged != landed:
        flights = read_parquet(spark, lake.bronze("flights"))
        airlines, airports = (read_parquet(spark, lake.bronze(t)) for t in ("airlines", "airports"))
        write_mark(spark, lake.state(SILVER_MARK), None)
        if merged is not None and stored_by_date(spark, lake.silver):
            new = loaded_between(flights, merged, landed)
            refresh_gold(spark, lake, merge_into_silver(spark, new, airlines, airports, lake.silver, month))
        else:
            _write_by_date(build_silver(latest_versions(flights), airlines, airports), lake.silver, whole=True)
            build_gold(spark, lake)
        write_mark(spark, lake.state(SILVER_MARK), landed)
    return read_gold(spark, lake, "airline_performance")


# DuckDB statement of the same result, for the tests: the final tables of an incremental load equal the
# batch build over the latest version of every January flight.
_LATEST_JANUARY = latest_version_sql("(SELECT * FROM flights WHERE MONTH = 1)")
UPSERTED_SILVER_SQL = naive_utc(silver_cte(bronze_sql=_LATEST_JANUARY) + "SELECT * FROM silver")
UPSERTED_DAILY_SUMMARY_SQL = silver_cte(bronze_sql=_LATEST_JANUARY) + summary_sql(
    ["FLIGHT_DATE"], list(reports.DAILY_SUMMARY_MEASURES), "FLIGHT_DATE ASC NULLS FIRST"
)
UPDATED_AIRLINE_PERFORMANCE_SQL = silver_cte(bronze_sql=_LATEST_JANUARY) + summary_sql(
    ["AIRLINE_NAME"],
    list(reports.AIRLINE_PERFORMANCE_MEASURES),
    "avg_arrival_delay DESC NULLS LAST, AIRLINE_NAME ASC NULLS LAST",
)
