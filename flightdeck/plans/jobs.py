"""Layer-building jobs: bronze, silver, gold and the whole refresh.

Each job reads what the previous one stored and replaces its own tables whole.
All stages can run in one Spark session; nothing is cached between them, and
each stored layer is read back with column pruning by the next.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.cleaning import DEFAULT_MONTH, month_filter
from flightdeck.operators.repair import REPAIRED_FLIGHTS_SQL, repair_codes
from flightdeck.operators.validation import split_valid, with_reject_reason
from flightdeck.plans.duckdb_sql import naive_utc, silver_cte
from flightdeck.plans.gold import GOLD_TABLES, build_gold, read_gold
from flightdeck.plans.silver import build_silver
from flightdeck.sources.files import TableReadError, read_parquet, write_parquet
from flightdeck.sources.lake import RAW_TABLES, Lake, remove_staged, stage
from flightdeck.sources.marks import read_mark, write_mark

log = logging.getLogger(__name__)


class BronzeIngestError(RuntimeError):
    """One or more raw tables failed to land; the others were landed."""

    def __init__(self, failures: dict[str, BaseException]):
        self.failures = failures
        names = ", ".join(sorted(failures))
        super().__init__(f"bronze ingest failed for: {names}")


@dataclass(frozen=True)
class BronzeResult:
    flights: DataFrame
    flights_kept: int


# State of the lake: up to which load time bronze flights and silver hold the flights.
BRONZE_MARK = "bronze_flights_mark"
SILVER_MARK = "silver_mark"


def _land_flights(spark: SparkSession, lake: Lake, flights: DataFrame) -> int:
    """Land flights whole and leave the mark for later appends; return how many there are."""
    observed = Observation("bronze_flights")
    loaded = F.max(F.unix_micros("LOADED_AT")) if "LOADED_AT" in flights.columns else F.lit(None).cast("bigint")
    counts = [F.count(F.lit(1)).alias("rows"), loaded.alias("loaded")]
    write_mark(spark, lake.state(BRONZE_MARK), None)
    write_parquet(flights.observe(observed, *counts), lake.bronze("flights"))
    found = observed.get
    write_mark(spark, lake.state(BRONZE_MARK), found["loaded"])
    return int(found["rows"])


def bronze_ingest(
    spark: SparkSession,
    lake: Lake,
    month: int = DEFAULT_MONTH,
    declared_schema: bool = False,
) -> BronzeResult:
    """Land airlines and airports whole and the month's flights as bronze tables.

    Flights keep every row whose MONTH equals ``month`` in any year, all
    columns unchanged. The number kept is counted while the table is written
    (an observed metric), so no extra pass is made. All three tables are
    attempted; if any fails, the job raises after the others have landed.
    """
    failures: dict[str, BaseException] = {}
    kept = 0
    for name in RAW_TABLES:
        try:
            table = lake.read_raw(spark, name, declared_schema=declared_schema)
            if name == "flights":
                kept = _land_flights(spark, lake, month_filter(table, month))
                log.info("bronze flights: %d rows kept for month %d", kept, month)
            else:
                write_parquet(table, lake.bronze(name))
        except Exception as exc:
            log.error("bronze %s failed: %s", name, exc)
            failures[name] = exc
    if failures:
        raise BronzeIngestError(failures)
    return BronzeResult(read_parquet(spark, lake.bronze("flights")), kept)


def silver_build(spark: SparkSession, lake: Lake, lenient: bool = False) -> DataFrame:
    """Clean, classify and enrich bronze flights; replace silver flights_enriched.

    Fails with TableReadError if a bronze table cannot be read.
    """
    flights = read_parquet(spark, lake.bronze("flights"))
    airlines = read_parquet(spark, lake.bronze("airlines"))
    airports = read_parquet(spark, lake.bronze("airports"))
    silver, landed = build_silver(flights, airlines, airports, lenient=lenient), read_mark(spark, lake.state(BRONZE_MARK))
    write_mark(spark, lake.state(SILVER_MARK), None)
    write_parquet(silver, lake.silver)
    write_mark(spark, lake.state(SILVER_MARK), landed)
    return read_parquet(spark, lake.silver)


def gold_build(spark: SparkSession, lake: Lake) -> DataFrame:
    """Aggregate silver into airline_performance and daily_summary, replacing both.

    Returns the stored airline_performance in report order. Fails with
    TableReadError, writing nothing, if silver cannot be read.
    """
    build_gold(spark, lake)
    return read_gold(spark, lake, "airline_performance")


def end_to_end_refresh(
    spark: SparkSession, lake: Lake, month: int = DEFAULT_MONTH, declared_schema: bool = False
) -> DataFrame:
    """Bronze, silver, then both gold tables, in one session.

    ``declared_schema`` reads raw CSV files with the known column types, without a pass to infer them.

    If bronze raises, silver and gold do not run and keep their previous
    contents. Returns the stored airline_performance.
    """
    bronze_ingest(spark, lake, month=month, declared_schema=declared_schema)
    silver_build(spark, lake)
    return gold_build(spark, lake)


def refresh_lake(
    spark: SparkSession,
    lake_root: str,
    raw_root: str | None = None,
    raw_format: str = "parquet",
    month: int = DEFAULT_MONTH,
    declared_schema: bool = False,
) -> DataFrame:
    """The whole refresh from one lake root: raw tables under ``<lake_root>/raw`` unless given."""
    return end_to_end_refresh(spark, Lake(lake_root, raw=raw_root, raw_format=raw_format), month, declared_schema)


def full_history_silver_build(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver over every raw flight (all months, impossible dates as NULL), stored whole."""
    flights = lake.read_raw(spark, "flights")
    airlines = lake.read_raw(spark, "airlines")
    airports = lake.read_raw(spark, "airports")
    write_parquet(build_silver(flights, airlines, airports, lenient=True), lake.silver_full_history)
    return read_parquet(spark, lake.silver_full_history)


def repaired_silver_build(spark: SparkSession, lake: Lake) -> DataFrame:
    """Full-history silver over raw flights whose damaged codes are repaired first, stored whole."""
    flights, airlines, airports = (lake.read_raw(spark, name) for name in ("flights", "airlines", "airports"))
    repaired = build_silver(repair_codes(flights, airlines, airports), airlines, airports, lenient=True)
    write_parquet(repaired, lake.silver_repaired)
    return read_parquet(spark, lake.silver_repaired)


def quarantine_build(spark: SparkSession, lake: Lake) -> DataFrame:
    """Set invalid raw flights aside, then build silver from the accepted ones.

    Rejected rows (missing or impossible dates, future dates, unknown airports)
    are written with their reason to the quarantine table; only accepted rows
    reach the validated silver table. Returns the stored quarantine table.
    """
    flights = lake.read_raw(spark, "flights")
    airlines = lake.read_raw(spark, "airlines")
    airports = lake.read_raw(spark, "airports")
    judged, staged = stage(spark, with_reject_reason(flights, airports), "judged-flights")
    accepted, rejected = split_valid(judged)
    write_parquet(rejected, lake.quarantine("flights"))
    write_parquet(build_silver(accepted, airlines, airports, lenient=True), lake.silver_validated)
    remove_staged(spark, staged)
    return read_parquet(spark, lake.quarantine("flights"))


# DuckDB statement of the same result, for the tests: the bronze flights table.
BRONZE_FLIGHTS_SQL = naive_utc("SELECT * FROM flights WHERE MONTH = 1")
# Silver over repaired flights.
REPAIRED_SILVER_SQL = naive_utc(silver_cte(bronze_sql=REPAIRED_FLIGHTS_SQL, lenient=True) + "SELECT * FROM silver")

__all__ = [
    "BronzeIngestError",
    "BronzeResult",
    "TableReadError",
    "bronze_ingest",
    "silver_build",
    "gold_build",
    "end_to_end_refresh",
    "refresh_lake",
    "read_gold",
    "full_history_silver_build",
    "quarantine_build",
    "repaired_silver_build",
]
