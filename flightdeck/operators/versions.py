"""Repeated and corrected flight rows.

Raw flights have no unique key: some rows arrive twice unchanged, and some
flights are sent again later with changed values. The flight key is
(YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT), NULL equal to NULL.

All three operators first deal the rows to tasks of moderate size and then
aggregate, partially before the last shuffle. So the memory of a task doesn't
follow the size of the input's files, and a key or a row repeated very many
times is combined in several tasks and never gathers in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.plans.duckdb_sql import FLIGHT_COLUMNS_SQL, naive_utc
from flightdeck.sources.schemas import FLIGHT_KEY


def _dealt(flights: DataFrame, key: Sequence[str]) -> DataFrame:
    """The same rows in partitions of moderate size, those of one key mostly together.

    Spark merges small partitions and splits large ones. It may split them because they are dealt by a
    hash of the key: dealt by the key itself, they would have to stay whole for the aggregation.
    """
    return flights.withColumn("__dealt", F.xxhash64(*key)).hint("rebalance", "__dealt").drop("__dealt")


def latest_versions(
    flights: DataFrame, key: Sequence[str] = FLIGHT_KEY, loaded_at: str = "LOADED_AT"
) -> DataFrame:
    """One row per key: the version with the greatest load time, columns unchanged.

    The maximum is taken over (load time, the other columns) as one struct, so
    exact repeats collapse and a tie on load time between different rows is
    broken the same way on every run.
    """
    others = [c for c in flights.columns if c not in key and c != loaded_at]
    latest = F.max(F.struct(F.col(loaded_at), *[F.col(c) for c in others])).alias("__latest")
    grouped = _dealt(flights, key).groupBy(*key).agg(latest)
    return grouped.select(
        *[F.col(c) if c in key else F.col(f"__latest.{c}").alias(c) for c in flights.columns]
    )


def exact_duplicates(flights: DataFrame) -> DataFrame:
    """Rows received two or more times, identical in every column, with their count."""
    return (
        _dealt(flights, flights.columns)
        .groupBy(*flights.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def corrections(
    flights: DataFrame, key: Sequence[str] = FLIGHT_KEY, loaded_at: str = "LOADED_AT"
) -> DataFrame:
    """Keys received in two or more distinct versions, with first and last load times."""
    return (
        _dealt(flights, flights.columns)
        .distinct()
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(loaded_at).alias("first_loaded_at"),
            F.max(loaded_at).alias("last_loaded_at"),
        )
        .where(F.col("versions") >= 2)
    )


_KEY_SQL = ", ".join(FLIGHT_KEY)


def latest_version_sql(source: str = "flights") -> str:
    """DuckDB statement keeping, per key, the row that ``latest_versions`` keeps.

    Rows are ranked by load time, then by every other column in order, largest
    first with NULL smallest, as Spark orders the struct it maximises.
    """
    others = [c.strip() for c in FLIGHT_COLUMNS_SQL.split(",")]
    ranked = ["LOADED_AT DESC"] + [
        f"{c} DESC NULLS LAST" for c in others if c not in FLIGHT_KEY and c != "LOADED_AT"
    ]
    return (
        f"SELECT {FLIGHT_COLUMNS_SQL} FROM {source} "
        f"QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY {', '.join(ranked)}) = 1"
    )


# DuckDB statements of the same results, for the tests.
FLIGHT_LATEST_VERSION_SQL = naive_utc(latest_version_sql())
EXACT_DUPLICATE_FLIGHTS_SQL = naive_utc(
    f"SELECT {FLIGHT_COLUMNS_SQL}, CAST(count(*) AS BIGINT) AS copies FROM flights "
    f"GROUP BY {FLIGHT_COLUMNS_SQL} HAVING count(*) >= 2"
)
FLIGHT_CORRECTIONS_SQL = naive_utc(
    f"WITH d AS (SELECT DISTINCT {FLIGHT_COLUMNS_SQL} FROM flights) "
    f"SELECT {_KEY_SQL}, CAST(count(*) AS BIGINT) AS versions, "
    "min(LOADED_AT) AS first_loaded_at, max(LOADED_AT) AS last_loaded_at "
    f"FROM d GROUP BY {_KEY_SQL} HAVING count(*) >= 2",
    ("first_loaded_at", "last_loaded_at"),
)
