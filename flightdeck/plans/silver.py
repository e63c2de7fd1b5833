"""The silver fact table: bronze flights cleaned, classified and enriched.

Silver keeps one row per bronze row and matching dimension row: no row is
lost, repeated rows stay repeated, and a code listed twice in a dimension
repeats the flight once per match. Columns are the flights columns in order
(delays, flags and distance cast to int in place), then FLIGHT_DATE,
FLIGHT_STATUS, IS_LONG_DELAY and the seven lookup columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightdeck.operators.cleaning import DEFAULT_MONTH, clean_flights, month_filter
from flightdeck.operators.lookups import BROADCAST_LIMIT_BYTES, enrich_flights
from flightdeck.plans.duckdb_sql import naive_utc, silver_cte


def build_silver(
    bronze_flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    lenient: bool = False,
    broadcast_limit_bytes: int | None = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Clean, classify and enrich flights that are already filtered (bronze)."""
    cleaned = clean_flights(bronze_flights, lenient=lenient)
    return enrich_flights(cleaned, airlines, airports, broadcast_limit_bytes=broadcast_limit_bytes)


def january_silver(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    month: int = DEFAULT_MONTH,
    broadcast_limit_bytes: int | None = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Silver over the month's raw flights, built lazily without storing bronze.

    The month predicate is pushed into the flights scan and the dimensions are
    broadcast, so the plan reads the fact table once and never shuffles it.
    """
    return build_silver(
        month_filter(flights, month), airlines, airports, broadcast_limit_bytes=broadcast_limit_bytes
    )


def full_history_silver(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    broadcast_limit_bytes: int | None = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Silver over every month and year, with impossible dates as NULL.

    Rows with a NULL month are kept; bad dates and bad casts never fail.
    """
    return build_silver(
        flights, airlines, airports, lenient=True, broadcast_limit_bytes=broadcast_limit_bytes
    )


# DuckDB statements for the silver tables.
SILVER_SQL = naive_utc(silver_cte() + "SELECT * FROM silver")
FULL_HISTORY_SILVER_SQL = naive_utc(silver_cte(where="", lenient=True) + "SELECT * FROM silver")
SILVER_OVERVIEW_SQL = (
    silver_cte() + "SELECT FLIGHT_DATE, AIRLINE_NAME, ORIGIN_CITY, FLIGHT_STATUS FROM silver"
)
