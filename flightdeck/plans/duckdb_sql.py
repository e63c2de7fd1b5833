"""Pieces of DuckDB SQL shared by the DuckDB statements of the queries.

Each query may carry, beside its code, a DuckDB statement over views named
``flights``, ``airlines`` and ``airports`` that states the same result; the
tests compare the two engines. These helpers spell Spark's semantics in
DuckDB: truncating casts, Spark's rounding of doubles, and 64-bit sums.
"""


def r2(expr: str) -> str:
    """Round a double half away from zero on its shortest decimal form, like Spark."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def rate(part: str, total: str) -> str:
    """part / total * 100 in double arithmetic, divided first, rounded."""
    return r2(f"CAST({part} AS DOUBLE) / CAST({total} AS DOUBLE) * 100")


def naive_utc(sql: str, columns: tuple[str, ...] = ("LOADED_AT",)) -> str:
    """Wrap a statement so its timestamp columns come out as naive UTC values, as Spark returns them."""
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"


FLIGHT_COLUMNS_SQL = (
    "YEAR, MONTH, DAY, DAY_OF_WEEK, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT, "
    "DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, DEPARTURE_TIME, DEPARTURE_DELAY, ARRIVAL_DELAY, "
    "DISTANCE, DIVERTED, CANCELLED, CANCELLATION_REASON, LOADED_AT"
)


def silver_cte(where: str = "MONTH = 1", lenient: bool = False, bronze_sql: str | None = None) -> str:
    """``WITH bronze, cleaned, silver AS (...)``: flights cleaned and enriched.

    ``bronze_sql`` replaces the default bronze (flights filtered by ``where``).
    """
    date = "try(make_date(YEAR, MONTH, DAY))" if lenient else "make_date(YEAR, MONTH, DAY)"
    where_clause = f"WHERE {where}" if where else ""
    bronze = bronze_sql or f"SELECT * FROM flights {where_clause}"
    return f"""
WITH bronze AS (
  {bronze}
), cleaned AS (
  SELECT * REPLACE (
           CAST(trunc(DEPARTURE_DELAY) AS INTEGER) AS DEPARTURE_DELAY,
           CAST(trunc(ARRIVAL_DELAY) AS INTEGER) AS ARRIVAL_DELAY,
           CAST(DISTANCE AS INTEGER) AS DISTANCE,
           CAST(DIVERTED AS INTEGER) AS DIVERTED,
           CAST(CANCELLED AS INTEGER) AS CANCELLED),
         {date} AS FLIGHT_DATE
  FROM bronze
), silver AS (
  SELECT c.*,
         CASE WHEN c.CANCELLED = 1 THEN 'Cancelled'
              WHEN c.DIVERTED = 1 THEN 'Diverted'
              WHEN c.ARRIVAL_DELAY > 15 THEN 'Delayed'
              ELSE 'OnTime' END AS FLIGHT_STATUS,
         coalesce(c.ARRIVAL_DELAY > 60, false) AS IS_LONG_DELAY,
         al.AIRLINE AS AIRLINE_NAME,
         o.AIRPORT AS ORIGIN_AIRPORT_NAME, o.CITY AS ORIGIN_CITY, o.STATE AS ORIGIN_STATE,
         d.AIRPORT AS DEST_AIRPORT_NAME, d.CITY AS DEST_CITY, d.STATE AS DEST_STATE
  FROM cleaned c
  LEFT JOIN airlines al ON c.AIRLINE = al.IATA_CODE
  LEFT JOIN airports o ON c.ORIGIN_AIRPORT = o.IATA_CODE
  LEFT JOIN airports d ON c.DESTINATION_AIRPORT = d.IATA_CODE
)
"""


# Aggregate SQL for each shared measure over ``silver``.
MEASURE_SQL = {
    "total_flights": "CAST(count(*) AS BIGINT)",
    "total_cancelled": "CAST(sum(CANCELLED) AS BIGINT)",
    "total_delayed_flights": "CAST(count(*) FILTER (WHERE FLIGHT_STATUS = 'Delayed') AS BIGINT)",
    "long_delay_flights": "CAST(count(*) FILTER (WHERE IS_LONG_DELAY) AS BIGINT)",
    "avg_arrival_delay": r2("avg(ARRIVAL_DELAY)"),
    "avg_departure_delay": r2("avg(DEPARTURE_DELAY)"),
    "cancellation_rate": rate("sum(CANCELLED)", "count(*)"),
    "delay_rate": rate("count(*) FILTER (WHERE FLIGHT_STATUS = 'Delayed')", "count(*)"),
    "long_delay_rate": rate("count(*) FILTER (WHERE IS_LONG_DELAY)", "count(*)"),
}


def summary_sql(keys: list[str], measures: list[str], order_by: str = "", source: str = "silver") -> str:
    """``SELECT keys, measures FROM source GROUP BY keys ORDER BY ...``."""
    cols = ", ".join(keys + [f"{MEASURE_SQL[m]} AS {m}" for m in measures])
    group = ", ".join(keys)
    order = f" ORDER BY {order_by}" if order_by else ""
    return f"SELECT {cols} FROM {source} GROUP BY {group}{order}"
