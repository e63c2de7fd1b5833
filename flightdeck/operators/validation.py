"""Validation of raw flights: schema, dates, load delays and airport codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.dates import flight_date, utc_date
from flightdeck.operators.integrity import with_unknown_flags
from flightdeck.plans.duckdb_sql import FLIGHT_COLUMNS_SQL, naive_utc
from flightdeck.sources.schemas import FLIGHT_KEY, REQUIRED_FLIGHT_COLUMNS

MISSING_DATE_PART = "missing_date_part"
IMPOSSIBLE_DATE = "impossible_date"
FUTURE_DATE = "future_date"
UNKNOWN_ORIGIN = "unknown_origin"
UNKNOWN_DESTINATION = "unknown_destination"
REJECT_REASONS = (MISSING_DATE_PART, IMPOSSIBLE_DATE, FUTURE_DATE, UNKNOWN_ORIGIN, UNKNOWN_DESTINATION)


def with_reject_reason(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add reject_reason: the first rule a row breaks, NULL when it breaks none.

    In order: a NULL date part; parts that form no calendar date; a flight
    date after the UTC date it was loaded; an origin, then a destination, that
    equals no airport code exactly.
    """
    day = flight_date(lenient=True)
    reason = (
        F.when(
            F.col("YEAR").isNull() | F.col("MONTH").isNull() | F.col("DAY").isNull(),
            F.lit(MISSING_DATE_PART),
        )
        .when(day.isNull(), F.lit(IMPOSSIBLE_DATE))
        .when(day > utc_date("LOADED_AT"), F.lit(FUTURE_DATE))
        .when(F.col("unknown_origin"), F.lit(UNKNOWN_ORIGIN))
        .when(F.col("unknown_destination"), F.lit(UNKNOWN_DESTINATION))
    )
    flagged = with_unknown_flags(flights, airports)
    return flagged.withColumn("reject_reason", reason).drop("unknown_origin", "unknown_destination")


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows that have a reject_reason column into (accepted without it, rejected with it).

    Every row lands on exactly one side.
    """
    accepted = flagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = flagged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def late_loaded(flights: DataFrame, days: int = 3) -> DataFrame:
    """Rows that landed more than ``days`` after their flight date (UTC load date).

    Rows whose parts form no date are skipped.
    """
    dated = flights.withColumn("FLIGHT_DATE", flight_date(lenient=True)).where(
        F.col("FLIGHT_DATE").isNotNull()
    )
    lateness = F.datediff(utc_date("LOADED_AT"), F.col("FLIGHT_DATE"))
    return dated.select(
        *FLIGHT_KEY, "FLIGHT_DATE", "LOADED_AT", lateness.cast("int").alias("lateness_days")
    ).where(F.col("lateness_days") > days)


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("expected_type", T.StringType(), False),
        T.StructField("found_type", T.StringType(), True),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


def raw_schema_check(spark: SparkSession, flights: DataFrame) -> DataFrame:
    """One row per column the jobs read: expected type, found type, present, ok.

    Only the table's schema is read (names compare exactly); extra columns are
    ignored.
    """
    found = {f.name: f.dataType.simpleString() for f in flights.schema.fields}
    rows = [
        (name, expected, found.get(name), name in found, found.get(name) == expected)
        for name, expected in REQUIRED_FLIGHT_COLUMNS
    ]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


# DuckDB statements of the same results, for the tests.
QUARANTINE_INVALID_FLIGHTS_SQL = naive_utc(f"""
WITH f AS (
  SELECT {FLIGHT_COLUMNS_SQL},
         try(make_date(YEAR, MONTH, DAY)) AS d,
         NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = flights.ORIGIN_AIRPORT) AS uo,
         NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = flights.DESTINATION_AIRPORT) AS ud
  FROM flights
), r AS (
  SELECT {FLIGHT_COLUMNS_SQL},
         CASE WHEN YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL THEN 'missing_date_part'
              WHEN d IS NULL THEN 'impossible_date'
              WHEN d > CAST(timezone('UTC', LOADED_AT) AS DATE) THEN 'future_date'
              WHEN uo THEN 'unknown_origin'
              WHEN ud THEN 'unknown_destination' END AS reject_reason
  FROM f
)
SELECT * FROM r WHERE reject_reason IS NOT NULL
""")
LATE_LOADED_FLIGHTS_SQL = naive_utc(f"""
WITH f AS (
  SELECT {", ".join(FLIGHT_KEY)}, try(make_date(YEAR, MONTH, DAY)) AS FLIGHT_DATE, LOADED_AT
  FROM flights
)
SELECT *, CAST(CAST(timezone('UTC', LOADED_AT) AS DATE) - FLIGHT_DATE AS INTEGER) AS lateness_days
FROM f
WHERE FLIGHT_DATE IS NOT NULL AND CAST(timezone('UTC', LOADED_AT) AS DATE) - FLIGHT_DATE > 3
""")

_EXPECTED_SQL = ", ".join(f"('{n}', '{t}')" for n, t in REQUIRED_FLIGHT_COLUMNS)
RAW_SCHEMA_CHECK_SQL = f"""
WITH expected(column_name, expected_type) AS (VALUES {_EXPECTED_SQL}),
found AS (
  SELECT column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                        ELSE lower(data_type) END AS found_type
  FROM information_schema.columns WHERE table_name = 'flights'
)
SELECT e.column_name, e.expected_type, f.found_type, f.found_type IS NOT NULL AS present,
       coalesce(f.found_type = e.expected_type, false) AS ok
FROM expected e LEFT JOIN found f USING (column_name)
"""
