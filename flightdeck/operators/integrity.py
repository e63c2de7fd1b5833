"""Referential and dimension checks: orphans, unknown codes, duplicate codes.

Codes compare exactly, case and white space counting, so ``nv`` and `` KT``
are not ``NV`` and ``KT``. Existence checks join the fact table against the
dimension's distinct codes, broadcast once their measured size is known to be
small, so the fact table is scanned once and never shuffled for the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.dates import date_text, flight_date
from flightdeck.operators.lookups import broadcast_if_small, distinct_codes
from flightdeck.plans.duckdb_sql import FLIGHT_COLUMNS_SQL, naive_utc


def cancelled_flights(bronze: DataFrame) -> DataFrame:
    """Every cancelled flight (raw CANCELLED = 1) with its number, departure time and delays.

    Raw values and types, NULL delays kept: cancelled flights normally carry no
    arrival delay, and the cleaning must not invent one.
    """
    return bronze.where(F.col("CANCELLED") == 1).select(
        "FLIGHT_NUMBER", "DEPARTURE_TIME", "DEPARTURE_DELAY", "ARRIVAL_DELAY"
    )


def date_parts_check(bronze: DataFrame) -> DataFrame:
    """The date parts beside their joined text and the date built from them."""
    return bronze.select(
        "YEAR", "MONTH", "DAY", date_text().alias("date_text"), flight_date().alias("FLIGHT_DATE")
    )


def _known_codes(dim: DataFrame, alias: str) -> DataFrame:
    return broadcast_if_small(distinct_codes(dim, "IATA_CODE", alias))


def orphan_flights(bronze: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights whose airline code equals no airline code; a NULL code is always an orphan."""
    codes = _known_codes(airlines, "__airline_code")
    return bronze.join(codes, F.col("AIRLINE") == F.col("__airline_code"), "left_anti")


def orphan_flight_count(bronze: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row: the number of orphan flights, repeats and NULL codes included."""
    return orphan_flights(bronze, airlines).agg(F.count(F.lit(1)).alias("orphan_flights"))


def distinct_airline_codes(bronze: DataFrame) -> DataFrame:
    """The distinct airline codes the flights use; NULL is one value."""
    return bronze.select("AIRLINE").distinct()


def unknown_airline_codes(bronze: DataFrame, airlines: DataFrame) -> DataFrame:
    """Codes used by flights minus registered codes, as a set difference.

    Unlike the orphan join, NULL equals NULL here: when airlines holds a NULL
    code, NULL is not returned. The registered codes are broadcast once their
    size is measured, so the difference is taken where the flights are read and
    only distinct codes (partially aggregated) are shuffled.
    """
    registered = broadcast_if_small(airlines.select(F.col("IATA_CODE").cast("string").alias("AIRLINE")))
    return bronze.select("AIRLINE").distinct().subtract(registered)


def with_unknown_flags(bronze: DataFrame, airports: DataFrame) -> DataFrame:
    """Add unknown_origin and unknown_destination: true when the code has no airport."""
    codes = distinct_codes(airports, "IATA_CODE", "__code").withColumn("__known", F.lit(True))
    codes = broadcast_if_small(codes)
    origin = codes.select(F.col("__code").alias("__o_code"), F.col("__known").alias("__o_known"))
    dest = codes.select(F.col("__code").alias("__d_code"), F.col("__known").alias("__d_known"))
    out = bronze.join(origin, F.col("ORIGIN_AIRPORT").cast("string") == F.col("__o_code"), "left")
    out = out.join(dest, F.col("DESTINATION_AIRPORT").cast("string") == F.col("__d_code"), "left")
    return out.withColumns(
        {
            "unknown_origin": F.col("__o_known").isNull(),
            "unknown_destination": F.col("__d_known").isNull(),
        }
    ).drop("__o_code", "__o_known", "__d_code", "__d_known")


def orphan_airport_flights(bronze: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights whose origin or destination is not a listed airport, with flags saying which."""
    return with_unknown_flags(bronze, airports).where(
        F.col("unknown_origin") | F.col("unknown_destination")
    )


def unknown_airport_codes(bronze: DataFrame, airports: DataFrame) -> DataFrame:
    """Per role and unlisted code, the number of flights using it.

    Codes are counted per role first (partial aggregation), so only one row
    per (role, code) is checked against the airports.
    """
    uses = bronze.select(
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("role"), F.col("ORIGIN_AIRPORT").cast("string").alias("code")),
                F.struct(
                    F.lit("destination").alias("role"),
                    F.col("DESTINATION_AIRPORT").cast("string").alias("code"),
                ),
            )
        ).alias("use")
    ).select("use.role", "use.code")
    counted = uses.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))
    codes = _known_codes(airports, "__code")
    return counted.join(codes, F.col("code") == F.col("__code"), "left_anti")


def shared_airline_names(airlines: DataFrame) -> DataFrame:
    """Airline names held by two or more distinct non-NULL codes, with the codes sorted."""
    pairs = airlines.where(F.col("IATA_CODE").isNotNull()).select("AIRLINE", "IATA_CODE").distinct()
    return (
        pairs.groupBy("AIRLINE")
        .agg(
            F.array_sort(F.collect_list("IATA_CODE")).alias("codes"),
            F.count(F.lit(1)).alias("n_codes"),
        )
        .where(F.col("n_codes") >= 2)
    )


def _repeated_codes(dim: DataFrame, label: str) -> DataFrame:
    return (
        dim.groupBy(F.col("IATA_CODE").cast("string").alias("IATA_CODE"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit(label).alias("dimension"), "IATA_CODE", "n_rows")
    )


def duplicate_dimension_codes(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes listed more than once in a dimension (NULL is one code value)."""
    return _repeated_codes(airlines, "airlines").unionByName(_repeated_codes(airports, "airports"))


# DuckDB statements of the same results, for the tests: the checks.
_BRONZE = "(SELECT * FROM flights WHERE MONTH = 1)"
CANCELLED_FLIGHTS_SQL = (
    "SELECT FLIGHT_NUMBER, DEPARTURE_TIME, DEPARTURE_DELAY, ARRIVAL_DELAY "
    f"FROM {_BRONZE} WHERE CANCELLED = 1"
)
DATE_PARTS_CHECK_SQL = (
    "SELECT YEAR, MONTH, DAY, "
    "concat_ws('-', CAST(YEAR AS VARCHAR), CAST(MONTH AS VARCHAR), CAST(DAY AS VARCHAR)) AS date_text, "
    f"make_date(YEAR, MONTH, DAY) AS FLIGHT_DATE FROM {_BRONZE}"
)
ORPHAN_FLIGHTS_SQL = naive_utc(
    f"SELECT {FLIGHT_COLUMNS_SQL} FROM {_BRONZE} f "
    "WHERE NOT EXISTS (SELECT 1 FROM airlines a WHERE a.IATA_CODE = f.AIRLINE)"
)
ORPHAN_FLIGHT_COUNT_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS orphan_flights FROM {_BRONZE} f "
    "WHERE NOT EXISTS (SELECT 1 FROM airlines a WHERE a.IATA_CODE = f.AIRLINE)"
)
DISTINCT_AIRLINE_CODES_SQL = f"SELECT DISTINCT AIRLINE FROM {_BRONZE}"
UNKNOWN_AIRLINE_CODES_SQL = f"SELECT AIRLINE FROM {_BRONZE} EXCEPT SELECT IATA_CODE FROM airlines"
UNKNOWN_AIRPORT_CODES_SQL = f"""
WITH uses AS (
  SELECT 'origin' AS role, ORIGIN_AIRPORT AS code FROM {_BRONZE}
  UNION ALL
  SELECT 'destination' AS role, DESTINATION_AIRPORT AS code FROM {_BRONZE}
)
SELECT role, code, CAST(count(*) AS BIGINT) AS flights FROM uses u
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = u.code)
GROUP BY role, code
"""
ORPHAN_AIRPORT_FLIGHTS_SQL = naive_utc(f"""
WITH flagged AS (
  SELECT {FLIGHT_COLUMNS_SQL},
         NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = f.ORIGIN_AIRPORT) AS unknown_origin,
         NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = f.DESTINATION_AIRPORT) AS unknown_destination
  FROM {_BRONZE} f
)
SELECT * FROM flagged WHERE unknown_origin OR unknown_destination
""")
SHARED_AIRLINE_NAMES_SQL = """
SELECT AIRLINE, list_sort(list(DISTINCT IATA_CODE)) AS codes,
       CAST(count(DISTINCT IATA_CODE) AS BIGINT) AS n_codes
FROM airlines WHERE IATA_CODE IS NOT NULL
GROUP BY AIRLINE HAVING count(DISTINCT IATA_CODE) >= 2
"""
DUPLICATE_DIMENSION_CODES_SQL = """
SELECT 'airlines' AS dimension, IATA_CODE, CAST(count(*) AS BIGINT) AS n_rows
FROM airlines GROUP BY IATA_CODE HAVING count(*) >= 2
UNION ALL
SELECT 'airports' AS dimension, IATA_CODE, CAST(count(*) AS BIGINT) AS n_rows
FROM airports GROUP BY IATA_CODE HAVING count(*) >= 2
"""
