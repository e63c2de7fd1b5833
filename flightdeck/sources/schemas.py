"""Declared schemas of the raw tables and the layers built from them.

Raw files may carry extra columns; these schemas name the columns the jobs
read. A CSV schema binds by position, so a declared CSV schema must list every
column of the file in file order.
"""

from pyspark.sql import types as T

# Raw flights, one row per flight leg as received, in file order.
FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("YEAR", T.IntegerType()),
        T.StructField("MONTH", T.IntegerType()),
        T.StructField("DAY", T.IntegerType()),
        T.StructField("DAY_OF_WEEK", T.IntegerType()),
        T.StructField("AIRLINE", T.StringType()),
        T.StructField("FLIGHT_NUMBER", T.IntegerType()),
        T.StructField("TAIL_NUMBER", T.StringType()),
        T.StructField("ORIGIN_AIRPORT", T.StringType()),
        T.StructField("DESTINATION_AIRPORT", T.StringType()),
        T.StructField("SCHEDULED_DEPARTURE", T.IntegerType()),
        T.StructField("DEPARTURE_TIME", T.IntegerType()),
        T.StructField("DEPARTURE_DELAY", T.DoubleType()),
        T.StructField("ARRIVAL_DELAY", T.DoubleType()),
        T.StructField("DISTANCE", T.IntegerType()),
        T.StructField("DIVERTED", T.IntegerType()),
        T.StructField("CANCELLED", T.IntegerType()),
        T.StructField("CANCELLATION_REASON", T.StringType()),
        T.StructField("LOADED_AT", T.TimestampType()),
    ]
)

AIRLINES_SCHEMA = T.StructType(
    [
        T.StructField("IATA_CODE", T.StringType()),
        T.StructField("AIRLINE", T.StringType()),
    ]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("IATA_CODE", T.StringType()),
        T.StructField("AIRPORT", T.StringType()),
        T.StructField("CITY", T.StringType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("COUNTRY", T.StringType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
    ]
)

RAW_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
}

# The flight key: one scheduled leg of a carrier on a day. NULL equals NULL.
FLIGHT_KEY = ("YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT")

# Columns cast to int while cleaning, in place.
INTEGER_COLUMNS = ("DEPARTURE_DELAY", "ARRIVAL_DELAY", "CANCELLED", "DIVERTED", "DISTANCE")

# Columns added by cleaning and by the lookups, in the order silver holds them.
CLEANING_COLUMNS = ("FLIGHT_DATE", "FLIGHT_STATUS", "IS_LONG_DELAY")
LOOKUP_COLUMNS = (
    "AIRLINE_NAME",
    "ORIGIN_AIRPORT_NAME",
    "ORIGIN_CITY",
    "ORIGIN_STATE",
    "DEST_AIRPORT_NAME",
    "DEST_CITY",
    "DEST_STATE",
)

# The columns the jobs read from raw flights and the simple type each needs.
REQUIRED_FLIGHT_COLUMNS = (
    ("YEAR", "int"),
    ("MONTH", "int"),
    ("DAY", "int"),
    ("AIRLINE", "string"),
    ("FLIGHT_NUMBER", "int"),
    ("ORIGIN_AIRPORT", "string"),
    ("DESTINATION_AIRPORT", "string"),
    ("DEPARTURE_TIME", "int"),
    ("DEPARTURE_DELAY", "double"),
    ("ARRIVAL_DELAY", "double"),
    ("DISTANCE", "int"),
    ("DIVERTED", "int"),
    ("CANCELLED", "int"),
)


def silver_columns(flight_columns):
    """Silver column order: the flights columns, then the added ones."""
    return list(flight_columns) + list(CLEANING_COLUMNS) + list(LOOKUP_COLUMNS)
