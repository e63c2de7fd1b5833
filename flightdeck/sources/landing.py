"""Landing raw CSV files as Parquet.

The raw feed arrives as CSV files with a header row, one per table
(``<name>.csv``, a file or a folder of parts). Landing reads each with either
inferred types (one extra pass over the file) or the declared schema, and
writes it as ``<name>.parquet`` under the landing root, where the bronze job
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.sources.files import read_csv, read_parquet, write_parquet
from flightdeck.sources.lake import RAW_TABLES
from flightdeck.sources.schemas import RAW_SCHEMAS

# Timestamps in the raw CSV files: ISO 8601 with microseconds and an offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_raw_csv(spark: SparkSession, path: str, name: str, declared_schema: bool = True) -> DataFrame:
    """One raw CSV table; codes keep their white space."""
    schema = RAW_SCHEMAS[name] if declared_schema else None
    return read_csv(spark, path, schema, timestamp_format=CSV_TIMESTAMP_FORMAT)


def land_csv_tables(
    spark: SparkSession,
    csv_root: str,
    parquet_root: str,
    declared_schema: bool = True,
    tables: tuple[str, ...] = RAW_TABLES,
) -> dict[str, DataFrame]:
    """Land ``<csv_root>/<name>.csv`` as ``<parquet_root>/<name>.parquet``; return the landed tables."""
    landed = {}
    for name in tables:
        table = read_raw_csv(spark, f"{csv_root}/{name}.csv", name, declared_schema)
        write_parquet(table, f"{parquet_root}/{name}.parquet")
        landed[name] = read_parquet(spark, f"{parquet_root}/{name}.parquet")
    return landed
