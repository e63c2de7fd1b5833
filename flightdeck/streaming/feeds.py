"""Stream sources and run helpers."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flightdeck.sources.schemas import FLIGHTS_SCHEMA


def watch_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob.

    A file stream source lists a folder (or glob); a lone Parquet file is
    watched through a one-name brace pattern that matches only that file.
    """
    if path.endswith("/") or any(ch in path for ch in "*?[{"):
        return path
    parent, name = posixpath.split(path)
    if name.endswith(".parquet"):
        return f"{parent}/{{{name}}}"
    return path


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = FLIGHTS_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of Parquet files as they land in path, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(path))


def run_name(name: str) -> str:
    """A query name unique in the session, so two runs of one job can be active together."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def apply_trigger(writer, trigger: dict | None):
    """``trigger`` is passed to DataStreamWriter.trigger; None means availableNow."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a query started with an availableNow trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
