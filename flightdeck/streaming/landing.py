"""Streaming bronze landing and enrichment into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightdeck.operators.cleaning import DEFAULT_MONTH, month_filter
from flightdeck.operators.integrity import orphan_flights
from flightdeck.plans.silver import build_silver
from flightdeck.sources.files import TableLayoutError, child_names
from flightdeck.streaming.feeds import apply_trigger, run_name


def _append(df: DataFrame, path: str, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    """Start a stream that appends to the table at ``path``, which must be empty or kept by a stream.

    Readers of a streamed table see only the files in the stream's log. Appending to a table that a
    batch job or a merge wrote would therefore hide its rows.
    """
    names = child_names(df.sparkSession, path)
    if names and "_spark_metadata" not in names:
        raise TableLayoutError(f"{path} was written by a batch job; merge the stream into it instead")
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(run_name(name))
    )
    return apply_trigger(writer, trigger).start()


def start_bronze_landing(
    flights: DataFrame,
    bronze_path: str,
    checkpoint: str,
    month: int = DEFAULT_MONTH,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the month's rows of a flights stream to bronze, all columns unchanged.

    The Parquet file sink commits each micro-batch in its own log, so together
    with the checkpointed source offsets every row is written exactly once,
    across stops and restarts.
    """
    return _append(month_filter(flights, month), bronze_path, checkpoint, "bronze_landing", trigger)


def start_silver_enrichment(
    bronze: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    silver_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean, classify and enrich a bronze stream against static dimensions, appending to silver.

    The dimensions are broadcast (stream-static left joins), so streamed rows
    are enriched where they are read and never shuffled.
    """
    silver = build_silver(bronze, airlines, airports)
    return _append(silver, silver_path, checkpoint, "silver_enrichment", trigger)


def start_orphan_alerts(
    flights: DataFrame,
    airlines: DataFrame,
    alerts_path: str,
    checkpoint: str,
    month: int = DEFAULT_MONTH,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append to an alert table every streamed flight of the month whose airline code is unregistered."""
    alerts = orphan_flights(month_filter(flights, month), airlines)
    return _append(alerts, alerts_path, checkpoint, "orphan_alerts", trigger)
