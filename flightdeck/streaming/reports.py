"""Reports kept up to date while flights stream in.

The report is the batch report applied to the stream: Spark keeps one
aggregation state row per group (per date, airline name or load hour), so the
state grows with the calendar and the carriers, not with the data. No
watermark is set, so a row arriving weeks late is still counted. Each trigger
rewrites the maintained table with the complete current result; a batch re-run
after a failure writes the same table again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.sources.files import write_parquet
from flightdeck.streaming.feeds import apply_trigger, run_name


def start_maintained_report(
    rows: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    table_path: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run ``report`` over a stream in complete mode and replace table_path each trigger."""

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, table_path)

    writer = (
        report(rows)
        .writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint)
        .queryName(run_name(name))
    )
    return apply_trigger(writer, trigger).start()


def load_volume(flights: DataFrame) -> DataFrame:
    """Rows received per UTC hour of load time, with January and cancelled counts.

    Works on a stream or a table. Hour windows are aligned on the epoch, so
    they are UTC hours whatever the session time zone.
    """
    hour = F.window("LOADED_AT", "1 hour")
    return flights.groupBy(hour.alias("w")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("MONTH") == 1).alias("january_rows"),
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled_rows"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "rows_loaded",
        "january_rows",
        "cancelled_rows",
    )


# DuckDB statements of the same results, for the tests: the hourly load volume over the whole table.
LOAD_VOLUME_SQL = """
WITH f AS (SELECT timezone('UTC', LOADED_AT) AS loaded_utc, MONTH, CANCELLED FROM flights)
SELECT time_bucket(INTERVAL 1 HOUR, loaded_utc) AS window_start,
       time_bucket(INTERVAL 1 HOUR, loaded_utc) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE MONTH = 1) AS BIGINT) AS january_rows,
       CAST(count(*) FILTER (WHERE CANCELLED = 1) AS BIGINT) AS cancelled_rows
FROM f GROUP BY 1, 2
"""
