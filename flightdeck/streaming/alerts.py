"""Alerts for aircraft that arrive late twice in a row, kept up to date while flights stream in.

A later row can prove an alert wrong: a corrected delay, a late flight in between, another aircraft. So
each micro-batch is added to the flights seen so far, and the alerts of the months it touches are
judged anew. Both tables are stored by month, because late rows reach back over several months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.functions.dates import flight_date
from flightdeck.operators.versions import latest_versions
from flightdeck.plans.disruptions import late_twice_in_a_row
from flightdeck.sources.files import read_parquet
from flightdeck.streaming.feeds import apply_trigger, run_name

_MONTH = ("YEAR", "MONTH")


def update_alerts(batch: DataFrame, seen_path: str, alerts_path: str) -> None:
    """Add a batch of raw flights to those seen and replace the alerts of its months.

    Flights without a valid date raise no alerts and are not kept. Adding a batch again after a stop only
    repeats rows, which count once, so it leaves the same alerts.
    """
    spark = batch.sparkSession
    dated = batch.where(flight_date(lenient=True).isNotNull())
    months = [tuple(row) for row in dated.select(*_MONTH).distinct().collect()]
    if not months:
        return
    latest_versions(dated).hint("rebalance", *_MONTH).write.mode("append").partitionBy(*_MONTH).parquet(seen_path)
    touched = (F.col("YEAR") * 100 + F.col("MONTH")).isin([year * 100 + month for year, month in months])
    alerts = late_twice_in_a_row(read_parquet(spark, seen_path).where(touched).select(*batch.columns))
    alerts = alerts.withColumns({"YEAR": F.year("FLIGHT_DATE"), "MONTH": F.month("FLIGHT_DATE")})
    # A row without a flight makes Spark replace a month even if its last alert is withdrawn.
    emptied = spark.createDataFrame(months, "YEAR int, MONTH int")
    (
        alerts.unionByName(emptied, allowMissingColumns=True)
        .hint("rebalance", *_MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_MONTH)
        .parquet(alerts_path)
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that stand."""
    return read_parquet(spark, alerts_path).where("FLIGHT_DATE IS NOT NULL").drop(*_MONTH)


def start_aircraft_alerts(
    flights: DataFrame, seen_path: str, alerts_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the alert table up to date with a stream of raw flights.

    The checkpoint records finished batches; one that was stopped part-way is added again.
    """
    writer = (
        flights.writeStream.foreachBatch(lambda batch, _: update_alerts(batch, seen_path, alerts_path))
        .option("checkpointLocation", checkpoint)
        .queryName(run_name("aircraft_alerts"))
    )
    return apply_trigger(writer, trigger).start()
