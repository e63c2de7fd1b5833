"""Streaming jobs: stop after some files, restart from the checkpoint, compare with batch."""

from pyspark.sql import functions as F

from flightdeck import queries as q
from flightdeck.plans import reports
from flightdeck.plans.silver import january_silver
from flightdeck.streaming import feeds, landing
from flightdeck.streaming import reports as stream_reports
from tests.helpers import assert_same_rows, spark_rows
from tests.landing_files import write_parts

PARTS = 4


def _dims(spark, root):
    return spark.read.parquet(f"{root}/airlines.parquet"), spark.read.parquet(f"{root}/airports.parquet")


def _run(query):
    feeds.run_to_completion(query)


def test_bronze_landing_resumes_without_loss_or_repeats(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    incoming, bronze, ck = f"{work_dir}/incoming", f"{work_dir}/bronze", f"{work_dir}/ck"
    write_parts(f"{root}/flights.parquet", incoming, PARTS, 0, 2)
    _run(landing.start_bronze_landing(feeds.parquet_stream(spark, incoming, max_files_per_trigger=1), bronze, ck))
    first = spark.read.parquet(bronze).count()
    write_parts(f"{root}/flights.parquet", incoming, PARTS, 2, PARTS)
    _run(landing.start_bronze_landing(feeds.parquet_stream(spark, incoming, max_files_per_trigger=1), bronze, ck))
    _run(landing.start_bronze_landing(feeds.parquet_stream(spark, incoming), bronze, ck))
    expected = spark_rows(q.bronze_flights(spark, root))
    assert 0 < first < len(expected)
    assert_same_rows(spark_rows(spark.read.parquet(bronze)), expected)


def test_silver_enrichment_stream_equals_batch_silver(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    incoming, bronze, silver = f"{work_dir}/incoming", f"{work_dir}/bronze", f"{work_dir}/silver"
    airlines, airports = _dims(spark, root)

    def land_and_enrich():
        _run(landing.start_bronze_landing(feeds.parquet_stream(spark, incoming), bronze, f"{work_dir}/ck-b"))
        _run(landing.start_silver_enrichment(
            feeds.parquet_stream(spark, bronze), airlines, airports, silver, f"{work_dir}/ck-s"
        ))

    write_parts(f"{root}/flights.parquet", incoming, PARTS, 0, 2)
    land_and_enrich()
    write_parts(f"{root}/flights.parquet", incoming, PARTS, 2, PARTS)
    land_and_enrich()
    assert_same_rows(spark_rows(spark.read.parquet(silver)), spark_rows(q.silver(spark, root)))


def test_maintained_reports_count_late_rows_after_restart(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    incoming = f"{work_dir}/incoming"
    airlines, airports = _dims(spark, root)
    builds = {
        "daily": lambda rows: reports.daily_summary(january_silver(rows, airlines, airports)),
        "airline": lambda rows: reports.airline_performance(january_silver(rows, airlines, airports)),
        "volume": stream_reports.load_volume,
    }
    write_parts(f"{root}/flights.parquet", incoming, PARTS, 0, 1)
    for name, build in builds.items():
        _run(stream_reports.start_maintained_report(
            feeds.parquet_stream(spark, incoming), build, f"{work_dir}/{name}", f"{work_dir}/ck-{name}", name
        ))
    write_parts(f"{root}/flights.parquet", incoming, PARTS, 1, PARTS)
    for name, build in builds.items():
        _run(stream_reports.start_maintained_report(
            feeds.parquet_stream(spark, incoming, max_files_per_trigger=1),
            build, f"{work_dir}/{name}", f"{work_dir}/ck-{name}", name,
        ))
    flights = spark.read.parquet(f"{root}/flights.parquet")
    assert_same_rows(spark_rows(spark.read.parquet(f"{work_dir}/daily")), spark_rows(q.daily_summary(spark, root)))
    assert_same_rows(
        spark_rows(spark.read.parquet(f"{work_dir}/airline")), spark_rows(q.airline_performance(spark, root))
    )
    volume = spark.read.parquet(f"{work_dir}/volume")
    assert_same_rows(spark_rows(volume), spark_rows(stream_reports.load_volume(flights)))
    assert volume.agg(F.sum("rows_loaded")).first()[0] == flights.count()


def test_orphan_alerts_stream_equals_batch(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    incoming, alerts, ck = f"{work_dir}/incoming", f"{work_dir}/alerts", f"{work_dir}/ck"
    airlines, _ = _dims(spark, root)
    write_parts(f"{root}/flights.parquet", incoming, PARTS, 0, 3)
    _run(landing.start_orphan_alerts(feeds.parquet_stream(spark, incoming), airlines, alerts, ck))
    write_parts(f"{root}/flights.parquet", incoming, PARTS, 3, PARTS)
    _run(landing.start_orphan_alerts(feeds.parquet_stream(spark, incoming), airlines, alerts, ck))
    assert_same_rows(spark_rows(spark.read.parquet(alerts)), spark_rows(q.orphan_flights(spark, root)))
