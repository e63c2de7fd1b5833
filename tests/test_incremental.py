"""Incremental loads obey their laws: windows add up, merges are idempotent, gold equals a rebuild."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from flightdeck import queries as q
from flightdeck.operators.cleaning import month_filter
from flightdeck.operators.versions import latest_versions
from flightdeck.plans import incremental, jobs, reports
from flightdeck.plans.audits import multiset_comparison
from flightdeck.plans.gold import refresh_gold, silver_of_dates
from flightdeck.plans.silver import build_silver
from flightdeck.sources.files import TableLayoutError, child_names, read_parquet
from flightdeck.sources.lake import Lake
from flightdeck.sources.schemas import silver_columns
from flightdeck.streaming import feeds, landing
from tests.helpers import assert_same_rows, spark_rows


def _cuts(flights, n):
    """n - 1 load times splitting the table into n windows of similar size."""
    qs = [i / n for i in range(1, n)]
    secs = flights.select(F.unix_micros("LOADED_AT").alias("t")).approxQuantile("t", qs, 0.0)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [epoch + dt.timedelta(microseconds=int(s)) for s in secs]


def test_bronze_windows_add_up_and_repeat_nothing(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    flights = spark.read.parquet(f"{root}/flights.parquet")
    lake = Lake(f"{work_dir}/lake", raw=root)
    appended = []
    for t1 in _cuts(flights, 3) + [None]:
        appended.append(incremental.append_bronze_window(spark, flights, lake, t1=t1).count())
    assert incremental.append_bronze_window(spark, flights, lake).count() == 0
    bronze = read_parquet(spark, lake.bronze("flights"))
    expected = spark_rows(q.bronze_flights(spark, root))
    assert sum(appended) == len(expected) and all(n > 0 for n in appended)
    assert_same_rows(spark_rows(bronze), expected)


def test_append_that_stopped_before_its_mark_is_made_good(spark, data_root, work_dir, monkeypatch):
    root = f"{data_root}/sf0.001"
    flights = spark.read.parquet(f"{root}/flights.parquet")
    lake = Lake(f"{work_dir}/lake", raw=root)
    first, second = _cuts(flights, 3)
    incremental.append_bronze_window(spark, flights, lake, t1=first)
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "write_mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.append_bronze_window(spark, flights, lake, t1=second)
    assert incremental.append_bronze_window(spark, flights, lake).count() > 0
    assert read_parquet(spark, lake.bronze("flights")).columns == flights.columns
    assert_same_rows(spark_rows(read_parquet(spark, lake.bronze("flights"))), spark_rows(q.bronze_flights(spark, root)))


def test_append_completes_what_a_stopped_run_stored_in_part(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    flights = spark.read.parquet(f"{root}/flights.parquet")
    lake, (first,) = Lake(f"{work_dir}/lake", raw=root), _cuts(flights, 2)
    incremental.append_bronze_window(spark, flights, lake, t1=first)
    january = month_filter(incremental.loaded_between(flights, incremental.to_micros(first)))
    january.where("DAY % 3 = 0").write.mode("append").parquet(lake.bronze("flights"))
    assert incremental.append_bronze_window(spark, flights, lake).count() == january.count()
    assert_same_rows(spark_rows(read_parquet(spark, lake.bronze("flights"))), spark_rows(q.bronze_flights(spark, root)))


def test_full_ingest_and_appends_mix_in_any_order(spark, data_root, work_dir):
    root = f"{data_root}/sf0.001"
    flights = spark.read.parquet(f"{root}/flights.parquet")
    lake, expected = Lake(f"{work_dir}/lake", raw=root), spark_rows(q.bronze_flights(spark, root))
    incremental.append_bronze_window(spark, flights, lake, t1=_cuts(flights, 2)[0])
    assert jobs.bronze_ingest(spark, lake).flights_kept == len(expected)
    assert incremental.append_bronze_window(spark, flights, lake).count() == 0
    assert_same_rows(spark_rows(read_parquet(spark, lake.bronze("flights"))), expected)


def test_tables_of_streams_and_batch_jobs_are_not_mixed(spark, data_root, work_dir):
    root = f"{data_root}/sf0.001"
    flights, lake = spark.read.parquet(f"{root}/flights.parquet"), Lake(f"{work_dir}/lake", raw=root)
    stream = lambda ck: landing.start_bronze_landing(feeds.parquet_stream(spark, f"{root}/flights.parquet"), lake.bronze("flights"), f"{work_dir}/{ck}")
    feeds.run_to_completion(stream("one"))
    with pytest.raises(TableLayoutError):
        incremental.append_bronze_window(spark, flights, lake)
    jobs.bronze_ingest(spark, lake)
    with pytest.raises(TableLayoutError):
        stream("two")


def test_load_time_bounds_reach_the_scan(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.001/flights.parquet")
    plan = incremental.loaded_between(flights, 1_640_000_000_000_000, 1_700_000_000_000_000)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :]
    assert "LessThanOrEqual(LOADED_AT," in pushed and "GreaterThan(LOADED_AT," in pushed


def _silver_of_latest(spark, root):
    flights = spark.read.parquet(f"{root}/flights.parquet")
    airlines = spark.read.parquet(f"{root}/airlines.parquet")
    airports = spark.read.parquet(f"{root}/airports.parquet")
    return build_silver(latest_versions(month_filter(flights)), airlines, airports), flights, airlines, airports


def test_silver_merge_in_batches_equals_silver_of_latest_versions(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    expected, flights, airlines, airports = _silver_of_latest(spark, root)
    path = f"{work_dir}/silver"
    bounds = [None] + _cuts(flights, 3) + [None]
    batches = []
    for lo, hi in zip(bounds, bounds[1:]):
        batch = flights
        if lo is not None:
            batch = batch.where(F.col("LOADED_AT") > F.lit(lo))
        if hi is not None:
            batch = batch.where(F.col("LOADED_AT") <= F.lit(hi))
        batches.append(batch)
    for batch in batches:
        incremental.merge_into_silver(spark, batch, airlines, airports, path)
    columns = silver_columns(flights.columns)
    merged = incremental.read_silver(spark, path, columns)
    assert_same_rows(spark_rows(merged), spark_rows(expected))
    incremental.merge_into_silver(spark, batches[1], airlines, airports, path)
    again = incremental.read_silver(spark, path, columns)
    assert_same_rows(spark_rows(again), spark_rows(expected))


def test_silver_merge_from_a_stream_resumes(spark, data_root, work_dir):
    from tests.landing_files import write_parts

    root = f"{data_root}/sf0.001"
    expected, flights, airlines, airports = _silver_of_latest(spark, root)
    incoming, path, ck = f"{work_dir}/incoming", f"{work_dir}/silver", f"{work_dir}/ck"
    write_parts(f"{root}/flights.parquet", incoming, 3, 0, 1)
    feeds.run_to_completion(
        incremental.start_silver_merge(feeds.parquet_stream(spark, incoming), airlines, airports, path, ck)
    )
    write_parts(f"{root}/flights.parquet", incoming, 3, 1, 3)
    feeds.run_to_completion(
        incremental.start_silver_merge(
            feeds.parquet_stream(spark, incoming, max_files_per_trigger=1), airlines, airports, path, ck
        )
    )
    merged = incremental.read_silver(spark, path, silver_columns(flights.columns))
    assert_same_rows(spark_rows(merged), spark_rows(expected))


@pytest.mark.parametrize("writer", ["batch", "stream"])
def test_merge_into_silver_that_another_job_wrote(spark, data_root, work_dir, writer):
    root = f"{data_root}/odd"
    expected, flights, airlines, airports = _silver_of_latest(spark, root)
    cut = _cuts(flights, 2)[0]
    early, path = f"{work_dir}/early/flights.parquet", f"{work_dir}/silver"
    month_filter(flights).where(F.col("LOADED_AT") <= F.lit(cut)).write.parquet(early)
    if writer == "batch":
        build_silver(spark.read.parquet(early), airlines, airports).write.parquet(path)
    else:
        feeds.run_to_completion(
            landing.start_silver_enrichment(feeds.parquet_stream(spark, f"{early}/"), airlines, airports, path, f"{work_dir}/ck")
        )
    incremental.merge_into_silver(spark, flights.where(F.col("LOADED_AT") > F.lit(cut)), airlines, airports, path)
    merged = incremental.read_silver(spark, path, silver_columns(flights.columns))
    assert_same_rows(spark_rows(merged), spark_rows(expected))


def _assert_gold_matches(spark, lake, silver):
    for name, build in (("airline_performance", reports.airline_performance), ("daily_summary", reports.daily_summary)):
        check = multiset_comparison(spark.read.parquet(lake.gold(name)), build(silver), name).first()
        assert check.matches and check.stored_rows == check.recomputed_rows > 0


def test_gold_refresh_after_a_full_refresh_equals_a_rebuild(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    _, flights, airlines, airports = _silver_of_latest(spark, root)
    cut = _cuts(flights, 2)[0]
    flights.where(F.col("LOADED_AT") <= F.lit(cut)).write.parquet(f"{work_dir}/raw/flights.parquet")
    airlines.write.parquet(f"{work_dir}/raw/airlines.parquet")
    airports.write.parquet(f"{work_dir}/raw/airports.parquet")
    lake = Lake(f"{work_dir}/lake", raw=f"{work_dir}/raw")
    jobs.end_to_end_refresh(spark, lake)
    later = flights.where(F.col("LOADED_AT") > F.lit(cut))
    for batch in (later.where("DAY % 2 = 0"), later.where("DAY % 2 = 1 OR DAY IS NULL")):
        dates = incremental.merge_into_silver(spark, batch, airlines, airports, lake.silver)
        refresh_gold(spark, lake, dates)
    assert None in dates
    silver = incremental.read_silver(spark, lake.silver, silver_columns(flights.columns))
    _assert_gold_matches(spark, lake, silver)
    plan = silver_of_dates(spark.read.parquet(lake.silver), dates[:2])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*DAY", plan)


def test_lake_upkeep_ends_alike_wherever_the_cuts_lie(spark, data_root, work_dir, monkeypatch):
    root = f"{data_root}/odd"
    expected, flights, airlines, airports = _silver_of_latest(spark, root)
    lake = Lake(f"{work_dir}/lake", raw=root)
    airlines.write.parquet(lake.bronze("airlines"))
    airports.write.parquet(lake.bronze("airports"))
    first, second, third = _cuts(flights, 4)
    incremental.append_bronze_window(spark, flights, lake, t1=first)
    jobs.silver_build(spark, lake)
    jobs.gold_build(spark, lake)
    incremental.update_lake(spark, lake, t1=second)
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "refresh_gold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.update_lake(spark, lake, t1=third)
    for _ in range(2):
        incremental.update_lake(spark, lake)
        silver = incremental.read_silver(spark, lake.silver, silver_columns(flights.columns))
        assert_same_rows(spark_rows(silver), spark_rows(expected))
        assert_same_rows(spark_rows(read_parquet(spark, lake.bronze("flights"))), spark_rows(q.bronze_flights(spark, root)))
        _assert_gold_matches(spark, lake, silver)
    before = set(child_names(spark, lake.silver))
    monkeypatch.setattr(incremental, "merge_into_silver", lambda *_: 1 / 0)
    incremental.update_lake(spark, lake)
    assert set(child_names(spark, lake.silver)) == before
