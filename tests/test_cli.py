"""The command line runs the refresh and a named query."""

import pytest

from flightdeck.__main__ import main


def test_refresh_and_query_from_the_command_line(spark, data_root, work_dir):
    main(["refresh", "--lake", f"{work_dir}/lake", "--raw", f"{data_root}/sf0.001"])
    gold = spark.read.parquet(f"{work_dir}/lake/gold/airline_performance")
    silver = spark.read.parquet(f"{work_dir}/lake/silver/flights_enriched")
    assert gold.groupBy().sum("total_flights").first()[0] == silver.count()
    main(["query", "worst_airport_days", "--tables", f"{data_root}/sf0.001", "--out", f"{work_dir}/worst"])
    assert spark.read.parquet(f"{work_dir}/worst").count() == 10


def test_unknown_query_is_refused(spark, data_root, work_dir):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables", f"{data_root}/sf0.001", "--out", f"{work_dir}/x"])
