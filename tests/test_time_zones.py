"""Load dates and load hours are UTC whatever the session time zone."""

import pytest

from flightdeck import queries as q
from tests.helpers import assert_same_rows, spark_rows


@pytest.mark.parametrize(
    "query", [q.late_loaded_flights, q.quarantine_invalid_flights, q.streaming_load_volume, q.daily_summary]
)
def test_results_do_not_depend_on_the_session_zone(spark, data_root, query):
    root = f"{data_root}/odd"
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = spark_rows(query(spark, root))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        elsewhere = spark_rows(query(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert_same_rows(elsewhere, in_utc)
