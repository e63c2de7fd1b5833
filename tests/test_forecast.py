"""The delay forecast is calibrated, uses nothing from later on, and answers for every flight."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from flightdeck import queries as q
from flightdeck.operators.cleaning import clean_flights
from flightdeck.plans import forecast
from flightdeck.plans.forecast import KNOWN_BEFOREHAND, delay_forecast
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.1"])
def judged(request, spark, data_root):
    """Each coming flight's probability beside its outcome, and the late share of the past."""
    root = f"{data_root}/{request.param}"
    flights = clean_flights(spark.read.parquet(f"{root}/flights.parquet"), lenient=True).withColumn("late", (F.col("FLIGHT_STATUS") == "Delayed").cast("int"))
    share = flights.where("FLIGHT_DATE < '2024-01-01' AND LOADED_AT < '2024-01-01'").agg(F.avg("late")).first()[0]
    return q.delay_forecast(spark, root).cache(), flights.where("FLIGHT_DATE >= '2024-01-01'"), share


def test_every_coming_flight_gets_one_probability(judged):
    found, coming, _ = judged
    assert_same_rows(spark_rows(found.drop("delay_probability")), spark_rows(coming.select(*KNOWN_BEFOREHAND, "FLIGHT_DATE")))
    assert found.where("delay_probability IS NULL OR NOT delay_probability BETWEEN 0 AND 1").isEmpty()
    assert found.groupBy(*KNOWN_BEFOREHAND).agg(F.count_distinct("delay_probability").alias("n")).where("n > 1").isEmpty()


def test_probabilities_beat_the_overall_share(judged):
    found, coming, share = judged
    same = [found[c].eqNullSafe(coming[c]) for c in KNOWN_BEFOREHAND]
    pairs = found.distinct().join(coming, same).select("delay_probability", "late")
    error, usual = pairs.agg(F.avg((F.col("late") - F.col("delay_probability")) ** 2), F.avg((F.col("late") - share) ** 2)).first()
    assert error <= 1.005 * usual
    means = {r.late: r[1] for r in pairs.groupBy("late").agg(F.avg("delay_probability")).collect()}
    assert pairs.count() < 100_000 or means[1] > means[0]


def test_later_flights_and_outcomes_do_not_matter(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.001/flights.parquet")
    known = (F.col("YEAR") < 2023) & (F.col("LOADED_AT") < "2023-01-01")
    changed = flights.withColumn("ARRIVAL_DELAY", F.when(known, F.col("ARRIVAL_DELAY")).otherwise(999.0))
    rows = [spark_rows(delay_forecast(f, "2023-01-01").withColumn("delay_probability", F.round("delay_probability", 9))) for f in (flights, changed)]
    assert_same_rows(*rows)


def test_without_past_flights(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.001/flights.parquet").where("YEAR >= 2024")
    assert {r.delay_probability for r in delay_forecast(flights).collect()} == {0.0}


def test_forecast_after_an_observed_query(spark, data_root):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert q.delay_forecast(spark, f"{data_root}/sf0.001").where("delay_probability > 0").count()


def test_the_fit_reads_flights_in_small_tasks(spark, data_root, monkeypatch):
    dealt, fit = [], LogisticRegression.fit
    monkeypatch.setattr(forecast, "_FLIGHTS_A_TASK", 100)
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: dealt.extend(_sizes(rows)) or fit(self, rows))
    delay_forecast(spark.read.parquet(f"{data_root}/sf0.001/flights.parquet"))
    assert len(dealt) > 5 and max(dealt) < 200


def _sizes(rows):
    return [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
