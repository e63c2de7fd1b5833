"""Give every coming flight its chance of a late arrival, learnt from past flights."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.dates import utc_date
from flightdeck.functions.status import DELAYED
from flightdeck.operators.cleaning import clean_flights
from flightdeck.sources.lake import new_run_folder, stage

# What is known of a flight beforehand.
KNOWN_BEFOREHAND = (
    *("YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER"),
    *("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DISTANCE"),
)
# Codes are hashed into this many weights, however many there are.
_WEIGHTS = 1 << 13
_PENALTY = 0.002
# Flights that one task learns from; every step of the fit reads them again.
_FLIGHTS_A_TASK = 200_000


def _signals() -> dict[str, Column]:
    """What may tell about delays, each as text: codes seldom or never seen before then weigh nothing."""
    hour = F.floor(F.col("SCHEDULED_DEPARTURE") / 100)
    return {
        "carrier": F.col("AIRLINE"),
        "start": F.col("ORIGIN_AIRPORT"),
        "end": F.col("DESTINATION_AIRPORT"),
        "season": F.col("MONTH"),
        "weekday": F.col("DAY_OF_WEEK"),
        "hour": hour,
        "carrier_hour": F.concat_ws("|", "AIRLINE", hour),
        "season_weekday": F.concat_ws("|", "MONTH", "DAY_OF_WEEK"),
        "reach": F.floor(F.col("DISTANCE") / 500),
    }


def _with_signals(flights: DataFrame) -> DataFrame:
    return flights.select("*", *[c.cast("string").alias(f"__{name}") for name, c in _signals().items()])


def _chance(model: PipelineModel, flights: DataFrame) -> DataFrame:
    return model.transform(_with_signals(flights)).withColumn("__chance", vector_to_array("__both").getItem(1))


def _stored(spark: SparkSession, model: LogisticRegressionModel) -> LogisticRegressionModel:
    """The model written to the shared folder and read back.

    A fresh model carries a summary of its training with the whole session in it. Tasks can't be sent that
    once the session has observed a query.
    """
    folder = new_run_folder(spark, "delay-model")
    model.save(folder)
    return LogisticRegressionModel.load(folder)


def _calibration(model: PipelineModel, unseen: DataFrame, share: float) -> float:
    """How far to trust the model: the step from the overall share towards it with the least squared error."""
    said, true = F.col("__chance") - share, F.col("late") - share
    fit = _chance(model, unseen).agg(F.sum(said * true), F.sum(said * said)).first()
    return min(1.0, max(0.0, fit[0] / fit[1])) if fit[1] else 0.0


def delay_forecast(flights: DataFrame, cutoff: str = "2024-01-01") -> DataFrame:
    """Every flight from ``cutoff`` on with its probability of arriving late (status Delayed).

    A logistic regression over hashed codes learns from flights dated and loaded before the cutoff. Three
    quarters of the flight numbers fit it. The others show how far its statements may leave the overall
    share of late flights, so it never claims more than it can tell. Flights that are equal in all that is
    known beforehand get equal probabilities, and unknown or missing codes get one too.
    """
    dated = clean_flights(flights, lenient=True)
    day = F.lit(cutoff).cast("date")
    past = dated.where((F.col("FLIGHT_DATE") < day) & (utc_date("LOADED_AT") < day))
    late = (F.col("FLIGHT_STATUS") == DELAYED).cast("double").alias("late")
    fold = F.pmod(F.xxhash64("AIRLINE", "FLIGHT_NUMBER"), F.lit(4)).alias("fold")
    past, _ = stage(flights.sparkSession, past.select(*KNOWN_BEFOREHAND, late, fold), "past-flights")
    fitted, unseen = past.where("fold > 0"), past.where("fold = 0")
    share, kinds, count = fitted.agg(F.avg("late"), F.count_distinct("late"), F.count("*")).first()
    overall = past.agg(F.avg("late")).first()[0] or 0.0
    due = dated.where(F.col("FLIGHT_DATE") >= day).select(*KNOWN_BEFOREHAND, "FLIGHT_DATE")
    if kinds < 2:
        return due.withColumn("delay_probability", F.lit(float(overall)))
    names = [f"__{name}" for name in _signals()]
    hasher = FeatureHasher(inputCols=names, outputCol="__codes", numFeatures=_WEIGHTS, categoricalCols=names)
    learner = LogisticRegression(
        featuresCol="__codes", labelCol="late", probabilityCol="__both", regParam=_PENALTY, maxIter=30, standardization=False
    )
    spread = fitted.repartition(-(-count // _FLIGHTS_A_TASK), F.monotonically_increasing_id())
    learnt = learner.fit(hasher.transform(_with_signals(spread)))
    model = PipelineModel([hasher, _stored(flights.sparkSession, learnt)])
    trust = _calibration(model, unseen, share)
    probability = F.lit(overall) + trust * (F.col("__chance") - share)
    return _chance(model, due).select(
        *KNOWN_BEFOREHAND, "FLIGHT_DATE", F.greatest(F.lit(0.0), F.least(F.lit(1.0), probability)).alias("delay_probability")
    )
