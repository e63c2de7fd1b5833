"""Month filter and flight cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.casts import to_int
from flightdeck.functions.dates import flight_date
from flightdeck.functions.status import (
    DELAYED_AFTER_MINUTES,
    LONG_DELAY_AFTER_MINUTES,
    flight_status,
    long_delay,
)
from flightdeck.sources.schemas import INTEGER_COLUMNS

# The month bronze keeps, in every year.
DEFAULT_MONTH = 1


def month_filter(flights: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Rows whose MONTH equals ``month``, in any year; a NULL month is dropped.

    A plain predicate, so Catalyst pushes it into the Parquet scan.
    """
    return flights.where(F.col("MONTH") == F.lit(month))


def clean_flights(
    flights: DataFrame,
    lenient: bool = False,
    delayed_after: int = DELAYED_AFTER_MINUTES,
    long_delay_after: int = LONG_DELAY_AFTER_MINUTES,
) -> DataFrame:
    """Cast delays, flags and distance to int in place, then add the labels.

    Keeps every row and every input column (unknown columns pass through).
    Added, in order: FLIGHT_DATE (NULL when a part is NULL), FLIGHT_STATUS and
    IS_LONG_DELAY, both computed from the int values, so 15.9 minutes is on
    time. ``lenient`` turns bad casts and impossible dates into NULL instead of
    failing the job.
    """
    types = {f.name: f.dataType for f in flights.schema.fields}
    casted = flights.withColumns(
        {c: to_int(c, types.get(c), lenient=lenient) for c in INTEGER_COLUMNS}
    )
    return casted.withColumns(
        {
            "FLIGHT_DATE": flight_date(lenient=lenient),
            "FLIGHT_STATUS": flight_status(delayed_after=delayed_after),
            "IS_LONG_DELAY": long_delay(long_after=long_delay_after),
        }
    )
