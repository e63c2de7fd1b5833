"""Flight status labels and the long-delay flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLED = "Cancelled"
DIVERTED = "Diverted"
DELAYED = "Delayed"
ON_TIME = "OnTime"
STATUSES = (CANCELLED, DIVERTED, DELAYED, ON_TIME)

# Minutes of arrival delay above which a flight is delayed, and long delayed.
DELAYED_AFTER_MINUTES = 15
LONG_DELAY_AFTER_MINUTES = 60


def flight_status(
    cancelled: str = "CANCELLED",
    diverted: str = "DIVERTED",
    arrival_delay: str = "ARRIVAL_DELAY",
    delayed_after: int = DELAYED_AFTER_MINUTES,
) -> Column:
    """First match wins: cancelled, diverted, delayed (strictly later), else on time.

    A NULL flag counts as not set and a NULL delay as not delayed.
    """
    return (
        F.when(F.col(cancelled) == 1, F.lit(CANCELLED))
        .when(F.col(diverted) == 1, F.lit(DIVERTED))
        .when(F.col(arrival_delay) > delayed_after, F.lit(DELAYED))
        .otherwise(F.lit(ON_TIME))
    )


def long_delay(
    arrival_delay: str = "ARRIVAL_DELAY", long_after: int = LONG_DELAY_AFTER_MINUTES
) -> Column:
    """True when the arrival delay is strictly above the threshold; false when NULL.

    The flag ignores the status, so a cancelled flight with a recorded delay can
    carry it.
    """
    return F.coalesce(F.col(arrival_delay) > long_after, F.lit(False))
