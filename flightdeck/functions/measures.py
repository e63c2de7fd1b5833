"""The punctuality measures shared by every report.

Each measure is defined once. Base measures are aggregate expressions over
silver rows; derived measures (means rounded, rates) are computed from the
aggregated columns, so every report rounds and divides the same way:

- ``total_flights``: rows in the group, repeats and join fan-out included;
- ``total_cancelled``: sum of CANCELLED, skipping NULLs (NULL if all are NULL);
- ``total_delayed_flights``: rows with status Delayed (0 if none);
- ``avg_arrival_delay`` / ``avg_departure_delay``: mean of the non-NULL int
  delays, rounded to 2 decimals (NULL if none);
- ``cancellation_rate`` / ``delay_rate``: part / total_flights * 100, dividing
  first in double arithmetic, rounded to 2 decimals.

Rounding is Spark's ``round``: half away from zero on the shortest decimal form
of the double, so 23 / 160 * 100 gives 14.37.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions.status import DELAYED

DECIMALS = 2


def rounded(c: Column, decimals: int = DECIMALS) -> Column:
    return F.round(c, decimals)


def rate_percent(part: str | Column, total: str | Column, decimals: int = DECIMALS) -> Column:
    """part / total * 100 in double arithmetic, divided first, rounded."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.round(p.cast("double") / t.cast("double") * F.lit(100.0), decimals)


# Aggregate expressions over silver rows, keyed by the column they produce.
BASE_MEASURES: dict[str, Callable[[], Column]] = {
    "total_flights": lambda: F.count(F.lit(1)),
    "total_cancelled": lambda: F.sum(F.col("CANCELLED").cast("bigint")),
    "total_delayed_flights": lambda: F.count_if(F.col("FLIGHT_STATUS") == F.lit(DELAYED)),
    "long_delay_flights": lambda: F.count_if(F.col("IS_LONG_DELAY")),
    "avg_arrival_delay": lambda: F.avg("ARRIVAL_DELAY"),
    "avg_departure_delay": lambda: F.avg("DEPARTURE_DELAY"),
}

# Derived measures: the base measures they need and how to compute them.
DERIVED_MEASURES: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "cancellation_rate": (
        ("total_cancelled", "total_flights"),
        lambda: rate_percent("total_cancelled", "total_flights"),
    ),
    "delay_rate": (
        ("total_delayed_flights", "total_flights"),
        lambda: rate_percent("total_delayed_flights", "total_flights"),
    ),
    "long_delay_rate": (
        ("long_delay_flights", "total_flights"),
        lambda: rate_percent("long_delay_flights", "total_flights"),
    ),
}

# Base measures that are means and are rounded when output.
ROUNDED_MEANS = ("avg_arrival_delay", "avg_departure_delay")
