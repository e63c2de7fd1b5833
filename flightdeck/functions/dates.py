"""Date expressions for flight dates and load times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_date(
    year: str | Column = "YEAR",
    month: str | Column = "MONTH",
    day: str | Column = "DAY",
    lenient: bool = False,
) -> Column:
    """The calendar date of three integer parts; NULL when any part is NULL.

    Strict mode uses ``make_date``: with ANSI mode on (Spark's default) an
    impossible date such as 30 February fails the job. Lenient mode gives NULL
    for impossible dates instead and never fails.
    """
    y, m, d = _col(year), _col(month), _col(day)
    if lenient:
        zero = F.lit(0)
        return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")
    return F.make_date(y, m, d)


def date_text(
    year: str | Column = "YEAR", month: str | Column = "MONTH", day: str | Column = "DAY"
) -> Column:
    """The non-NULL parts joined with '-', unpadded: 2023-1-5, or 2023-1 for a NULL day."""
    return F.concat_ws("-", _col(year), _col(month), _col(day))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
