"""High-water marks: how far a stored table has come, recorded so that a stop cannot damage them.

Each mark is an empty file whose name holds its number and the load time reached (microseconds since
the epoch). A new mark is a new file, which appears whole or not at all; earlier ones are never touched.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from flightdeck.sources.files import child_names, create_empty_file

_UNKNOWN = "unknown"


def _latest(spark: SparkSession, folder: str) -> tuple[int, str]:
    number, _, reached = max(child_names(spark, folder), default=f"0.{_UNKNOWN}").partition(".")
    return int(number), reached


def read_mark(spark: SparkSession, folder: str) -> int | None:
    """The load time reached, or None if nothing is known about the table."""
    reached = _latest(spark, folder)[1]
    return None if reached == _UNKNOWN else int(reached)


def write_mark(spark: SparkSession, folder: str, reached: int | None) -> None:
    """Record ``reached``; None says that the table's state is unknown from now on."""
    number = _latest(spark, folder)[0] + 1
    create_empty_file(spark, f"{folder}/{number:012d}.{_UNKNOWN if reached is None else reached}")
