"""Integer casts used while cleaning flights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def to_int(column: str, source_type: DataType | None = None, lenient: bool = False) -> Column:
    """Cast a column to int, truncating toward zero (15.9 gives 15); NULL stays NULL.

    Strict casts fail on malformed text, NaN or overflow when ANSI mode is on.
    Lenient casts give NULL instead; text goes through double first so that
    '15.9' becomes 15 rather than NULL.
    """
    c = F.col(column)
    if not lenient:
        return c.cast("int")
    if isinstance(source_type, StringType):
        c = c.try_cast("double")
    return c.try_cast("int")
