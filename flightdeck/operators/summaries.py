"""Grouped summaries built from the shared measures.

Every aggregate here is algebraic (counts, sums, means), so Spark plans a
partial aggregate before the shuffle: a hot key (a carrier with a third of all
flights) is reduced to one row per input partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.measures import (
    BASE_MEASURES,
    DERIVED_MEASURES,
    ROUNDED_MEANS,
    rounded,
)


def _base_measures(measures: Sequence[str]) -> list[str]:
    needed: list[str] = []
    for m in measures:
        deps = DERIVED_MEASURES[m][0] if m in DERIVED_MEASURES else (m,)
        for d in deps:
            if d not in BASE_MEASURES:
                raise KeyError(f"unknown measure {d!r}")
            if d not in needed:
                needed.append(d)
    return needed


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per distinct key (NULL is a value), the measures in the given order.

    Means are rounded and rates computed after the aggregate, from the
    unrounded counts. ``order_by`` sorts the whole result.
    """
    base = _base_measures(measures)
    aggregated = df.groupBy(*keys).agg(*[BASE_MEASURES[m]().alias(m) for m in base])
    columns: list[Column] = [F.col(k) for k in keys]
    for m in measures:
        if m in DERIVED_MEASURES:
            columns.append(DERIVED_MEASURES[m][1]().alias(m))
        elif m in ROUNDED_MEANS:
            columns.append(rounded(F.col(m)).alias(m))
        else:
            columns.append(F.col(m))
    out = aggregated.select(*columns)
    if order_by:
        out = out.orderBy(*order_by)
    return out
