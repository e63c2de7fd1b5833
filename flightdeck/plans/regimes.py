"""When each route's usual arrival delay changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.measures import rounded
from flightdeck.operators.cleaning import clean_flights
from flightdeck.operators.versions import latest_versions

_TIE = 1e-9  # cuts whose spreads differ by less of the period's own are equally good


def best_cut(flights: np.ndarray, delays: np.ndarray, squares: np.ndarray, least_flights: int, least_percent: int) -> int | None:
    """How many dates come before a period's best cut, or None if it isn't worth a cut.

    The arrays hold a period's flights per date and the sums of their delays and of the squared delays.
    """
    total, middle = int(flights.sum()), round(delays.sum() / flights.sum())
    squares = squares - 2 * middle * delays + middle**2 * flights
    delays = delays - middle * flights
    before, minutes = np.cumsum(flights)[:-1], np.cumsum(delays)[:-1]
    allowed = np.flatnonzero((before >= least_flights) & (total - before >= least_flights))
    if not len(allowed):
        return None
    everything = int(delays.sum())
    spread = int(squares.sum()) - everything**2 / total
    first = before[allowed].astype(float)
    lowered = (minutes[allowed] - first * everything / total) ** 2 * total / (first * (total - first))
    cut = int(allowed[np.argmax(lowered >= lowered.max() - _TIE * spread)])
    # Whole numbers decide whether the spread falls enough.
    n, apart = int(before[cut]), (total * int(minutes[cut]) - int(before[cut]) * everything) ** 2
    enough = 100 * apart >= least_percent * n * (total - n) * (total * int(squares.sum()) - everything**2)
    return cut + 1 if apart and enough else None


def route_delay_regimes(flights: DataFrame, least_flights: int = 10, least_percent: int = 5) -> DataFrame:
    """Split each route's history wherever its mean arrival delay changed, one row per period.

    A period is cut between the two dates that lower the squared distance of delays from their mean the
    most, if by at least ``least_percent``, with ``least_flights`` on both sides; its parts are treated
    likewise. Every flight counts once, in its latest version. A route's task gets one row per date, so
    a busy route is no larger than a long calendar.
    """
    route = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
    delay = F.col("ARRIVAL_DELAY").cast("bigint")
    days = (
        clean_flights(latest_versions(flights), lenient=True)
        .where("FLIGHT_DATE IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL")
        .groupBy(*route, F.unix_date("FLIGHT_DATE").alias("day"))
        .agg(F.count("*").alias("flights"), F.sum(delay).alias("delay"), F.sum(delay * delay).alias("squares"))
    )

    def split(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("day")
        day, *sums = (history[c].to_numpy() for c in ("day", "flights", "delay", "squares"))
        waiting, periods = [(0, len(day))], []
        while waiting:
            start, end = waiting.pop()
            cut = best_cut(*(s[start:end] for s in sums), least_flights, least_percent)
            if cut is None:
                periods.append((day[start], day[end - 1], sums[0][start:end].sum(), sums[1][start:end].sum()))
            else:
                waiting += [(start, start + cut), (start + cut, end)]
        found = pd.DataFrame(periods, columns=["first_day", "last_day", "flights", "delay"])
        return found.assign(**{c: history[c].iloc[0] for c in route})[[*route, *found.columns]]

    kinds = "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, first_day int, last_day int, flights bigint, delay bigint"
    return days.groupBy(*route).applyInPandas(split, kinds).select(
        *route,
        F.date_from_unix_date("first_day").alias("first_date"),
        F.date_from_unix_date("last_day").alias("last_date"),
        "flights",
        rounded(F.col("delay") / F.col("flights")).alias("avg_arrival_delay"),
    )
