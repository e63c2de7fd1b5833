"""Punctuality and cancellation reports over silver.

Each report is a grouping key, a list of the shared measures (see
``flightdeck.functions.measures``) and, where the report ranks, a sort. Sorts
use the rounded metric and break ties by the group key, so output order is
deterministic. Every report reads only the silver columns it needs; Catalyst
prunes the rest down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.measures import rate_percent, rounded
from flightdeck.operators.summaries import summarize
from flightdeck.plans.duckdb_sql import r2, silver_cte, summary_sql

def worst_arrival_first() -> tuple:
    """Rounded mean arrival delay descending (NULL last), then name (NULL last)."""
    return (F.desc_nulls_last("avg_arrival_delay"), F.asc_nulls_last("AIRLINE_NAME"))


def date_order() -> tuple:
    """Flight date ascending, NULL first."""
    return (F.asc_nulls_first("FLIGHT_DATE"),)

AIRLINE_PERFORMANCE_MEASURES = (
    "total_flights",
    "total_cancelled",
    "avg_arrival_delay",
    "total_delayed_flights",
    "cancellation_rate",
    "delay_rate",
)
DAILY_SUMMARY_MEASURES = ("total_flights", "total_cancelled", "avg_departure_delay")


def airline_performance(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Gold KPIs per airline name, worst mean arrival delay first.

    Airlines are grouped by name: codes sharing a name merge, all flights with
    no name form one NULL group, and a name without flights has no row.
    ``ordered=False`` skips the final sort, for writing a table.
    """
    order = worst_arrival_first() if ordered else None
    return summarize(silver, ["AIRLINE_NAME"], AIRLINE_PERFORMANCE_MEASURES, order)


def daily_summary(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Flights, cancellations and mean departure delay per flight date, oldest first.

    ``ordered=False`` skips the final sort, for writing a table.
    """
    return summarize(silver, ["FLIGHT_DATE"], DAILY_SUMMARY_MEASURES, date_order() if ordered else None)


def airline_delay_profile(silver: DataFrame) -> DataFrame:
    """Per airline name: volume, cancellations, cancellation rate and both mean delays."""
    return summarize(
        silver,
        ["AIRLINE_NAME"],
        (
            "total_flights",
            "total_cancelled",
            "cancellation_rate",
            "avg_arrival_delay",
            "avg_departure_delay",
        ),
        worst_arrival_first(),
    )


def airline_scorecard(silver: DataFrame) -> DataFrame:
    """Per airline name: every count, both mean delays and both rates."""
    return summarize(
        silver,
        ["AIRLINE_NAME"],
        (
            "total_flights",
            "total_cancelled",
            "total_delayed_flights",
            "avg_arrival_delay",
            "avg_departure_delay",
            "cancellation_rate",
            "delay_rate",
        ),
        worst_arrival_first(),
    )


def cancellation_ranking(silver: DataFrame) -> DataFrame:
    """Airline names ranked by cancellation rate, highest first."""
    return summarize(
        silver,
        ["AIRLINE_NAME"],
        ("total_flights", "total_cancelled", "cancellation_rate"),
        (F.desc_nulls_last("cancellation_rate"), F.asc_nulls_last("AIRLINE_NAME")),
    )


def worst_days(silver: DataFrame) -> DataFrame:
    """Flight dates ranked by number of delayed flights, to find chaotic days."""
    return summarize(
        silver,
        ["FLIGHT_DATE"],
        ("total_flights", "total_cancelled", "total_delayed_flights"),
        (F.desc("total_delayed_flights"), F.asc_nulls_last("FLIGHT_DATE")),
    )


def top_delayed_airlines(performance: DataFrame, k: int = 10) -> DataFrame:
    """The k airline names with the worst mean arrival delay.

    The whole airline performance table is ranked before the limit (Spark plans
    it as a top-k, keeping k rows per partition).
    """
    return (
        performance.select("AIRLINE_NAME", "total_flights", "cancellation_rate", "avg_arrival_delay")
        .orderBy(*worst_arrival_first())
        .limit(k)
    )


def first_days(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k earliest rows of the daily summary (a NULL date sorts first)."""
    return summary.orderBy(*date_order()).limit(k)


def january_by_year(silver: DataFrame) -> DataFrame:
    """Each airline's January punctuality per year."""
    return summarize(
        silver,
        ["YEAR", "AIRLINE_NAME"],
        ("total_flights", "avg_arrival_delay", "cancellation_rate", "delay_rate"),
        (F.asc_nulls_last("YEAR"), F.asc_nulls_last("AIRLINE_NAME")),
    )


def airline_month_performance(silver: DataFrame) -> DataFrame:
    """Punctuality KPIs per year, month and airline name (full history)."""
    return summarize(
        silver,
        ["YEAR", "MONTH", "AIRLINE_NAME"],
        (
            "total_flights",
            "total_cancelled",
            "total_delayed_flights",
            "avg_arrival_delay",
            "avg_departure_delay",
            "cancellation_rate",
            "delay_rate",
        ),
        (F.asc_nulls_last("YEAR"), F.asc_nulls_last("MONTH"), F.asc_nulls_last("AIRLINE_NAME")),
    )


def origin_airport_performance(silver: DataFrame) -> DataFrame:
    """Departure punctuality and cancellations per origin code and matched name."""
    return summarize(
        silver,
        ["ORIGIN_AIRPORT", "ORIGIN_AIRPORT_NAME"],
        ("total_flights", "total_cancelled", "avg_departure_delay", "cancellation_rate"),
        (F.asc_nulls_last("ORIGIN_AIRPORT"), F.asc_nulls_last("ORIGIN_AIRPORT_NAME")),
    )


def destination_airport_performance(silver: DataFrame) -> DataFrame:
    """Arrival punctuality per destination code and matched name."""
    return summarize(
        silver,
        ["DESTINATION_AIRPORT", "DEST_AIRPORT_NAME"],
        ("total_flights", "total_delayed_flights", "avg_arrival_delay", "delay_rate"),
        (F.asc_nulls_last("DESTINATION_AIRPORT"), F.asc_nulls_last("DEST_AIRPORT_NAME")),
    )


def route_performance(silver: DataFrame) -> DataFrame:
    """Punctuality per directed (origin, destination) pair of raw codes."""
    return summarize(
        silver,
        ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"],
        (
            "total_flights",
            "total_cancelled",
            "total_delayed_flights",
            "avg_arrival_delay",
            "cancellation_rate",
            "delay_rate",
        ),
        (F.asc_nulls_last("ORIGIN_AIRPORT"), F.asc_nulls_last("DESTINATION_AIRPORT")),
    )


def airline_daily_performance(silver: DataFrame) -> DataFrame:
    """Per flight date and airline name: counts and both mean delays."""
    return summarize(
        silver,
        ["FLIGHT_DATE", "AIRLINE_NAME"],
        (
            "total_flights",
            "total_cancelled",
            "total_delayed_flights",
            "avg_arrival_delay",
            "avg_departure_delay",
        ),
        (F.asc_nulls_first("FLIGHT_DATE"), F.asc_nulls_last("AIRLINE_NAME")),
    )


def origin_daily_summary(silver: DataFrame) -> DataFrame:
    """Daily departures, cancellations and mean departure delay per origin code."""
    return summarize(
        silver,
        ["FLIGHT_DATE", "ORIGIN_AIRPORT"],
        ("total_flights", "total_cancelled", "avg_departure_delay"),
        (F.asc_nulls_first("FLIGHT_DATE"), F.asc_nulls_last("ORIGIN_AIRPORT")),
    )


def state_daily_summary(silver: DataFrame) -> DataFrame:
    """Daily volume, cancellations, delays and mean departure delay per origin state."""
    return summarize(
        silver,
        ["FLIGHT_DATE", "ORIGIN_STATE"],
        ("total_flights", "total_cancelled", "total_delayed_flights", "avg_departure_delay"),
        (F.asc_nulls_first("FLIGHT_DATE"), F.asc_nulls_last("ORIGIN_STATE")),
    )


def long_delay_by_airline(silver: DataFrame) -> DataFrame:
    """Per airline name, flights more than an hour late on arrival, cancelled included."""
    return summarize(
        silver,
        ["AIRLINE_NAME"],
        ("total_flights", "long_delay_flights", "long_delay_rate"),
        (F.desc_nulls_last("long_delay_rate"), F.asc_nulls_last("AIRLINE_NAME")),
    )


def status_breakdown(silver: DataFrame) -> DataFrame:
    """How each airline name's flights split across the four statuses.

    ``share`` divides by the name's total; the totals come from a window over
    the aggregated rows (at most four per name), not over silver.
    """
    counts = silver.groupBy("AIRLINE_NAME", "FLIGHT_STATUS").agg(F.count(F.lit(1)).alias("flights"))
    name_total = F.sum("flights").over(Window.partitionBy("AIRLINE_NAME"))
    return counts.select(
        "AIRLINE_NAME",
        "FLIGHT_STATUS",
        "flights",
        rate_percent(F.col("flights"), name_total).alias("share"),
    ).orderBy(F.asc_nulls_last("AIRLINE_NAME"), F.asc("FLIGHT_STATUS"))


def daily_status_breakdown(silver: DataFrame) -> DataFrame:
    """Flights per flight date and status."""
    return (
        silver.groupBy("FLIGHT_DATE", "FLIGHT_STATUS")
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.asc_nulls_first("FLIGHT_DATE"), F.asc("FLIGHT_STATUS"))
    )


def worst_airport_days(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k origin-airport days with the most delayed flights."""
    return summarize(
        silver,
        ["FLIGHT_DATE", "ORIGIN_AIRPORT"],
        ("total_flights", "total_delayed_flights"),
    ).orderBy(
        F.desc("total_delayed_flights"),
        F.asc_nulls_last("FLIGHT_DATE"),
        F.asc_nulls_last("ORIGIN_AIRPORT"),
    ).limit(k)


def cancellation_reasons(silver: DataFrame) -> DataFrame:
    """Cancelled flights per airline name and reason, with each reason's share of the name's cancellations.

    Reasons are A carrier, B weather, C air system, D security; NULL when a
    cancelled flight carries none. Shares come from a window over the
    aggregated rows (a handful per name).
    """
    counts = (
        silver.where(F.col("CANCELLED") == 1)
        .groupBy("AIRLINE_NAME", "CANCELLATION_REASON")
        .agg(F.count(F.lit(1)).alias("cancelled_flights"))
    )
    name_total = F.sum("cancelled_flights").over(Window.partitionBy("AIRLINE_NAME"))
    return counts.select(
        "AIRLINE_NAME",
        "CANCELLATION_REASON",
        "cancelled_flights",
        rate_percent(F.col("cancelled_flights"), name_total).alias("share"),
    ).orderBy(F.asc_nulls_last("AIRLINE_NAME"), F.asc_nulls_last("CANCELLATION_REASON"))


def departure_hour(scheduled: str = "SCHEDULED_DEPARTURE"):
    """The hour of an HHMM time (905 gives 9)."""
    return (F.col(scheduled) / F.lit(100)).cast("int")


def departure_hour_performance(silver: DataFrame) -> DataFrame:
    """Punctuality by scheduled departure hour, to show delays building through the day."""
    return summarize(
        silver.withColumn("departure_hour", departure_hour()),
        ["departure_hour"],
        (
            "total_flights",
            "total_cancelled",
            "avg_departure_delay",
            "avg_arrival_delay",
            "cancellation_rate",
            "delay_rate",
        ),
        (F.asc_nulls_last("departure_hour"),),
    )


def day_of_week_performance(silver: DataFrame) -> DataFrame:
    """Punctuality by day of the week (1 = Monday)."""
    return summarize(
        silver,
        ["DAY_OF_WEEK"],
        (
            "total_flights",
            "total_cancelled",
            "avg_arrival_delay",
            "avg_departure_delay",
            "cancellation_rate",
            "delay_rate",
        ),
        (F.asc_nulls_last("DAY_OF_WEEK"),),
    )


def airline_rolling_delay(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per airline name and date: the day's mean arrival delay and the trailing ``days``-day mean.

    Silver is first reduced to one row per (name, date) with additive sums; the
    trailing mean is a range window over those daily rows (one partition per
    name, as long as the calendar), dividing summed delays by summed counts.
    """
    daily = silver.groupBy("AIRLINE_NAME", "FLIGHT_DATE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("ARRIVAL_DELAY").cast("bigint")).alias("__arr_sum"),
        F.count("ARRIVAL_DELAY").alias("__arr_n"),
    )
    trailing = (
        Window.partitionBy("AIRLINE_NAME")
        .orderBy(F.unix_date("FLIGHT_DATE"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    arr_sum, arr_n = F.sum("__arr_sum").over(trailing), F.sum("__arr_n").over(trailing)
    return daily.select(
        "AIRLINE_NAME",
        "FLIGHT_DATE",
        "flights",
        rounded(F.when(F.col("__arr_n") > 0, F.col("__arr_sum") / F.col("__arr_n"))).alias(
            "avg_arrival_delay"
        ),
        F.sum("flights").over(trailing).alias("rolling_flights"),
        rounded(F.when(arr_n > 0, arr_sum / arr_n)).alias("rolling_avg_arrival_delay"),
    ).orderBy(F.asc_nulls_last("AIRLINE_NAME"), F.asc_nulls_first("FLIGHT_DATE"))


STORM_FACTOR = 5.0


def storm_days(counts: DataFrame, factor: float = STORM_FACTOR) -> DataFrame:
    """Every flight date as ``__date``, and whether it is a storm day as ``__storm``.

    ``counts`` has any number of rows per FLIGHT_DATE with total_flights and total_cancelled. On a storm
    day the cancellation rate is at least ``factor`` times the mean of all dates' rates.
    """
    rate = F.coalesce(F.sum("total_cancelled"), F.lit(0)) / F.sum("total_flights")
    per_day = counts.groupBy(F.col("FLIGHT_DATE").alias("__date")).agg(rate.alias("__rate"))
    mean = F.avg("__rate").over(Window.partitionBy())  # one row per date, so small
    return per_day.select("__date", ((F.col("__rate") > 0) & (F.col("__rate") >= F.lit(factor) * mean)).alias("__storm"))


def storm_impact(silver: DataFrame, key: str, factor: float = STORM_FACTOR) -> DataFrame:
    """Per storm day and ``key`` value: cancellations against that value's usual rate.

    A storm day is a flight date whose cancellation rate is at least ``factor``
    times the mean daily rate (the mean over days, not over flights). For each
    storm day and key value the report gives the day's flights, cancellations
    and rate, the value's cancellation rate over all other days, and the
    excess. Rows without a flight date are left out. Silver is reduced to one
    row per (date, key) before anything else, so every later step works on rows
    bounded by the calendar and the key's values.
    """
    dated = silver.where(F.col("FLIGHT_DATE").isNotNull())
    per_day_key = dated.groupBy("FLIGHT_DATE", key).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum(F.col("CANCELLED").cast("bigint")).alias("total_cancelled"),
    )
    days = storm_days(per_day_key, factor)
    calm = lambda column: F.sum(F.when(~F.col("__storm"), F.col(column))).over(Window.partitionBy(key))
    usual = F.coalesce(calm("total_cancelled"), F.lit(0)).cast("double") / calm("total_flights") * 100.0
    joined = (
        per_day_key.join(F.broadcast(days), F.col("FLIGHT_DATE") == F.col("__date"))
        .withColumn("__usual", usual)
        .where("__storm")
    )
    rate = F.col("total_cancelled").cast("double") / F.col("total_flights") * 100.0
    return joined.select(
        "FLIGHT_DATE",
        key,
        "total_flights",
        "total_cancelled",
        rounded(rate).alias("cancellation_rate"),
        rounded(F.col("__usual")).alias("usual_cancellation_rate"),
        rounded(rate - F.col("__usual")).alias("excess_rate"),
    ).orderBy(F.asc("FLIGHT_DATE"), F.desc_nulls_last("excess_rate"), F.asc_nulls_last(key))


def storm_day_impact(silver: DataFrame, factor: float = STORM_FACTOR) -> DataFrame:
    """Per storm day and airline name: cancellations against the airline's usual rate."""
    return storm_impact(silver, "AIRLINE_NAME", factor)


def storm_hub_impact(silver: DataFrame, factor: float = STORM_FACTOR) -> DataFrame:
    """Per storm day and origin airport code: which hubs a storm hits hardest."""
    return storm_impact(silver, "ORIGIN_AIRPORT", factor)


# DuckDB statements of the same results, for the tests: the reports over January silver.
_S = silver_cte()
_WORST = "avg_arrival_delay DESC NULLS LAST, AIRLINE_NAME ASC NULLS LAST"
AIRLINE_PERFORMANCE_SQL = _S + summary_sql(["AIRLINE_NAME"], list(AIRLINE_PERFORMANCE_MEASURES), _WORST)
DAILY_SUMMARY_SQL = _S + summary_sql(
    ["FLIGHT_DATE"], list(DAILY_SUMMARY_MEASURES), "FLIGHT_DATE ASC NULLS FIRST"
)
AIRLINE_DELAY_PROFILE_SQL = _S + summary_sql(
    ["AIRLINE_NAME"],
    ["total_flights", "total_cancelled", "cancellation_rate", "avg_arrival_delay", "avg_departure_delay"],
    _WORST,
)
AIRLINE_SCORECARD_SQL = _S + summary_sql(
    ["AIRLINE_NAME"],
    [
        "total_flights",
        "total_cancelled",
        "total_delayed_flights",
        "avg_arrival_delay",
        "avg_departure_delay",
        "cancellation_rate",
        "delay_rate",
    ],
    _WORST,
)
CANCELLATION_RANKING_SQL = _S + summary_sql(
    ["AIRLINE_NAME"],
    ["total_flights", "total_cancelled", "cancellation_rate"],
    "cancellation_rate DESC NULLS LAST, AIRLINE_NAME ASC NULLS LAST",
)
WORST_DAYS_SQL = _S + summary_sql(
    ["FLIGHT_DATE"],
    ["total_flights", "total_cancelled", "total_delayed_flights"],
    "total_delayed_flights DESC, FLIGHT_DATE ASC NULLS LAST",
)
TOP_DELAYED_AIRLINES_SQL = (
    _S
    + ", perf AS ("
    + summary_sql(["AIRLINE_NAME"], list(AIRLINE_PERFORMANCE_MEASURES))
    + ") SELECT AIRLINE_NAME, total_flights, cancellation_rate, avg_arrival_delay FROM perf"
    + f" ORDER BY {_WORST} LIMIT 10"
)
FIRST_DAYS_SQL = (
    _S
    + ", days AS ("
    + summary_sql(["FLIGHT_DATE"], list(DAILY_SUMMARY_MEASURES))
    + ") SELECT * FROM days ORDER BY FLIGHT_DATE ASC NULLS FIRST LIMIT 5"
)
JANUARY_BY_YEAR_SQL = _S + summary_sql(
    ["YEAR", "AIRLINE_NAME"],
    ["total_flights", "avg_arrival_delay", "cancellation_rate", "delay_rate"],
    "YEAR, AIRLINE_NAME NULLS LAST",
)
ORIGIN_AIRPORT_PERFORMANCE_SQL = _S + summary_sql(
    ["ORIGIN_AIRPORT", "ORIGIN_AIRPORT_NAME"],
    ["total_flights", "total_cancelled", "avg_departure_delay", "cancellation_rate"],
)
DESTINATION_AIRPORT_PERFORMANCE_SQL = _S + summary_sql(
    ["DESTINATION_AIRPORT", "DEST_AIRPORT_NAME"],
    ["total_flights", "total_delayed_flights", "avg_arrival_delay", "delay_rate"],
)
ROUTE_PERFORMANCE_SQL = _S + summary_sql(
    ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"],
    [
        "total_flights",
        "total_cancelled",
        "total_delayed_flights",
        "avg_arrival_delay",
        "cancellation_rate",
        "delay_rate",
    ],
)
AIRLINE_DAILY_PERFORMANCE_SQL = _S + summary_sql(
    ["FLIGHT_DATE", "AIRLINE_NAME"],
    [
        "total_flights",
        "total_cancelled",
        "total_delayed_flights",
        "avg_arrival_delay",
        "avg_departure_delay",
    ],
)
ORIGIN_DAILY_SUMMARY_SQL = _S + summary_sql(
    ["FLIGHT_DATE", "ORIGIN_AIRPORT"], ["total_flights", "total_cancelled", "avg_departure_delay"]
)
STATE_DAILY_SUMMARY_SQL = _S + summary_sql(
    ["FLIGHT_DATE", "ORIGIN_STATE"],
    ["total_flights", "total_cancelled", "total_delayed_flights", "avg_departure_delay"],
)
LONG_DELAY_BY_AIRLINE_SQL = _S + summary_sql(
    ["AIRLINE_NAME"], ["total_flights", "long_delay_flights", "long_delay_rate"]
)
STATUS_BREAKDOWN_SQL = (
    _S
    + ", counts AS (SELECT AIRLINE_NAME, FLIGHT_STATUS, CAST(count(*) AS BIGINT) AS flights"
    + " FROM silver GROUP BY AIRLINE_NAME, FLIGHT_STATUS)"
    + " SELECT AIRLINE_NAME, FLIGHT_STATUS, flights, "
    + r2(
        "CAST(flights AS DOUBLE) / CAST(sum(flights) OVER (PARTITION BY AIRLINE_NAME) AS DOUBLE) * 100"
    )
    + " AS share FROM counts"
)
DAILY_STATUS_BREAKDOWN_SQL = (
    _S
    + "SELECT FLIGHT_DATE, FLIGHT_STATUS, CAST(count(*) AS BIGINT) AS flights"
    + " FROM silver GROUP BY FLIGHT_DATE, FLIGHT_STATUS"
)
WORST_AIRPORT_DAYS_SQL = (
    _S
    + "SELECT FLIGHT_DATE, ORIGIN_AIRPORT, CAST(count(*) AS BIGINT) AS total_flights,"
    + " CAST(count(*) FILTER (WHERE FLIGHT_STATUS = 'Delayed') AS BIGINT) AS total_delayed_flights"
    + " FROM silver GROUP BY FLIGHT_DATE, ORIGIN_AIRPORT"
    + " ORDER BY total_delayed_flights DESC, FLIGHT_DATE ASC NULLS LAST, ORIGIN_AIRPORT ASC NULLS LAST"
    + " LIMIT 10"
)

# DuckDB statements over full-history silver (all months, impossible dates as NULL).
_FULL = silver_cte(where="", lenient=True)
FULL_AIRLINE_PERFORMANCE_SQL = _FULL + summary_sql(
    ["AIRLINE_NAME"], list(AIRLINE_PERFORMANCE_MEASURES), _WORST
)
FULL_DAILY_SUMMARY_SQL = _FULL + summary_sql(
    ["FLIGHT_DATE"], list(DAILY_SUMMARY_MEASURES), "FLIGHT_DATE ASC NULLS FIRST"
)
AIRLINE_MONTH_PERFORMANCE_SQL = _FULL + summary_sql(
    ["YEAR", "MONTH", "AIRLINE_NAME"],
    [
        "total_flights",
        "total_cancelled",
        "total_delayed_flights",
        "avg_arrival_delay",
        "avg_departure_delay",
        "cancellation_rate",
        "delay_rate",
    ],
)

CANCELLATION_REASONS_SQL = (
    _S
    + ", counts AS (SELECT AIRLINE_NAME, CANCELLATION_REASON, CAST(count(*) AS BIGINT) AS cancelled_flights"
    + " FROM silver WHERE CANCELLED = 1 GROUP BY AIRLINE_NAME, CANCELLATION_REASON)"
    + " SELECT AIRLINE_NAME, CANCELLATION_REASON, cancelled_flights, "
    + r2(
        "CAST(cancelled_flights AS DOUBLE)"
        " / CAST(sum(cancelled_flights) OVER (PARTITION BY AIRLINE_NAME) AS DOUBLE) * 100"
    )
    + " AS share FROM counts"
)
DEPARTURE_HOUR_PERFORMANCE_SQL = _S + summary_sql(
    ["departure_hour"],
    [
        "total_flights",
        "total_cancelled",
        "avg_departure_delay",
        "avg_arrival_delay",
        "cancellation_rate",
        "delay_rate",
    ],
    source="(SELECT *, CAST(trunc(SCHEDULED_DEPARTURE / 100) AS INTEGER) AS departure_hour FROM silver)",
)
DAY_OF_WEEK_PERFORMANCE_SQL = _S + summary_sql(
    ["DAY_OF_WEEK"],
    [
        "total_flights",
        "total_cancelled",
        "avg_arrival_delay",
        "avg_departure_delay",
        "cancellation_rate",
        "delay_rate",
    ],
)
AIRLINE_ROLLING_DELAY_SQL = (
    _FULL
    + ", daily AS (SELECT AIRLINE_NAME, FLIGHT_DATE, count(*) AS flights,"
    + " CAST(sum(ARRIVAL_DELAY) AS DOUBLE) AS arr_sum, count(ARRIVAL_DELAY) AS arr_n"
    + " FROM silver GROUP BY AIRLINE_NAME, FLIGHT_DATE)"
    + " SELECT AIRLINE_NAME, FLIGHT_DATE, CAST(flights AS BIGINT) AS flights, "
    + r2("CASE WHEN arr_n > 0 THEN arr_sum / arr_n END")
    + " AS avg_arrival_delay, CAST(sum(flights) OVER w AS BIGINT) AS rolling_flights, "
    + r2("CASE WHEN sum(arr_n) OVER w > 0 THEN sum(arr_sum) OVER w / sum(arr_n) OVER w END")
    + " AS rolling_avg_arrival_delay FROM daily"
    + " WINDOW w AS (PARTITION BY AIRLINE_NAME ORDER BY FLIGHT_DATE"
    + " RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"
)
def storm_impact_sql(key: str) -> str:
    """DuckDB statement of ``storm_impact`` grouped by ``key``."""
    return (
        _S
        + f"""
, per_day_key AS (
  SELECT FLIGHT_DATE, {key}, count(*) AS total_flights, sum(CANCELLED) AS total_cancelled
  FROM silver WHERE FLIGHT_DATE IS NOT NULL GROUP BY FLIGHT_DATE, {key}
), per_day AS (
  SELECT FLIGHT_DATE,
         CAST(coalesce(sum(total_cancelled), 0) AS DOUBLE) / CAST(sum(total_flights) AS DOUBLE) * 100 AS day_rate
  FROM per_day_key GROUP BY FLIGHT_DATE
), storms AS (
  SELECT FLIGHT_DATE FROM per_day
  WHERE day_rate > 0 AND day_rate >= 5.0 * (SELECT coalesce(avg(day_rate), 0) FROM per_day)
), usual AS (
  SELECT {key},
         CAST(coalesce(sum(total_cancelled), 0) AS DOUBLE) / CAST(sum(total_flights) AS DOUBLE) * 100 AS usual
  FROM per_day_key WHERE FLIGHT_DATE NOT IN (SELECT FLIGHT_DATE FROM storms) GROUP BY {key}
)
SELECT p.FLIGHT_DATE, p.{key}, CAST(p.total_flights AS BIGINT) AS total_flights,
       CAST(p.total_cancelled AS BIGINT) AS total_cancelled, """
        + r2("CAST(p.total_cancelled AS DOUBLE) / CAST(p.total_flights AS DOUBLE) * 100")
        + " AS cancellation_rate, "
        + r2("u.usual")
        + " AS usual_cancellation_rate, "
        + r2("CAST(p.total_cancelled AS DOUBLE) / CAST(p.total_flights AS DOUBLE) * 100 - u.usual")
        + f""" AS excess_rate
FROM per_day_key p LEFT JOIN usual u ON p.{key} IS NOT DISTINCT FROM u.{key}
WHERE p.FLIGHT_DATE IN (SELECT FLIGHT_DATE FROM storms)
"""
    )


STORM_DAY_IMPACT_SQL = storm_impact_sql("AIRLINE_NAME")
STORM_HUB_IMPACT_SQL = storm_impact_sql("ORIGIN_AIRPORT")
