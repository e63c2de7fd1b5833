"""How delays spread and last: between airlines at one airport, along an aircraft's day, after storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from flightdeck.functions.dates import utc_date
from flightdeck.functions.measures import rounded
from flightdeck.functions.status import DELAYED
from flightdeck.operators.cleaning import clean_flights
from flightdeck.operators.versions import latest_version_sql, latest_versions
from flightdeck.plans.duckdb_sql import r2, silver_cte
from flightdeck.plans.reports import STORM_FACTOR, storm_days


def airline_peer_comparison(silver: DataFrame) -> DataFrame:
    """Each airline's mean arrival delay beside that of its peers.

    A row's peers are the rows of other airline names leaving the same airport on the same date; rows
    without peers are left out. Everything follows from one row per date, airport and name, so a busy
    airport day is never gathered.
    """
    by_name = (
        silver.where("FLIGHT_DATE IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL")
        .groupBy("FLIGHT_DATE", "ORIGIN_AIRPORT", "AIRLINE_NAME")
        .agg(F.count("*").alias("n"), F.sum(F.col("ARRIVAL_DELAY").cast("bigint")).alias("delay"))
    )
    airport_day = Window.partitionBy("FLIGHT_DATE", "ORIGIN_AIRPORT")
    peers, peer_delay = (F.sum(c).over(airport_day) - F.col(c) for c in ("n", "delay"))
    compared = by_name.withColumns({"peers": peers, "peer_delay": peer_delay}).where("peers > 0")
    totals = compared.groupBy("AIRLINE_NAME").agg(
        F.sum("n").alias("compared_flights"),
        (F.sum("delay") / F.sum("n")).alias("avg_arrival_delay"),
        (F.sum(F.col("n") * F.col("peer_delay") / F.col("peers")) / F.sum("n")).alias("expected_arrival_delay"),
    )
    return totals.withColumn("excess_delay", F.col("avg_arrival_delay") - F.col("expected_arrival_delay"))


def _aircraft_days(flights: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Flown flights in their latest version, and the order of an aircraft's flights within a day.

    Cancelled flights, and those without a tail number or a date, are left out.
    """
    flown = clean_flights(latest_versions(flights), lenient=True).where(
        "NOT (CANCELLED <=> 1) AND TAIL_NUMBER IS NOT NULL AND FLIGHT_DATE IS NOT NULL"
    )
    day = Window.partitionBy("FLIGHT_DATE", "TAIL_NUMBER").orderBy(
        "SCHEDULED_DEPARTURE", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT"
    )
    return flown, day


def late_twice_in_a_row(flights: DataFrame) -> DataFrame:
    """Delayed flights whose aircraft's previous flight of the day was delayed too, with both delays."""
    flown, day = _aircraft_days(flights)
    before = {"previous_status": F.lag("FLIGHT_STATUS").over(day), "previous_arrival_delay": F.lag("ARRIVAL_DELAY").over(day)}
    repeated = (F.col("FLIGHT_STATUS") == DELAYED) & (F.col("previous_status") == DELAYED)
    return flown.withColumns(before).where(repeated).select(
        "FLIGHT_DATE", "TAIL_NUMBER", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "ARRIVAL_DELAY", "previous_arrival_delay"
    )


def aircraft_delay_chains(flights: DataFrame) -> DataFrame:
    """Runs of two or more neighbouring delayed flights in one aircraft's day."""
    flown, day = _aircraft_days(flights)
    late = F.col("FLIGHT_STATUS") == DELAYED
    numbered = flown.withColumns({"place": F.row_number().over(day), "breaks": F.count_if(~late).over(day)})
    flight = F.struct("place", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "ARRIVAL_DELAY")
    chains = numbered.where(late).groupBy("FLIGHT_DATE", "TAIL_NUMBER", "breaks").agg(
        F.count("*").alias("chain_flights"), F.min(flight).alias("first"), F.max(flight).alias("last")
    )
    return chains.where("chain_flights > 1").select(
        "FLIGHT_DATE",
        "TAIL_NUMBER",
        "first.AIRLINE",
        "first.FLIGHT_NUMBER",
        "first.ORIGIN_AIRPORT",
        "chain_flights",
        F.col("first.ARRIVAL_DELAY").alias("first_arrival_delay"),
        F.col("last.ARRIVAL_DELAY").alias("last_arrival_delay"),
    )


def route_disruption_recovery(silver: DataFrame, factor: float = STORM_FACTOR) -> DataFrame:
    """Per storm day and route: the days until its delay rate is back at its usual level.

    The usual level is the route's rate outside storm days. Flights dated after they were loaded are
    left out. Silver is first reduced to one row per date and route.
    """
    route = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
    days = (
        silver.where(F.col("FLIGHT_DATE") <= utc_date("LOADED_AT"))
        .groupBy("FLIGHT_DATE", *route)
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if(F.col("CANCELLED") == 1).alias("total_cancelled"),
            F.count_if(F.col("FLIGHT_STATUS") == DELAYED).alias("delayed"),
        )
    )
    judged = days.join(F.broadcast(storm_days(days, factor)), F.col("FLIGHT_DATE") == F.col("__date"))
    history = Window.partitionBy(*route)
    calm = lambda c: F.sum(F.when(~F.col("__storm"), F.col(c))).over(history)
    rated = judged.withColumns({"rate": F.col("delayed") / F.col("total_flights"), "usual": calm("delayed") / calm("total_flights")})
    later = history.orderBy("FLIGHT_DATE").rowsBetween(1, Window.unboundedFollowing)
    recovered = F.min(F.when(F.col("rate") <= F.col("usual"), F.col("FLIGHT_DATE"))).over(later)
    return rated.withColumn("recovered", recovered).where("__storm").select(
        F.col("FLIGHT_DATE").alias("STORM_DATE"),
        *route,
        rounded(F.col("rate") * 100.0).alias("storm_delay_rate"),
        rounded(F.col("usual") * 100.0).alias("usual_delay_rate"),
        F.datediff("recovered", "FLIGHT_DATE").alias("recovery_days"),
    )


# DuckDB statements of the same results, for the tests.
_ALL = silver_cte(where="", lenient=True)
AIRLINE_PEER_COMPARISON_SQL = _ALL + """
, rows AS (SELECT *, row_number() OVER () AS id FROM silver WHERE FLIGHT_DATE IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL),
compared AS (
  SELECT r.id, any_value(r.AIRLINE_NAME) AS AIRLINE_NAME, any_value(r.ARRIVAL_DELAY) AS delay, avg(p.ARRIVAL_DELAY) AS expected
  FROM rows r JOIN rows p ON r.FLIGHT_DATE = p.FLIGHT_DATE AND r.ORIGIN_AIRPORT = p.ORIGIN_AIRPORT
    AND r.AIRLINE_NAME IS DISTINCT FROM p.AIRLINE_NAME
  GROUP BY r.id
)
SELECT AIRLINE_NAME, count(*) AS compared_flights, avg(delay) AS avg_arrival_delay, avg(expected) AS expected_arrival_delay,
       avg(delay) - avg(expected) AS excess_delay
FROM compared GROUP BY AIRLINE_NAME
"""
_FLOWN = silver_cte(bronze_sql=latest_version_sql(), lenient=True) + """
, flown AS (
  SELECT *, CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1 AND coalesce(ARRIVAL_DELAY > 15, false) AS late
  FROM cleaned WHERE CANCELLED IS DISTINCT FROM 1 AND TAIL_NUMBER IS NOT NULL AND FLIGHT_DATE IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER day AS place, count(*) FILTER (WHERE NOT late) OVER day AS breaks FROM flown
  WINDOW day AS (PARTITION BY FLIGHT_DATE, TAIL_NUMBER ORDER BY SCHEDULED_DEPARTURE NULLS FIRST, AIRLINE NULLS FIRST,
    FLIGHT_NUMBER NULLS FIRST, ORIGIN_AIRPORT NULLS FIRST ROWS UNBOUNDED PRECEDING)
)
"""
AIRCRAFT_DELAY_CHAINS_SQL = _FLOWN + """
SELECT FLIGHT_DATE, TAIL_NUMBER, first(AIRLINE ORDER BY place) AS AIRLINE, first(FLIGHT_NUMBER ORDER BY place) AS FLIGHT_NUMBER,
       first(ORIGIN_AIRPORT ORDER BY place) AS ORIGIN_AIRPORT, count(*) AS chain_flights,
       first(ARRIVAL_DELAY ORDER BY place) AS first_arrival_delay, last(ARRIVAL_DELAY ORDER BY place) AS last_arrival_delay
FROM numbered WHERE late GROUP BY FLIGHT_DATE, TAIL_NUMBER, breaks HAVING count(*) > 1
"""
LATE_TWICE_IN_A_ROW_SQL = _FLOWN + """
SELECT l.FLIGHT_DATE, l.TAIL_NUMBER, l.AIRLINE, l.FLIGHT_NUMBER, l.ORIGIN_AIRPORT, l.ARRIVAL_DELAY,
       p.ARRIVAL_DELAY AS previous_arrival_delay
FROM numbered l JOIN numbered p ON p.FLIGHT_DATE = l.FLIGHT_DATE AND p.TAIL_NUMBER = l.TAIL_NUMBER AND p.place = l.place - 1
WHERE l.late AND p.late
"""
ROUTE_DISRUPTION_RECOVERY_SQL = _ALL + f"""
, dated AS (SELECT * FROM silver WHERE FLIGHT_DATE <= CAST(timezone('UTC', LOADED_AT) AS DATE)),
rates AS (SELECT FLIGHT_DATE, count(*) FILTER (WHERE CANCELLED = 1) / count(*) AS r FROM dated GROUP BY 1),
storms AS (SELECT FLIGHT_DATE FROM rates WHERE r > 0 AND r >= 5 * (SELECT avg(r) FROM rates)),
days AS (
  SELECT FLIGHT_DATE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) FILTER (WHERE FLIGHT_STATUS = 'Delayed') AS late, count(*) AS n
  FROM dated GROUP BY ALL
), usual AS (
  SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, sum(late) / sum(n) AS u FROM days
  WHERE FLIGHT_DATE NOT IN (FROM storms) GROUP BY ALL
)
SELECT d.FLIGHT_DATE AS STORM_DATE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, {r2("d.late / d.n * 100")} AS storm_delay_rate,
       {r2("u * 100")} AS usual_delay_rate,
       CAST((SELECT min(l.FLIGHT_DATE) FROM days l WHERE l.ORIGIN_AIRPORT = d.ORIGIN_AIRPORT
             AND l.DESTINATION_AIRPORT = d.DESTINATION_AIRPORT AND l.FLIGHT_DATE > d.FLIGHT_DATE AND l.late / l.n <= u)
            - d.FLIGHT_DATE AS INTEGER) AS recovery_days
FROM days d LEFT JOIN usual USING (ORIGIN_AIRPORT, DESTINATION_AIRPORT) WHERE d.FLIGHT_DATE IN (FROM storms)
"""
