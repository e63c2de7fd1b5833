"""Find out which registered code a damaged one stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.lookups import broadcast_if_small, distinct_codes
from flightdeck.plans.duckdb_sql import FLIGHT_COLUMNS_SQL

_AIRPORT_ROLES = ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
_NUMERIC_ID = "^[0-9]{5}$"


def _plain(code: str | Column) -> Column:
    """A code without spaces at both ends and with A-Z in lower case."""
    return F.translate(F.trim(code), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def respelled_codes(codes: DataFrame, registered: DataFrame) -> DataFrame:
    """Map (damaged, code) for unregistered ``codes`` that differ from just one registered code in case and spaces."""
    known = registered.groupBy(_plain("__code").alias("plain")).agg(F.min("__code").alias("code"), F.count("*").alias("n"))
    unknown = codes.join(registered, codes["damaged"] == registered["__code"], "left_anti")
    return unknown.join(known.where("n = 1"), _plain("damaged") == F.col("plain")).select("damaged", "code")


def airport_id_votes(flights: DataFrame, registered: DataFrame) -> DataFrame:
    """Map (id, code): the registered airport that flights with a numeric airport id used most often.

    A flight number that leaves from (or arrives at) both the id and a registered code gives that code one
    vote. Flights are first reduced to the airports of each number, so a busy number counts no more.
    """
    sides = [F.struct(F.lit(role).alias("role"), F.col(role).alias("airport")) for role in _AIRPORT_ROLES]
    used = flights.dropna(subset=["AIRLINE", "FLIGHT_NUMBER"]).select("AIRLINE", "FLIGHT_NUMBER", F.explode(F.array(*sides)).alias("side"))
    number = ["AIRLINE", "FLIGHT_NUMBER", "role"]
    used = used.select("AIRLINE", "FLIGHT_NUMBER", "side.*").distinct()
    ids = used.where(F.trim("airport").rlike(_NUMERIC_ID)).select(*number, F.trim("airport").alias("id")).distinct()
    codes = used.join(registered, F.col("airport") == F.col("__code")).select(*number, F.col("airport").alias("code"))
    votes = ids.join(codes, number).groupBy("id", "code").agg(F.count("*").alias("votes"))
    winner = F.min(F.struct((-F.col("votes")).alias("order"), "code"))
    return votes.groupBy("id").agg(winner.alias("most")).select("id", "most.code")


def _replaced(flights: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
    columns = [F.coalesce("__code", column).alias(column) if c == column else F.col(c) for c in flights.columns]
    repairs = repairs.select(F.col("damaged").alias("__damaged"), F.col("code").alias("__code"))
    return flights.join(repairs, F.col(column) == F.col("__damaged"), "left").select(*columns)


def repair_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with damaged airline and airport codes replaced by the registered ones they stand for.

    A registered code stays. Another becomes the one registered code that differs only in case and outer
    spaces, or, for a five-digit airport id, the airport with most votes. All else stays as it is.
    """
    airline_codes, airport_codes = distinct_codes(airlines), distinct_codes(airports)
    used = lambda column: flights.select(F.col(column).alias("damaged")).dropna().distinct()
    airline_repairs = respelled_codes(used("AIRLINE"), airline_codes)
    places = used("ORIGIN_AIRPORT").union(used("DESTINATION_AIRPORT")).distinct()
    respelled, votes = respelled_codes(places, airport_codes), airport_id_votes(flights, airport_codes)
    left = places.join(airport_codes, places["damaged"] == airport_codes["__code"], "left_anti").join(respelled.select("damaged"), "damaged", "left_anti")
    airport_repairs = respelled.union(left.join(votes, F.trim("damaged") == F.col("id")).select("damaged", "code"))
    repaired = _replaced(flights, "AIRLINE", broadcast_if_small(airline_repairs))
    airport_repairs = broadcast_if_small(airport_repairs)
    for role in _AIRPORT_ROLES:
        repaired = _replaced(repaired, role, airport_repairs)
    return repaired


def _fixed_sql(codes: str, table: str, voted: str = "") -> str:
    """DuckDB query that maps every one of ``codes`` to its repaired form."""
    plain = "translate(trim({}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"""
    SELECT c.code, CASE WHEN bool_or(r.IATA_CODE = c.code) THEN c.code WHEN count(DISTINCT r.IATA_CODE) = 1 THEN max(r.IATA_CODE)
      ELSE coalesce({voted or 'NULL'}, c.code) END AS fixed
    FROM ({codes}) c LEFT JOIN {table} r ON {plain.format("r.IATA_CODE")} = {plain.format("c.code")} GROUP BY c.code"""


# DuckDB statement of the repaired flights, for the tests.
_SIDES = """
  SELECT DISTINCT AIRLINE, FLIGHT_NUMBER, 'from' AS role, ORIGIN_AIRPORT AS airport FROM flights
  UNION SELECT DISTINCT AIRLINE, FLIGHT_NUMBER, 'to', DESTINATION_AIRPORT FROM flights"""
_VOTED = f"""
  SELECT trim(i.airport) AS id, c.airport AS code, count(DISTINCT (i.AIRLINE, i.FLIGHT_NUMBER, i.role)) AS n
  FROM ({_SIDES}) i JOIN ({_SIDES}) c USING (AIRLINE, FLIGHT_NUMBER, role)
  WHERE regexp_full_match(trim(i.airport), '[0-9]{{5}}') AND c.airport IN (SELECT IATA_CODE FROM airports)
  GROUP BY trim(i.airport), c.airport QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, code) = 1"""
REPAIRED_FLIGHTS_SQL = f"""
  WITH carriers AS ({_fixed_sql("SELECT DISTINCT AIRLINE AS code FROM flights", "airlines")}),
  voted AS ({_VOTED}),
  places AS ({_fixed_sql(f"SELECT DISTINCT airport AS code FROM ({_SIDES})", "airports", "(SELECT v.code FROM voted v WHERE id = trim(c.code))")})
  SELECT {FLIGHT_COLUMNS_SQL} FROM (
    SELECT f.* REPLACE (a.fixed AS AIRLINE, o.fixed AS ORIGIN_AIRPORT, d.fixed AS DESTINATION_AIRPORT)
    FROM flights f LEFT JOIN carriers a ON a.code = f.AIRLINE
    LEFT JOIN places o ON o.code = f.ORIGIN_AIRPORT LEFT JOIN places d ON d.code = f.DESTINATION_AIRPORT)
"""
