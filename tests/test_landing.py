"""CSV landing: inferred and declared types give the same table, and codes keep white space."""

import os

import pytest

from flightdeck.plans import jobs
from flightdeck.sources.lake import Lake
from flightdeck.sources.landing import land_csv_tables
from flightdeck.sources.schemas import FLIGHTS_SCHEMA
from tests.edge_fixture import AIRLINES_CSV, AIRPORTS_CSV, FLIGHT_ROWS, flights_csv, write_raw


def test_inferred_landing_reads_types_from_the_values(spark, work_dir):
    raw = write_raw(f"{work_dir}/csv")
    landed = land_csv_tables(spark, raw, f"{work_dir}/parquet", declared_schema=False)
    flights = landed["flights"]
    types = dict(flights.dtypes)
    assert types["DEPARTURE_TIME"] == "int" and types["ARRIVAL_DELAY"] == "double"
    assert types["DESTINATION_AIRPORT"] == "string"
    assert flights.count() == len(FLIGHT_ROWS)
    assert {r.DEPARTURE_TIME for r in flights.where("FLIGHT_NUMBER = 1").collect()} == {5}
    assert landed["airlines"].count() == 5 and landed["airports"].count() == 3


def test_codes_keep_their_white_space(spark, work_dir):
    # Made-up carrier codes with damage a raw feed can carry.
    airlines = AIRLINES_CSV + " KT,Spaced Air\nnv,Lower Air\n"
    raw = write_raw(f"{work_dir}/csv", airlines=airlines)
    landed = land_csv_tables(spark, raw, f"{work_dir}/parquet", declared_schema=False)
    codes = {r.IATA_CODE for r in landed["airlines"].collect()}
    assert " KT" in codes and "nv" in codes


def test_declared_schema_lands_the_exported_tables_exactly(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    csv_root = f"{work_dir}/csv"
    from flightdeck.sources.landing import CSV_TIMESTAMP_FORMAT

    for name in ("flights", "airlines", "airports"):
        (
            spark.read.parquet(f"{root}/{name}.parquet")
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .csv(f"{csv_root}/{name}.csv")
        )
    landed = land_csv_tables(spark, csv_root, f"{work_dir}/parquet", declared_schema=True)
    for name in ("flights", "airlines", "airports"):
        original = spark.read.parquet(f"{root}/{name}.parquet")
        got = landed[name]
        assert got.columns == original.columns
        assert got.exceptAll(original).count() == 0 and original.exceptAll(got).count() == 0


def test_inferred_landing_keeps_extra_columns(spark, work_dir):
    header = "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_TIME,DEPARTURE_DELAY,ARRIVAL_DELAY,DISTANCE,DIVERTED,CANCELLED,GATE"
    rows = [r + ",G1" for r in FLIGHT_ROWS]
    raw = write_raw(f"{work_dir}/csv", airports=AIRPORTS_CSV, flights=flights_csv(rows, header))
    landed = land_csv_tables(spark, raw, f"{work_dir}/parquet", declared_schema=False, tables=("flights",))
    assert landed["flights"].columns[-1] == "GATE"


def _csv_lake(folder: str, delay: str) -> Lake:
    """A made-up lake of one flight, with every character that CSV files can mangle."""
    os.makedirs(f"{folder}/raw", exist_ok=True)
    flights = f"2023,1,5,4, A\\,901,,\"1\n0\",0200,905,910,5.5,{delay},300,0,0,\"\",2023-01-06T01:02:03.000004Z\n"
    rows = {
        "flights": ",".join(f.name for f in FLIGHTS_SCHEMA) + "\n" + flights,
        "airlines": 'IATA_CODE,AIRLINE\n A\\,"Air ""Q"", Ltd "\n',
        "airports": "IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE\n0200,É\\n, x ,,US,,\n",
    }
    for name, text in rows.items():
        with open(f"{folder}/raw/{name}.csv", "w", newline="") as file:
            file.write(text)
    return Lake(f"{folder}/lake", raw=f"{folder}/raw", raw_format="csv")


def test_declared_types_keep_every_value_and_fail_before_silver_is_replaced(spark, work_dir):
    jobs.end_to_end_refresh(spark, lake := _csv_lake(work_dir, "7.9"), declared_schema=True)
    (row,) = stored = spark.read.parquet(lake.silver).collect()
    assert (row.AIRLINE, row.TAIL_NUMBER, row.ORIGIN_AIRPORT, row.DESTINATION_AIRPORT) == (" A\\", None, "1\n0", "0200")
    assert (row.CANCELLATION_REASON, row.ARRIVAL_DELAY, row.LOADED_AT.microsecond) == ("", 7, 4)
    assert (row.AIRLINE_NAME, row.DEST_AIRPORT_NAME, row.DEST_CITY) == ('Air "Q", Ltd ', "É\\n", " x ")
    with pytest.raises(jobs.BronzeIngestError):
        jobs.end_to_end_refresh(spark, _csv_lake(work_dir, "late"), declared_schema=True)
    assert spark.read.parquet(lake.silver).collect() == stored
