"""A hand-written CSV lake of 14 flights covering the cleaning and reporting edge cases.

Airline, airport and flight values are made up for the tests.
"""

from __future__ import annotations

import os

AIRLINES_CSV = """IATA_CODE,AIRLINE
AA,Alpha Air
BB,Beta Air
B2,Beta Air
CC,Gamma Air
DD,Idle Air
"""

AIRPORTS_CSV = """IATA_CODE,AIRPORT,CITY,STATE
AAA,Aaa Intl,Acity,AS
BBB,Bbb Field,Bcity,BS
CCC,Ccc Muni,,CS
"""

FLIGHTS_HEADER = (
    "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,"
    "DEPARTURE_TIME,DEPARTURE_DELAY,ARRIVAL_DELAY,DISTANCE,DIVERTED,CANCELLED"
)
FLIGHT_ROWS = [
    "2015,1,1,AA,1,AAA,BBB,0005,-5,15,500,0,0",
    "2015,1,1,AA,2,BBB,AAA,0930,10,16,500,0,0",
    "2015,1,1,AA,3,AAA,AAA,1200,55,60,0,0,0",
    "2015,1,2,BB,4,AAA,CCC,1315,70,61,800,0,0",
    "2015,1,2,B2,5,CCC,10397,1400,0,-20,900,0,0",
    "2015,1,2,BB,6,BBB,CCC,1500,20,,300,1,0",
    "2015,1,3,CC,7,AAA,BBB,,,,500,0,1",
    "2015,1,3,CC,8,AAA,BBB,,,,500,1,1",
    "2015,1,4,ZZ,9,XXX,BBB,0800,3,,400,0,0",
    "2015,1,4,,10,AAA,BBB,0900,4,15.9,500,0,0",
    "2015,1,4,AA,11,AAA,BBB,1000,80,90,500,0,1",
    "2015,2,1,AA,12,AAA,BBB,1100,1,1,500,0,0",
    "2016,1,1,AA,13,BBB,AAA,1200,2,-1,500,0,0",
    "2015,,5,AA,14,AAA,BBB,1300,0,0,500,0,0",
]


def flights_csv(rows=None, header=FLIGHTS_HEADER) -> str:
    return "\n".join([header] + list(FLIGHT_ROWS if rows is None else rows)) + "\n"


def write_raw(folder: str, airlines=AIRLINES_CSV, airports=AIRPORTS_CSV, flights=None) -> str:
    """Write the raw CSV files into folder; a table given as None is not written."""
    os.makedirs(folder, exist_ok=True)
    tables = {"airlines": airlines, "airports": airports, "flights": flights_csv() if flights is None else flights}
    for name, text in tables.items():
        if text is False:
            continue
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(text)
    return folder
