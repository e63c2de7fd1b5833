"""Physical plans: what the optimizer must be able to do with these queries."""

import pytest

from flightdeck import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_silver_reads_flights_once_without_shuffling(spark, data_root):
    plan = _formatted(q.silver(spark, f"{data_root}/sf0.001"))
    assert "Exchange hashpartitioning" not in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin LeftOuter BuildRight") == 3
    assert "PushedFilters: [IsNotNull(MONTH), EqualTo(MONTH,1)]" in plan


def test_report_scans_only_the_columns_it_needs(spark, data_root):
    plan = _formatted(q.daily_summary(spark, f"{data_root}/sf0.001"))
    flights_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "MONTH" in line][0]
    assert "TAIL_NUMBER" not in flights_schema and "LOADED_AT" not in flights_schema
    assert "DEPARTURE_DELAY" in flights_schema


def test_aggregates_are_partial_before_the_shuffle(spark, data_root):
    plan = _formatted(q.airline_performance(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in plan and "partial_" in plan


@pytest.mark.parametrize(
    "query",
    [q.airline_performance, q.full_airline_performance, q.orphan_flights, q.flight_latest_version,
     q.arrival_delay_quantiles, q.approx_daily_aircraft, q.unknown_airport_codes, q.status_breakdown],
)
def test_no_python_in_the_plan(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
