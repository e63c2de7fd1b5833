"""Daily loads pass or wait as a whole, and no row is lost between the tables."""

import pytest
from pyspark.sql import functions as F

from flightdeck.functions.dates import utc_date
from flightdeck.operators.validation import with_reject_reason
from flightdeck.plans.promotion import load_verdicts, promote_loads
from flightdeck.plans.silver import build_silver
from flightdeck.sources.lake import Lake


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_every_row_lands_in_one_table(spark, data_root, work_dir, table):
    lake = Lake(work_dir, raw=f"{data_root}/{table}")
    flights, airlines, airports = (lake.read_raw(spark, n) for n in ("flights", "airlines", "airports"))
    verdicts = promote_loads(spark, lake)
    passed = [r.LOAD_DATE for r in verdicts.where("promoted").collect()]
    assert 0 < len(passed) < verdicts.count()
    held, rejected = (spark.read.parquet(p) for p in (lake.held("flights"), lake.quarantine("flights")))
    judged = with_reject_reason(flights, airports)
    of_passed = utc_date("LOADED_AT").isin(passed)
    same = lambda a, b: a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert same(held, judged.where(~of_passed))
    assert same(rejected, judged.where(of_passed & F.col("reject_reason").isNotNull()))
    accepted = judged.where(of_passed & F.col("reject_reason").isNull()).drop("reject_reason")
    assert same(spark.read.parquet(lake.silver_validated), build_silver(accepted, airlines, airports, lenient=True))
    assert held.count() + rejected.count() + accepted.count() == flights.count()


def test_a_load_at_the_limit_passes(spark):
    rows = spark.range(40).selectExpr(
        "timestamp_seconds(86400 * (id div 20) + id) AS LOADED_AT",
        "if(id IN (1, 2, 21, 22, 23), 'future_date', NULL) AS reject_reason",
    )
    found = load_verdicts(rows).orderBy("LOAD_DATE").select("received_rows", "future_date", "rejected_rows", "promoted")
    assert [tuple(r) for r in found.collect()] == [(20, 2, 2, True), (20, 3, 3, False)]
