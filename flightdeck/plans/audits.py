"""Audits of a refreshed lake: row counts, reconciliation and gold consistency.

Every audit is a lazy Spark plan over the stored tables; scalar results are
assembled with aggregates and a pivot, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.lookups import broadcast_if_small
from flightdeck.plans import reports
from flightdeck.plans.duckdb_sql import silver_cte
from flightdeck.plans.gold import GOLD_TABLES
from flightdeck.sources.files import read_parquet
from flightdeck.sources.lake import Lake


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def layer_row_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per stored table: table_name, layer and row count."""
    tables = [
        ("bronze_flights", "bronze", lake.bronze("flights")),
        ("flights_enriched", "silver", lake.silver),
        ("airline_performance", "gold", lake.gold("airline_performance")),
        ("daily_summary", "gold", lake.gold("daily_summary")),
    ]
    parts = [_count(read_parquet(spark, p), table_name=n, layer=l) for n, l, p in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _code_counts(dim: DataFrame, alias: str) -> DataFrame:
    counted = dim.groupBy(F.col("IATA_CODE").cast("string").alias(alias)).agg(
        F.count(F.lit(1)).alias(f"{alias}_n")
    )
    return broadcast_if_small(counted.where(F.col(alias).isNotNull()))


def fanned_out_rows(bronze: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Bronze rows that match a code listed more than once, so appear several times in silver.

    Each row's multiplicity is the product of its matches in the three lookups
    (an unmatched lookup counts once).
    """
    al = _code_counts(airlines, "__al")
    ap_o = _code_counts(airports, "__o")
    ap_d = _code_counts(airports, "__d")
    out = bronze.select("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    out = out.join(al, F.col("AIRLINE").cast("string") == F.col("__al"), "left")
    out = out.join(ap_o, F.col("ORIGIN_AIRPORT").cast("string") == F.col("__o"), "left")
    out = out.join(ap_d, F.col("DESTINATION_AIRPORT").cast("string") == F.col("__d"), "left")
    factor = (
        F.coalesce(F.col("__al_n"), F.lit(1))
        * F.coalesce(F.col("__o_n"), F.lit(1))
        * F.coalesce(F.col("__d_n"), F.lit(1))
    )
    return out.where(factor > 1)


def layer_reconciliation(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row reconciling bronze, silver and gold row counts.

    bronze_rows, silver_rows, fanout_rows (their difference), fanned_flights
    (bronze rows repeated by a code listed twice), and the sums of total_flights
    in both gold tables, which must equal silver_rows.
    """
    bronze = read_parquet(spark, lake.bronze("flights"))
    airlines = read_parquet(spark, lake.bronze("airlines"))
    airports = read_parquet(spark, lake.bronze("airports"))
    silver = read_parquet(spark, lake.silver)
    metrics = [
        bronze.agg(F.count(F.lit(1)).alias("v")).select(F.lit("bronze_rows").alias("m"), "v"),
        silver.agg(F.count(F.lit(1)).alias("v")).select(F.lit("silver_rows").alias("m"), "v"),
        fanned_out_rows(bronze, airlines, airports)
        .agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("fanned_flights").alias("m"), "v"),
    ]
    for name, label in (("airline_performance", "airline_total"), ("daily_summary", "daily_total")):
        gold = read_parquet(spark, lake.gold(name))
        metrics.append(
            gold.agg(F.coalesce(F.sum("total_flights"), F.lit(0)).cast("bigint").alias("v")).select(
                F.lit(label).alias("m"), "v"
            )
        )
    stacked = metrics[0]
    for m in metrics[1:]:
        stacked = stacked.unionByName(m)
    names = ["bronze_rows", "silver_rows", "fanned_flights", "airline_total", "daily_total"]
    wide = stacked.groupBy().pivot("m", names).agg(F.first("v"))
    return wide.select(
        F.col("bronze_rows").cast("bigint").alias("bronze_rows"),
        F.col("silver_rows").cast("bigint").alias("silver_rows"),
        (F.col("silver_rows") - F.col("bronze_rows")).cast("bigint").alias("fanout_rows"),
        F.col("fanned_flights").cast("bigint").alias("fanned_flights"),
        F.col("airline_total").cast("bigint").alias("airline_total"),
        F.col("daily_total").cast("bigint").alias("daily_total"),
    )


def multiset_comparison(stored: DataFrame, recomputed: DataFrame, table_name: str) -> DataFrame:
    """One row: stored and recomputed row counts, and whether they hold the same rows.

    Rows are compared as multisets, every value exactly and NULL equal to
    NULL: both sides are stacked with a +1 / -1 tag and grouped by every
    column; the tables match when every group's tags cancel.
    """
    cols = stored.columns
    tagged = stored.select(*cols, F.lit(1).alias("__side")).unionByName(
        recomputed.select(*cols, F.lit(-1).alias("__side"))
    )
    groups = tagged.groupBy(*cols).agg(
        F.sum("__side").alias("__diff"),
        F.count_if(F.col("__side") == 1).alias("__stored"),
        F.count_if(F.col("__side") == -1).alias("__recomputed"),
    )
    return groups.agg(
        F.coalesce(F.sum("__stored"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce(F.sum("__recomputed"), F.lit(0)).cast("bigint").alias("recomputed_rows"),
        (F.count_if(F.col("__diff") != 0) == 0).alias("matches"),
    ).select(F.lit(table_name).alias("table_name"), "stored_rows", "recomputed_rows", "matches")


def gold_consistency_check(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per gold table: does the stored table equal a fresh computation from stored silver?"""
    silver = read_parquet(spark, lake.silver)
    builders = {"airline_performance": reports.airline_performance, "daily_summary": reports.daily_summary}
    parts = [
        multiset_comparison(read_parquet(spark, lake.gold(name)), builders[name](silver), name)
        for name in GOLD_TABLES
    ]
    return parts[0].unionByName(parts[1])


# DuckDB statements of the same results, for the tests: the audits of a lake refreshed from the raw tables.
_S = silver_cte()
LAYER_ROW_COUNTS_SQL = _S + """
SELECT 'bronze_flights' AS table_name, 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM bronze
UNION ALL
SELECT 'flights_enriched', 'silver', CAST(count(*) AS BIGINT) FROM silver
UNION ALL
SELECT 'airline_performance', 'gold', CAST(count(*) AS BIGINT) FROM (SELECT AIRLINE_NAME FROM silver GROUP BY AIRLINE_NAME)
UNION ALL
SELECT 'daily_summary', 'gold', CAST(count(*) AS BIGINT) FROM (SELECT FLIGHT_DATE FROM silver GROUP BY FLIGHT_DATE)
"""
LAYER_RECONCILIATION_SQL = _S + """
, al AS (SELECT IATA_CODE, count(*) AS n FROM airlines WHERE IATA_CODE IS NOT NULL GROUP BY IATA_CODE)
, ap AS (SELECT IATA_CODE, count(*) AS n FROM airports WHERE IATA_CODE IS NOT NULL GROUP BY IATA_CODE)
, fan AS (
  SELECT count(*) AS fanned FROM bronze b
  LEFT JOIN al ON b.AIRLINE = al.IATA_CODE
  LEFT JOIN ap o ON b.ORIGIN_AIRPORT = o.IATA_CODE
  LEFT JOIN ap d ON b.DESTINATION_AIRPORT = d.IATA_CODE
  WHERE coalesce(al.n, 1) * coalesce(o.n, 1) * coalesce(d.n, 1) > 1
)
SELECT CAST((SELECT count(*) FROM bronze) AS BIGINT) AS bronze_rows,
       CAST((SELECT count(*) FROM silver) AS BIGINT) AS silver_rows,
       CAST((SELECT count(*) FROM silver) - (SELECT count(*) FROM bronze) AS BIGINT) AS fanout_rows,
       CAST((SELECT fanned FROM fan) AS BIGINT) AS fanned_flights,
       CAST((SELECT count(*) FROM silver) AS BIGINT) AS airline_total,
       CAST((SELECT count(*) FROM silver) AS BIGINT) AS daily_total
"""
GOLD_CONSISTENCY_CHECK_SQL = _S + """
SELECT 'airline_performance' AS table_name,
       CAST(count(*) AS BIGINT) AS stored_rows, CAST(count(*) AS BIGINT) AS recomputed_rows, true AS matches
FROM (SELECT AIRLINE_NAME FROM silver GROUP BY AIRLINE_NAME)
UNION ALL
SELECT 'daily_summary', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), true
FROM (SELECT FLIGHT_DATE FROM silver GROUP BY FLIGHT_DATE)
"""
