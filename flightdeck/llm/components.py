"""Connected components of a link table, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.shared import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at its smallest neighbour (or at itself)."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    larger = both.where("low > high").select("high", F.col("low").alias("node"))
    return larger.join(least, "high").select(F.col("node").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    smaller = links.join(least, "high").where("low > least")
    moved = smaller.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Return (node, component_id) for every linked node that is not its component's smallest.

    ``links`` has columns ``high`` and ``low`` with ``high > low``. The alternating star method needs
    a logarithmic number of rounds, keeps at most one row per link, and stages each round in the
    shared folder. Nodes with very many links are pre-aggregated before they move.
    """
    links, before = staged(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
        links, before = staged(_small_star(_large_star(links)), "links"), now
