"""Mix documents to target weights over a tree of domains, languages and sources.

Every node passes its token budget on to its children by weight. A child never gets more than its
documents can give within the allowed number of epochs; what it cannot use goes to its siblings, and
only what no sibling can use stays with the parent's own siblings. Each leaf then reads its documents
epoch after epoch, each in a seeded order of its own, until its tokens are used up.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.shared import documents, staged, whole_text
from flightdeck.operators.lookups import broadcast_if_small

_SLOT_BITS = 12  # a leaf's order is summed in 4,096 slots before single documents are looked at
_LONG_FORM_BYTES = 8_000
#: Each node's share of its parent's tokens; the other children divide the rest by size.
TARGET_WEIGHTS = {"long-form": 0.3, "short-form": 0.7, "long-form/en": 0.5, "short-form/en": 0.5}


def node_path(columns: Iterable[Column]) -> Column:
    """A node's name: url-encoded values joined by slashes, with null as ``%00``."""
    return F.concat_ws("/", *[F.coalesce(F.url_encode(c.cast("string")), F.lit("%00")) for c in columns])


def text_form() -> Column:
    """The domain of a document: long-form or short-form by the size of its text."""
    return F.when(F.octet_length(whole_text()) >= _LONG_FORM_BYTES, "long-form").otherwise("short-form")


def about_tokens() -> Column:
    """A text's tokens, taken as one for every four bytes and one for its end."""
    return F.octet_length(whole_text()).cast("bigint") / 4 + 1


def share_budget(leaves: DataFrame, levels: Sequence[str], budget: float, smoothing: float = 0.7, weights: DataFrame | None = None) -> DataFrame:
    """Give every leaf its tokens: ``leaves`` has ``levels``, ``tokens`` and ``capacity``.

    A node's weight among its siblings is its row in ``weights`` (columns ``node``, see ``node_path``, and
    ``weight``). Nodes without one share what their siblings' weights leave of 1, by their tokens to the
    power ``smoothing``: below 1, large nodes give up part of their share to small ones. Adds the column
    ``granted``.
    """
    tree = leaves.select(
        "*", *[node_path(map(F.col, levels[:d])).alias(f"node_{d}") for d in range(1, len(levels) + 1)]
    ).withColumns({"node_0": F.lit(""), "granted_0": F.lit(float(budget))})
    for depth in range(1, len(levels) + 1):
        node, parent = f"node_{depth}", f"node_{depth - 1}"
        nodes = tree.groupBy(parent, f"granted_{depth - 1}", node).agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        )
        weight = F.pow("tokens", F.lit(smoothing))
        if weights is not None:
            given = weights.select(F.col("node").alias(node), F.greatest("weight", F.lit(0.0)).alias("given"))
            nodes, siblings = nodes.join(given, node, "left"), Window.partitionBy(parent)
            left_over = F.greatest(1 - F.coalesce(F.sum("given").over(siblings), F.lit(0.0)), F.lit(0.0))
            others = F.sum(F.when(F.col("given").isNull(), weight)).over(siblings)
            weight = F.coalesce("given", left_over * weight / others)
        nodes = nodes.withColumn("weight", F.greatest(weight.cast("double"), F.lit(1e-9)))
        # Nodes that fill up first come first. One is full if an even share of what its
        # predecessors leave over is more than it can use.
        order = Window.partitionBy(parent).orderBy(F.col("capacity") / F.col("weight"), node)
        left = F.col(f"granted_{depth - 1}") - F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1))
        left = F.coalesce(left, F.col(f"granted_{depth - 1}"))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level_here", left / rest).withColumn(
            "open_level", F.when(F.col("level_here") * F.col("weight") < F.col("capacity"), F.col("level_here"))
        )
        level = F.first("open_level", ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        granted = F.least("capacity", F.coalesce(level * F.col("weight"), "capacity"))
        tree = tree.join(nodes.select(node, granted.alias(f"granted_{depth}")), node)
    return tree.select(*leaves.columns, F.col(f"granted_{len(levels)}").alias("granted"))


def _place(seed: int) -> Column:
    """A row's place in the order of the epoch that its leaf reads in part."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "identity"), 2)


def _cuts(rows: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Per leaf, its number of full epochs and the last place in the order of the partial one."""
    plan = leaves.select(
        "leaf",
        F.floor(F.col("granted") / F.col("tokens") + 1e-9).alias("epochs"),
        (F.col("granted") % F.col("tokens")).alias("partial"),
    )
    rows = rows.join(broadcast_if_small(plan.select("leaf", "epochs")), "leaf").withColumn("place", _place(seed))
    rows = rows.withColumn("slot", F.shiftrightunsigned("place", 62 - _SLOT_BITS))
    slots = rows.groupBy("leaf", "slot").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("leaf").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    cut_slots = (
        slots.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0.0)))
        .join(plan, "leaf")
        .where("before < partial and before + tokens >= partial")
        .select("leaf", "slot", "before", "partial")
    )
    within = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        rows.join(cut_slots, ["leaf", "slot"])
        .withColumn("reached", F.col("before") + F.sum("tokens").over(within))
        .where("reached <= partial")
        .groupBy("leaf")
        .agg(F.max("place").alias("last_place"))
    )
    starts = cut_slots.select("leaf", (F.shiftleft(F.col("slot"), 62 - _SLOT_BITS) - 1).alias("slot_start"))
    ends = plan.join(starts, "leaf", "left").join(last, "leaf", "left")
    return ends.select("leaf", "epochs", F.coalesce("last_place", "slot_start", F.lit(-1)).alias("last_place"))


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 17,
    smoothing: float = 0.7,
    weights: DataFrame | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` as ``document`` (a struct) with their leaf, tokens and ``epochs``.

    ``levels`` names the tree's levels, from the root down, and how to read them from a row; null is a
    node of its own. ``tokens`` reads a row's exact token count, where there is one; it is estimated from
    the text's size otherwise. The budget is ``budget_share`` times all tokens. ``epochs`` says how often
    the mix reads the row, 0 if never. Rows that repeat a doc_id and its text share their place in the
    order and are taken or left together. An empty table gives no rows.
    """
    size = about_tokens() if tokens is None else F.coalesce(tokens.cast("double"), about_tokens())
    facts = {"leaf": node_path(levels.values()), "identity": F.xxhash64("doc_id", whole_text()), "tokens": size}
    rows = staged(docs.select(*[c.alias(n) for n, c in {**levels, **facts}.items()]), "mix")
    leaves = rows.groupBy(*levels, "leaf").agg(F.sum("tokens").alias("tokens"))
    leaves = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    budget = (rows.agg(F.sum("tokens")).first()[0] or 0.0) * budget_share
    shared = staged(share_budget(leaves, list(levels), budget, smoothing, weights), "mix-leaves")
    cuts = broadcast_if_small(staged(_cuts(rows, shared, seed), "mix-cuts").withColumnRenamed("leaf", "cut_leaf"))
    chosen = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), *[c.alias(n) for n, c in facts.items()])
    epochs = F.col("epochs") + F.when(_place(seed) <= F.col("last_place"), 1).otherwise(0)
    return chosen.join(cuts, F.col("leaf") == F.col("cut_leaf")).select("document", "leaf", "tokens", epochs.alias("epochs"))


def document_levels() -> dict[str, Column]:
    """Text form, language and source, the tree for the documents table."""
    return {"form": text_form(), "lang": F.col("lang"), "source": F.col("source")}


def target_weights(spark: SparkSession) -> DataFrame:
    """``TARGET_WEIGHTS`` as a table."""
    pairs = [F.lit(x) for pair in TARGET_WEIGHTS.items() for x in pair]
    return spark.range(1).select(F.explode(F.create_map(*pairs)).alias("node", "weight"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all documents under root to the target weights reads each of them."""
    mixed = mix(documents(spark, root), document_levels(), weights=target_weights(spark))
    return mixed.select("document.doc_id", "leaf", "tokens", "epochs")


def apply_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix reads it."""
    mixed = mix(docs, document_levels(), weights=target_weights(docs.sparkSession)).where("epochs > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("epochs").cast("int")))).select("document.*")
