"""Budgets follow the weights, shortages stay among siblings, and documents are read as planned."""

import pytest
from pyspark.sql import functions as F

from flightdeck.llm import mixing

LEAVES = "domain string, source string, tokens double, capacity double"


def _granted(spark, rows, budget, weights):
    leaves = spark.createDataFrame(rows, LEAVES)
    given = spark.createDataFrame(weights, "node string, weight double")
    return {r.source: pytest.approx(r.granted) for r in mixing.share_budget(leaves, ["domain", "source"], budget, weights=given).collect()}


WEIGHTS = [("web", 3.0), ("books", 1.0), ("web/a", 1.0), ("web/b", 1.0), ("books/c", 1.0)]


def test_weights_decide_while_all_have_enough(spark):
    rows = [("web", s, 1000.0, 1000.0) for s in "ab"] + [("books", "c", 1000.0, 1000.0)]
    assert _granted(spark, rows, 800.0, WEIGHTS) == {"a": 300, "b": 300, "c": 200}


def test_shortages_go_to_siblings_before_ancestors(spark):
    rows = [("web", "a", 100.0, 100.0), ("web", "b", 1000.0, 1000.0), ("books", "c", 1000.0, 1000.0)]
    assert _granted(spark, rows, 800.0, WEIGHTS) == {"a": 100, "b": 500, "c": 200}
    rows[1] = ("web", "b", 200.0, 200.0)
    assert _granted(spark, rows, 800.0, WEIGHTS) == {"a": 100, "b": 200, "c": 500}
    assert _granted(spark, rows, 9000.0, WEIGHTS) == {"a": 100, "b": 200, "c": 1000}


def test_nodes_without_a_weight_share_the_rest_by_size(spark):
    rows = [("web", s, t, 1e6) for s, t in (("a", 500.0), ("b", 100.0), ("c", 300.0))]
    leaves = spark.createDataFrame(rows, LEAVES)
    given = spark.createDataFrame([("web/a", 0.2)], "node string, weight double")
    found = mixing.share_budget(leaves, ["domain", "source"], 1000.0, smoothing=1.0, weights=given).collect()
    assert {r.source: r.granted for r in found} == pytest.approx({"a": 200, "b": 200, "c": 600})


def test_epochs_differ_in_order_and_given_token_counts_decide(spark):
    docs = spark.range(1000).selectExpr("if(id < 3, NULL, id) AS doc_id", "cast(id AS string) AS text", "'s' AS source", "1 + id % 7 AS counted")
    level = {"source": F.col("source")}
    total = docs.agg(F.sum("counted")).first()[0]
    taken = []
    for share in (0.5, 1.5):
        found = mixing.mix(docs, level, budget_share=share, tokens=F.col("counted")).collect()
        assert sum(r.tokens * r.epochs for r in found) == pytest.approx(total * share, abs=7)
        most = max(r.epochs for r in found)
        taken.append({r.document.text for r in found if r.epochs == most})
    assert 0.3 < len(taken[0] & taken[1]) / len(taken[0]) < 0.7


def test_leaves_read_a_prefix_of_each_seeded_epoch(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'abcdefg' AS text", "if(id < 3600, 'hot', 'small') AS source")
    found = mixing.mix(docs, {"source": F.col("source")}, smoothing=0.3)
    read = {r.leaf: (r.used, r.least, r.most) for r in found.groupBy("leaf").agg(
        F.sum(F.col("tokens") * F.col("epochs")).alias("used"), F.min("epochs").alias("least"), F.max("epochs").alias("most")).collect()}
    tokens = 4000 * 2.75
    assert read["small"] == (pytest.approx(2 * 400 * 2.75), 2, 2)
    assert read["hot"][1:] == (0, 1) and read["hot"][0] == pytest.approx(tokens - 2 * 400 * 2.75, abs=3)
    again = mixing.mix(docs.repartition(7), {"source": F.col("source")}, smoothing=0.3)
    assert again.exceptAll(found).isEmpty()


def test_odd_documents(odd_documents, odd_texts, no_documents):
    found = mixing.mix(odd_documents, mixing.document_levels()).collect()
    assert sorted(r.document.doc_id for r in found) == [n for n, _ in odd_texts]
    mixed = mixing.apply_mix(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.count() == sum(r.epochs for r in found)
    assert mixing.apply_mix(no_documents).count() == 0
