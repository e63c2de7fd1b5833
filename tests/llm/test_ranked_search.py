"""Ranked search returns what scoring every document for every item returns."""

import math
import re
from collections import Counter

import pytest

from flightdeck.llm import ranked_search
from flightdeck.llm.ranked_search import search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _expected(docs, items, most):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    all_docs = sum(bool(c) for _, c in counted)
    all_terms = sum(c.total() for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id, text in items:
        hits = []
        for doc_id, uses in counted:
            score = 0
            for term in _terms(text):
                if term in uses:
                    m = 75 + 25 * uses.total() * all_docs // all_terms
                    weight = math.floor(1000 * math.log((2 * all_docs + 2) / (2 * holders[term] + 1)))
                    score += weight * (1_000_000_000 * uses[term] // (1000 * uses[term] + 12 * m))
            if score > 0 and doc_id is not None:
                hits.append((-score, doc_id))
        rows += [(item_id, n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(hits)[:most])]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_every_item_gets_its_best_documents(spark, data_root, table):
    docs, items = (spark.read.parquet(f"{data_root}/{table}/{name}.parquet") for name in ("documents", "benchmark"))
    pairs = [[tuple(r) for r in frame.collect()] for frame in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    expected = _expected(*pairs, 20)
    assert sorted(map(tuple, search(docs, items).collect()), key=repr) == expected
    assert len(expected) > 700


def test_odd_rows_and_items_in_several_blocks(spark, odd_documents, odd_texts, no_documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "_ITEM_TERMS", 3)
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame([(None, "fox"), (5, "same text")], "doc_id long, text string"))
    rows = [(1, "same same text"), (1, "Текст текст"), (None, "the fox 4567"), (3, None), (4, "nowhere"), (5, " ".join(map(str, range(90))) + " a c")]
    items = spark.createDataFrame(rows, "item_id int, text string")
    for most in (1, 3, 20):
        expected = _expected([tuple(r) for r in docs.collect()], rows, most)
        assert sorted(map(tuple, search(docs, items, most).collect()), key=repr) == expected
    assert search(no_documents, items).isEmpty() and search(docs, items.limit(0)).isEmpty()
