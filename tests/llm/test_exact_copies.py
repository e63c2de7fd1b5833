"""Exact copies are found as a plain grouping of the texts finds them."""

import hashlib

import pytest

from flightdeck.llm.exact_copies import drop_copies, label_copies


def _groups(texts):
    groups = {}
    for n, text in texts:
        groups.setdefault(text or "", []).append(n)
    return groups


@pytest.mark.parametrize("largest", [False, True])
def test_one_row_of_each_text_stays(odd_documents, odd_texts, largest):
    groups, best = _groups(odd_texts), max if largest else min
    expected = []
    for n, text in odd_texts:
        group = groups[text or ""]
        expected.append((n, best(group), len(group), n == best(group), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, label_copies(odd_documents, largest).collect())) == expected
    kept = drop_copies(odd_documents, largest)
    assert kept.columns == odd_documents.columns
    originals = {r.doc_id: r for r in odd_documents.collect()}
    assert {r.doc_id: r for r in kept.collect()} == {best(g): originals[best(g)] for g in groups.values()}


def test_repeated_and_null_ids_keep_one_row(spark, no_documents):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    labels = label_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.group_size) for r in labels if r.kept) == [(0, 2), (1, 3)]
    assert sorted((r.doc_id or 0, r.text) for r in drop_copies(docs).collect()) == [(0, "b"), (1, "a")]
    assert label_copies(no_documents).count() == drop_copies(no_documents).count() == 0


def test_a_very_common_text_is_spread_over_many_slices(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'common', cast(id AS string)) AS text")
    labels = label_copies(docs, keep_largest=True)
    assert labels.where("group_size = 1000 AND keep_id = 2997").count() == 1000
    assert labels.where("kept").count() == drop_copies(docs, keep_largest=True).count() == 2001
