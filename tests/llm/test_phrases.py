"""Mined phrases equal those that plain counting of all word runs finds."""

import re
from collections import Counter
from fractions import Fraction

import pytest

from flightdeck.llm import phrases
from flightdeck.llm.phrases import mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, max_words=3, least_uses=10, inside_percent=50, most=2000):
    uses, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            uses.update((lang, *words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    found = {p: a for p, a in uses.items() if len(p) > 2 and a >= least_uses}
    absorbed = set()
    for longer, a in found.items():
        for n in range(2, len(longer) - 1):
            for i in range(1, len(longer) - n + 1):
                part = (longer[0], *longer[i : i + n])
                if part in found and 100 * a >= inside_percent * found[part]:
                    absorbed.add(part)
    scored = {}
    for phrase, a in found.items():
        if phrase not in absorbed:
            cuts = []
            for k in range(1, len(phrase) - 1):
                left, right = uses[phrase[: k + 1]], uses[(phrase[0], *phrase[k + 1 :])]
                cuts.append((int(Fraction(1_000_000 * a * a, left * right)), k, left, right))
            score, _, left, right = min(cuts)
            scored.setdefault(phrase[0], []).append((-score, -a, " ".join(phrase[1:]).encode(), left, right))
    return sorted(
        (lang, n + 1, text.decode(), -a, left, right, totals[lang], -score)
        for lang, best in scored.items()
        for n, (score, a, text, left, right) in enumerate(sorted(best)[:most])
    )


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_all_phrases_of_the_documents_are_found(spark, data_root, table):
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet")
    expected = _expected([(r.lang, r.text) for r in docs.select("lang", "text").collect()])
    assert len(expected) > 100
    assert sorted(map(tuple, mine_phrases(docs).collect())) == expected


def test_odd_texts_and_other_limits(spark, odd_documents, odd_texts, no_documents):
    docs = odd_documents.union(odd_documents)
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    for limits in ((2, 2, 60, 5), (4, 3, 100, 40)):
        assert sorted(map(tuple, mine_phrases(docs, *limits).collect())) == _expected(rows, *limits)
    assert mine_phrases(no_documents).isEmpty()


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BASES", (1, phrases._BASES[1]))  # the first now ignores the order of letters
    docs = spark.createDataFrame([("en", "tea dog ate god. eat tea"), ("en", "god ate. dog tea dog")] * 6, "lang string, text string")
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert sorted(map(tuple, mine_phrases(docs, least_uses=6).collect())) == _expected(rows, least_uses=6)
