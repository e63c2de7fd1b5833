"""The toxicity model finds insults, also disguised ones, in texts it has not seen."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from flightdeck.llm import toxicity

# Made-up sentences for the test; the insults are mild on purpose.
PLAIN = "the weather report for our little garden shows rain and some wind over many quiet villages near a river with old bridges".split()
INSULTS = ["idiot", "moron", "loser"]


def _texts(seed: int, count: int) -> list[tuple[str, int]]:
    draw = random.Random(seed)
    rows = []
    for n in range(count):
        words = draw.choices(PLAIN, k=draw.randrange(8, 40))
        if n % 4 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        rows.append((" ".join(words), int(n % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    return toxicity.train(_texts(1, 400))


def _score(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score for r in sorted(toxicity.score_texts(docs, model, ["doc_id"]).collect())]


def _shared_subsequences(a: str, b: str) -> float:
    """The kernel by enumeration: common subsequences of four characters, halved for each skipped one."""

    def weighted(word: str) -> Counter:
        found, marked = Counter(), f"<{word}>"
        for places in itertools.combinations(range(len(marked)), 4):
            skipped = places[-1] - places[0] - 3
            if skipped <= 2:
                found["".join(marked[p] for p in places)] += 0.5**skipped
        return found

    left, right = weighted(a), weighted(b)
    return sum(value * right[key] for key, value in left.items())


def test_kernel_equals_enumerated_subsequences(model):
    words = ["idiot", "idi-ot", "garden", "gardens", "ado", "loserloserloser", "i"]
    coded, _ = model.windows(words)
    norms = toxicity._norms(coded)
    for n, word in enumerate(words):
        one = np.zeros_like(model.weights)
        toxicity._add_vector(one, coded[n : n + 1], 1.0)
        expected = [_shared_subsequences(word, other) / norms[n] / norms[m] for m, other in enumerate(words)]
        assert np.allclose(toxicity.subsequence_sums(coded, one), expected, rtol=1e-5)


def test_unseen_texts_are_told_apart(spark, model):
    rows = _texts(2, 200)
    scores = _score(spark, model, [text for text, _ in rows])
    assert sum((s >= 0.5) == bool(label) for s, (_, label) in zip(scores, rows)) >= 190


def test_gapped_and_inserted_characters_are_tolerated(spark, model):
    frame = "our little garden near the river {} with some wind and rain"
    disguised = [frame.format(w) for w in ("idi.ot", "i d i o t", "mor-on", "idiots")]
    clean = [frame.format(w) for w in ("villages", "a b c", "idea", "more")]
    assert min(_score(spark, model, disguised)) > max(_score(spark, model, clean))


def test_odd_documents_get_a_score(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(17)], "doc_id long, toxic int, quality int")
    found = toxicity.label_toxicity(odd_documents, labels).collect()
    assert len(found) == 17 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    assert toxicity.label_toxicity(no_documents, labels.limit(0)).count() == 0
    kept = toxicity.drop_toxic(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if not r.predicted}


def test_each_row_is_dropped_by_its_own_score(spark):
    known = _texts(1, 400)
    toxic, clean = (next(text for text, label in known if label == side) for side in (1, 0))
    labels = spark.createDataFrame([(n, label) for n, (_, label) in enumerate(known)], "doc_id long, toxic int")
    odd = [(None, toxic), (None, clean), (900, toxic), (900, clean)]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(known)] + odd, "doc_id long, text string")
    kept = toxicity.drop_toxic(docs, labels).where("doc_id is null or doc_id = 900").collect()
    assert {tuple(r) for r in kept} == {(None, clean), (900, clean)} and len(kept) == 2


def test_held_out_documents_are_never_learnt_from(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.label_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in found) / len(found)
    caught = [r.predicted for r in found if r.toxic == 1]
    assert right >= 0.95 and sum(caught) / len(caught) >= 0.7
