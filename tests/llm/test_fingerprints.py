"""Fingerprints and their links equal a comparison of all pairs."""

import random
import re

import xxhash

from flightdeck.llm import fingerprints as f


def _simhash(text: str, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(points: dict[int, int], most: int) -> dict[int, int]:
    smallest = {n: n for n in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (points[a] ^ points[b]).bit_count() <= most and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest


def test_odd_documents(odd_documents, odd_texts, no_documents):
    expected = {n: _simhash(text) for n, text in odd_texts}
    groups = _components(expected, 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in f.label_near_copies(odd_documents).collect()}
    assert found == {n: (f"{expected[n]:016x}", groups[n]) for n in expected}
    kept = f.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns and {r.doc_id for r in kept.collect()} == set(groups.values())
    assert f.label_near_copies(no_documents).count() == f.drop_near_copies(no_documents).count() == 0


def test_trees_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(f, "_LEAF_SIZE", 8)  # many levels for few fingerprints
    draw, bits = random.Random(5), []
    for _ in range(60):
        center = draw.getrandbits(64)
        for _ in range(5):
            bits.append(center)
            center ^= sum(1 << b for b in draw.sample(range(64), draw.choice([1, 3, 4])))
    points = dict(enumerate(dict.fromkeys(bits)))
    signed = lambda b: b - (1 << 64) if b >> 63 else b
    links = f.link_fingerprints(spark.createDataFrame([(n, signed(b)) for n, b in points.items()], "doc_id long, bits long"))
    joined = {n: n for n in points} | {r.node: r.component_id for r in f.components(links).collect()}
    assert joined == _components(points, 3)


def test_null_ids_take_the_component_of_their_fingerprint(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "alone")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in f.label_near_copies(docs).collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert f.drop_near_copies(docs).count() == 4


def test_different_texts_with_one_id_are_judged_each_by_itself(spark):
    copied, other = "one two three four five", "quite another text that nobody copied"
    docs = spark.createDataFrame([(3, copied), (5, copied), (5, other), (7, other)], "doc_id long, text string")
    assert sorted(map(tuple, f.drop_near_copies(docs).collect())) == [(3, copied), (5, other)]
