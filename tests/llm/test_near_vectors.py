"""Embeddings are linked as a comparison of all pairs links them."""

import numpy as np
import pandas as pd
import pytest

from flightdeck.llm import near_vectors
from flightdeck.llm.neighbour_graph import NeighbourGraph, unit

COLUMNS = "vec_id long, embedding array<float>, component_id string, key string"


def _vectors() -> list[list[float] | None]:
    draw = np.random.default_rng(11)
    centers = draw.normal(size=(40, 16))
    vectors = [(centers[n % 40] + 0.22 * draw.normal(size=16)).astype(np.float32).tolist() for n in range(400)]
    vectors += [vectors[7]] * 30  # many equal ones
    return vectors + [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]


def _expected(vectors, threshold):
    usable = {n: np.array(v, float) for n, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = {n: [] for n in range(len(vectors))}
    for a, v in usable.items():
        for b, w in usable.items():
            if a != b and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                linked[a].append(b)
    smallest, before = {n: n for n in linked}, None
    while smallest != before:
        before = dict(smallest)
        smallest = {n: min([smallest[n], *(smallest[m] for m in linked[n])]) for n in linked}
    return [(n, len(linked[n]), smallest[n], n == smallest[n]) for n in linked]


@pytest.mark.parametrize("shard", [8192, 128])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(near_vectors, "_SHARD", shard)
    monkeypatch.setattr(near_vectors, "_BLOCK", 100)
    vectors = _vectors()
    rows = spark.createDataFrame([(n, v, "x", "y") for n, v in enumerate(vectors)], COLUMNS)
    assert sorted(map(tuple, near_vectors.label_near_vectors(rows).collect())) == _expected(vectors, 0.95)


def test_links_are_found_where_the_audited_vectors_have_none():
    draw = np.random.default_rng(3)
    shard, others = unit(draw.normal(size=(4000, 64))), unit(draw.normal(size=(4000, 64)))
    links = (others.astype(float) @ shard.T.astype(float) >= 0.45).sum(1)
    audited = np.arange(480) % 10 == 0
    block = np.empty((480, 64), np.float32)
    block[audited], block[~audited] = others[links == 0][:48], others[links > 0][:432]
    row = near_vectors._index(pd.DataFrame({"vec_id": range(4000), "vector": list(shard), "copies": 1, "size": 64, "shard": 0}), "<f4", 0.45).iloc[0].to_dict()
    row |= {"block_shard": 1, "block_ids": np.arange(4000, 4480).tobytes(), "block_vectors": block.tobytes(), "block_copies": np.ones(480, int).tobytes()}
    found = sum(near_vectors._links(row, 0.45, "<f4").column("n_links").to_pylist())
    assert found >= 0.99 * 2 * links[links > 0][:432].sum()  # both ends count


def test_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0], "", ""), (3, [1.0, 0.0], "", "")], COLUMNS)
    assert {tuple(r) for r in near_vectors.label_near_vectors(rows).collect()} == {(None, 0, None, True), (3, 0, 3, True)}
    assert near_vectors.label_near_vectors(rows.limit(0)).count() == 0


def test_graph_recalls_nearest_vectors():
    vectors = unit(np.random.default_rng(2).normal(size=(3000, 24)))
    graph, queries = NeighbourGraph(vectors), vectors[::30]
    nearest = np.argsort(-(queries @ vectors.T), axis=1)[:, :10]
    found = graph.search(queries, 96)[0]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(nearest, found)]) >= 0.9


def test_a_graph_meets_its_blocks_once_and_packs_its_links(spark, monkeypatch):
    """Neither memory nor traffic holds a copy of the graph for every block."""
    vectors = unit(np.random.default_rng(5).normal(size=(3000, 8)))
    graph = NeighbourGraph(vectors)
    packed = graph.packed_links()
    assert len(packed) < 1.2 * len(vectors)
    assert all((a == b).all() for a, b in zip(graph.links, NeighbourGraph(vectors, packed).links, strict=True))
    looked_up = near_vectors.link_vectors(spark.createDataFrame([(n, v.tolist(), 1) for n, v in enumerate(vectors[:50])], "vec_id long, vector array<float>, copies long"), 0.95)
    plan = looked_up._jdf.queryExecution().sparkPlan().toString()
    assert "CoGroup" in plan and "Join" not in plan
