"""Link embeddings of high cosine through one neighbour graph per shard.

Equal vectors are first reduced to one. The others are dealt to shards of a fixed size, each with its
own graph, and every shard is searched for the vectors of every other one, in blocks. As links hold both
ways, two shards meet only once. Each graph is audited with probes that lie just at the threshold from one
of its vectors: its beams widen until they lead the probes back. A search also widens until it reaches below
the threshold. Only cosines computed in double precision decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.components import components
from flightdeck.llm.fingerprints import join_labels
from flightdeck.llm.neighbour_graph import WIDTH, NeighbourGraph, unit
from flightdeck.llm.shared import staged
from flightdeck.sources.files import read_parquet

_SHARD, _BLOCK = 16_384, 2048
_FIRST_BEAM = 12
_BLOCKS_A_TASK = 16
_PROBES = 512  # for each graph
_RECALL = 0.99
_SLACK = 1e-5  # for single precision, before the exact check
_LINKS = pa.schema([("vec_id", pa.int64()), ("n_links", pa.int64()), ("root", pa.int64())])


def _comparable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series, kind: str) -> bytes:
    return np.stack(vectors.to_numpy()).astype(kind).tobytes()


def _index(shard: pd.DataFrame, kind: str, threshold: float) -> pd.DataFrame:
    """One row with a shard's ids, numbers of copies, vectors, graph and audited beam."""
    shard = shard.sort_values("vec_id")
    graph = NeighbourGraph(unit(np.stack(shard["vector"].to_numpy())))
    row = {
        "size": shard["size"].iloc[0],
        "shard": shard["shard"].iloc[0],
        "ids": shard["vec_id"].to_numpy("<i8").tobytes(),
        "copies": shard["copies"].to_numpy("<i8").tobytes(),
        "vectors": _matrix(shard["vector"], kind),
        "links": graph.packed_links().astype("<i4").tobytes(),
        "beam": _audited_beam(graph, threshold),
    }
    return pd.DataFrame([row])


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = left.astype(np.float64), right.astype(np.float64)
    left /= np.abs(left).max(1, keepdims=True)
    right /= np.abs(right).max(1, keepdims=True)
    return np.einsum("nd,nd->n", left, right) / np.sqrt(np.einsum("nd,nd->n", left, left) * np.einsum("nd,nd->n", right, right))


def _near(graph: NeighbourGraph, queries: np.ndarray, threshold: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """All (query, vector) pairs found at ``threshold``; full beams are widened until they reach below."""
    todo, found = np.arange(len(queries)), []
    while len(todo):
        beam, full = min(beam, len(graph.vectors)), []
        step = max(1, min(len(todo), (1 << 18) // beam))
        for start in range(0, len(todo), step):
            rows = todo[start : start + step]
            ids, scores = graph.search(queries[rows], beam)
            hits = (scores >= threshold) & (ids >= 0)
            more = hits.all(1) & (beam < len(graph.vectors))
            full.append(rows[more])
            at, col = np.nonzero(hits & ~more[:, None])
            found.append(np.stack([rows[at], ids[at, col]]))
        todo, beam = np.concatenate(full), beam * 4
    left, right = np.concatenate(found, 1) if found else np.zeros((2, 0), int)
    return left, right


def _probes(vectors: np.ndarray, origins: np.ndarray, cosine: float) -> np.ndarray:
    """Turn each origin towards another vector of the graph until the two lie at ``cosine``."""
    here, other = vectors[origins], vectors[(origins + len(vectors) // 2) % len(vectors)]
    aside = other - (here * other).sum(1, keepdims=True) * here
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    aside = np.where(length > 1e-3, aside / np.maximum(length, 1e-3), 0)
    return unit(cosine * here + np.sqrt(max(0.0, 1 - cosine**2)) * aside)


def _audited_beam(graph: NeighbourGraph, threshold: float) -> int:
    """The first beam whose search links enough probes to the vectors that they were turned from.

    Probes have a known partner at the threshold, where partners are hardest to find, so the audit says
    how many links a search loses even where the data have few.
    """
    count, beam = len(graph.vectors), _FIRST_BEAM
    origins = np.unique(np.linspace(0, count - 1, min(count, _PROBES)).astype(int))
    probes = _probes(graph.vectors, origins, threshold)
    while beam < count:
        left, right = _near(graph, probes, threshold - _SLACK, beam)
        if (origins[left] == right).sum() >= _RECALL * len(origins):
            break
        beam *= 2
    return beam


def _links(row: dict, threshold: float, kind: str) -> pa.RecordBatch:
    """Look up a block in a shard; return each linked vector with its links and a vector it hangs on.

    In its own shard every vector is looked up itself, so only what it finds counts for it. Vectors of
    another shard are not, so links count for both ends.
    """
    read = lambda name, kind: np.frombuffer(row[name], kind)
    ids, copies, block = read("ids", "<i8"), read("copies", "<i8"), read("block_ids", "<i8")
    vectors, wanted = (read(n, kind).reshape(-1, row["size"]) for n in ("vectors", "block_vectors"))
    graph = NeighbourGraph(unit(vectors), read("links", "<i4").reshape(-1, WIDTH))
    left, right = _near(graph, unit(wanted), threshold - _SLACK, row["beam"])
    other = block[left] != ids[right]
    left, right = left[other], right[other]
    sure = np.concatenate([_cosines(wanted[left[i : i + 65536]], vectors[right[i : i + 65536]]) >= threshold for i in range(0, len(left), 65536)] or [np.zeros(0, bool)])
    left, right = left[sure], right[sure]
    nodes, place = np.unique(np.concatenate([block[left], ids[right]]), return_inverse=True)
    labels = join_labels(np.arange(len(nodes)), place[: len(left)], place[len(left) :])
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, place[: len(left)], copies[right])
    if row["shard"] != row["block_shard"]:
        np.add.at(n_links, place[len(left) :], read("block_copies", "<i8")[left])
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(n_links, pa.int64()), pa.array(nodes[labels], pa.int64())], schema=_LINKS
    )


def link_vectors(distinct: DataFrame, threshold: float) -> DataFrame:
    """Link all rows (vec_id, vector, copies) across all shards; return (vec_id, n_links, root)."""
    kind = "<f4" if dict(distinct.dtypes)["vector"] == "array<float>" else "<f8"
    count = distinct.count()
    shards = max(1, -(-count // _SHARD))
    blocks = max(1, -(-count // (shards * _BLOCK)))
    # A task gets one graph, once, and a few blocks, however many shards there are.
    turns = -(-(shards // 2 + 1) * blocks // _BLOCKS_A_TASK)
    tasks = 4 * shards * turns
    place = F.xxhash64("vec_id")
    rows = distinct.withColumns({"size": F.size("vector"), "shard": F.pmod(place, F.lit(shards)), "block": F.pmod(F.xxhash64(place), F.lit(blocks))})
    index = staged(
        rows.repartition(4 * shards, "size", "shard").groupBy("size", "shard").applyInPandas(
            lambda shard: _index(shard, kind, threshold),
            "size int, shard bigint, ids binary, copies binary, vectors binary, links binary, beam int",
        ),
        "vector-graphs",
    ).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        row = {
            "size": block["size"].iloc[0],
            "block_shard": block["shard"].iloc[0],
            "block": block["block"].iloc[0],
            "block_ids": block["vec_id"].to_numpy("<i8").tobytes(),
            "block_copies": block["copies"].to_numpy("<i8").tobytes(),
            "block_vectors": _matrix(block["vector"], kind),
        }
        return pd.DataFrame([row])

    def ahead(other: Column) -> Column:
        return F.pmod(other - F.col("block_shard"), F.lit(shards))

    def meets(other: Column) -> Column:
        """A shard's blocks go to itself and the next half of the others, so each two shards meet once."""
        twice = ahead(other) * 2
        return (twice < shards) | ((twice == shards) & (F.col("block_shard") < other))

    queries = (
        rows.groupBy("size", "shard", "block")
        .applyInPandas(pack, "size int, block_shard bigint, block bigint, block_ids binary, block_copies binary, block_vectors binary")
        .withColumn("shard", F.explode(F.filter(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint")), meets)))
        .withColumn("turn", F.pmod(ahead(F.col("shard")) * blocks + F.col("block"), F.lit(turns)).cast("int"))
    )

    def look_up(graphs: pa.Table, blocks: pa.Table) -> pa.Table:
        found = []
        for graph in graphs.to_pylist():
            for n in range(blocks.num_rows):
                found.append(_links(graph | blocks.slice(n, 1).to_pylist()[0], threshold, kind))
        return pa.Table.from_batches(found, _LINKS)

    keys = ["size", "shard", "turn"]
    graphs, blocks_met = (side.repartition(tasks, *keys).groupBy(*keys) for side in (index, queries))
    return graphs.cogroup(blocks_met).applyInArrow(look_up, "vec_id bigint, n_links bigint, root bigint")


def label_near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row (vec_id, embedding).

    ``n_links`` counts the other rows at a cosine of ``threshold`` or more, equal vectors included;
    ``component_id`` is the smallest vec_id reachable over links. Vectors without a direction (null,
    empty, zero, or with a null or non-finite component) link with nothing, nor do vectors of
    different length with one another. Rows with a null vec_id are never linked. A vec_id stands for one
    document: what rows that share it are linked with counts for all of them. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    usable = rows.where(_comparable("vector") & F.col("vec_id").isNotNull())
    key = F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256)
    keyed = staged(usable.select("vec_id", key.alias("key"), "vector"), "vectors")
    groups = staged(
        keyed.groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    firsts = keyed.join(groups, (keyed["vec_id"] == groups["first_id"]) & (keyed["key"] == groups["key"]), "left_semi")
    distinct = firsts.dropDuplicates(["vec_id", "key"]).join(groups, "key").select("vec_id", "vector", "copies")
    found = staged(link_vectors(staged(distinct, "vectors-to-link"), threshold), "vector-links")
    joined = components(found.where("root < vec_id").select(F.col("vec_id").alias("high"), F.col("root").alias("low")))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    of_group = (
        groups.join(links, groups["first_id"] == links["vec_id"], "left")
        .join(joined, groups["first_id"] == joined["node"], "left")
        .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    )
    linked = keyed.select("vec_id", "key").join(of_group, "key").drop("key")
    alone = rows.where(~(_comparable("vector") & F.col("vec_id").isNotNull())).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings under root at a cosine of 0.95."""
    return label_near_vectors(read_parquet(spark, f"{root}/embeddings.parquet"))
