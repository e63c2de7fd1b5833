"""Link documents whose SimHash fingerprints differ in few bits, with vantage-point trees.

Two fingerprints within three bits agree in their upper or their lower half up to one bit. Each half
therefore has its own tree, searched with radius one. A level of a tree splits by the Hamming
distance to a vantage point. A fingerprint lives in one leaf, and by the triangle inequality its
partners can only live there or, where its distance lies at a split, across it. So it also visits
those leaves. Depth follows the number of fingerprints, so a leaf keeps its size as data grow.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightdeck.llm.components import components
from flightdeck.llm.shared import documents, numbered, staged, whole_text, without

SEED = 42
_LEAF_SIZE = 1024
_HALF_BITS = 32
_BLOCK = 1 << 22


def simhash(text: str, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included.

    A-Z are lower-cased; ASCII white space separates words. A text of fewer words is one shingle; a
    text without words has fingerprint zero. A bit is set if over half of the shingles' hashes set it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    digest, totals = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, count, 8192):  # bounds the memory of very long texts
        block = words[start : min(start + 8192, count) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(min(shingle_words, len(words))))))
        hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(totals * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``bits``, the fingerprint of every row's whole text as a signed 64-bit integer, to the columns ``keep``."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(bits.view(np.int64))], [*keep, "bits"])

    schema = StructType([*docs.select(*keep).schema.fields, StructField("bits", LongType())])
    return docs.select(*keep, whole_text().alias("text")).mapInArrow(compute, schema)


def _sides(half: Column, level: int, point: int, visiting: bool) -> Column:
    """The side or sides of a split to go to, each as this level's bit of the leaf number."""
    distance = F.bit_count(half.bitwiseXOR(F.lit(point)))
    near, far, middle = F.lit(0).cast("bigint"), F.lit(1 << level).cast("bigint"), _HALF_BITS // 2
    home = F.when(distance <= middle, F.array(near)).otherwise(F.array(far))
    return F.when(distance.isin(middle, middle + 1), F.array(near, far)).otherwise(home) if visiting else home


def _with_sides(leaves: Column, sides: Column) -> Column:
    return F.flatten(F.transform(leaves, lambda leaf: F.transform(sides, lambda side: leaf + side)))


def _in_leaves(points: DataFrame, tree: int, levels: int, visiting: bool) -> DataFrame:
    """Rows of ``points`` with the number of their own leaf, or of all leaves they have to visit."""
    vantage = random.Random(SEED + tree)
    half = F.shiftrightunsigned("bits", _HALF_BITS * tree).bitwiseAND(F.lit(0xFFFFFFFF))
    leaves = F.array(F.lit(tree).cast("bigint") * F.lit(1 << 60))
    for level in range(levels):
        sides = _sides(half, level, vantage.getrandbits(_HALF_BITS), visiting)
        leaves = _with_sides(leaves, sides)
    return points.select(F.explode(leaves).alias("leaf"), "bits", "doc_id", F.lit(visiting).alias("visiting"))


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give both ends of every link, and all that share their labels, the smaller label."""
    while True:
        low = np.minimum(labels[left], labels[right])
        if (labels[left] == low).all() and (labels[right] == low).all():
            return labels
        np.minimum.at(labels, labels[left], low)
        np.minimum.at(labels, labels[right], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _leaf_links(leaf: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Compare a leaf's own fingerprints with all that visit it; return a forest of the links."""
    leaf = leaf.sort_values(["doc_id", "visiting"])
    bits, ids = leaf["bits"].to_numpy().view(np.uint64), leaf["doc_id"].to_numpy()
    own, labels = np.flatnonzero(~leaf["visiting"].to_numpy()), np.arange(len(leaf))
    step = max(1, _BLOCK // max(1, len(bits)))
    for start in range(0, len(own), step):
        rows = own[start : start + step]
        left, right = np.nonzero(np.bitwise_count(bits[rows, None] ^ bits[None, :]) <= max_bits)
        labels = join_labels(labels, rows[left], right)
    high, low = ids, ids[labels]
    linked = high > low
    return pd.DataFrame({"high": high[linked], "low": low[linked]}).drop_duplicates()


def link_fingerprints(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Return links (high, low) that join all of ``points`` within ``max_bits`` of each other.

    ``points`` has one row (doc_id, bits) per distinct fingerprint. ``max_bits`` is 3 at most: the
    trees search each half with radius one.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    levels = max(0, math.ceil(math.log2(max(1, points.count() / _LEAF_SIZE))))
    placed = [_in_leaves(points, tree, levels, visiting) for tree in (0, 1) for visiting in (False, True)]
    leaves = placed[0].union(placed[1]).union(placed[2]).union(placed[3])
    return leaves.groupBy("leaf").applyInPandas(lambda leaf: _leaf_links(leaf, max_bits), "high bigint, low bigint")


def _components_of_bits(rows: DataFrame, max_bits: int) -> DataFrame:
    """Return (bits, component_id) for every fingerprint of ``rows``, by their doc_id and bits.

    Fingerprints are linked, not doc_ids, so different texts with one doc_id join no groups.
    """
    points = staged(rows.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    joined = components(link_fingerprints(points.dropna().select(F.col("bits").alias("doc_id"), "bits"), max_bits))
    grouped = points.join(joined, points["bits"] == joined["node"], "left").select(
        "bits", "doc_id", F.coalesce("component_id", "bits").alias("group")
    )
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.select("bits", "group").join(least, "group").select("bits", "component_id")


def label_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits) and component_id for every row.

    ``component_id`` is the smallest doc_id that can be reached over links, the row's own included.
    Texts without words share fingerprint zero and are linked like any others. Rows with a null
    doc_id get a fingerprint but start no link; they take the component of their fingerprint, null if
    no other row has it. Other columns are ignored.
    """
    rows = staged(fingerprints(docs, shingle_words), "fingerprints")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(_components_of_bits(rows, max_bits), "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the row with the smallest doc_id of every group of near copies, whole and unchanged.

    Rows with a null doc_id stay. Repeated rows with one doc_id stay or go together; different texts with
    one doc_id are judged each by itself.
    """
    rows = numbered(docs, "fingerprinted-rows")
    prints = staged(fingerprints(rows.select("number", "row.doc_id", "row.text"), shingle_words, ("number", "doc_id")), "fingerprints")
    beaten = prints.join(_components_of_bits(prints, max_bits), "bits").where("doc_id > component_id")
    return without(rows, beaten, "near-copies")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Label the near copies among all documents under root."""
    return label_near_copies(documents(spark, root))
