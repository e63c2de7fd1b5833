"""Rank documents for search texts by the terms they share, with whole groups of documents ruled out at once.

An index keeps each document's length and its uses of the terms that any search text has. A block of
documents gets one bitmap per term, and an item's bitmaps side by side give each document's mask of
matched terms. All documents of a mask share an upper bound for their score. Masks are scored from the
highest bound down, until the best documents found cannot be beaten any more.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.shared import documents, staged, whole_text
from flightdeck.sources.files import read_parquet

_TERM = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SCALE, _SATURATION, _LENGTH_PERCENT = 1_000_000_000, 12, 25
_ITEM_TERMS = 1_000_000
_MASKS_AT_ONCE = 64


def terms_of(text: str | None) -> list[str]:
    """Runs of letters and digits of any script; only A-Z are lower-cased."""
    return _TERM.findall((text or "").translate(_LOWER))


def index_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return doc_id, its number of terms n, and the places in ``vocabulary`` and uses of those it has."""
    shared = docs.sparkSession.sparkContext.broadcast({term: n for n, term in enumerate(vocabulary)})

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            sizes, terms, uses = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                sizes.append(len(found))
                known = Counter(place for place in map(places.get, found) if place is not None)
                terms.append(list(known))
                uses.append(list(known.values()))
            columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "terms", "uses"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        index, "doc_id long, n long, terms array<int>, uses array<long>"
    )


class Block:
    """Some documents' uses of terms, by term, each with what a point of the term's weight adds to the score."""

    def __init__(self, rows: pa.RecordBatch, all_docs: int, all_terms: int):
        lists = rows.column("terms")
        terms, uses = lists.flatten().to_numpy(), rows.column("uses").flatten().to_numpy()
        owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        norm = 100 - _LENGTH_PERCENT + (_LENGTH_PERCENT * rows.column("n").to_numpy() * all_docs) // all_terms
        order = np.argsort(terms, kind="stable")
        self.ids, self.terms, self.owners = rows.column("doc_id").to_numpy(), terms[order], owners[order]
        self.gains = ((_SCALE * uses) // (1000 * uses + _SATURATION * norm[owners]))[order]

    def _scores(self, docs: np.ndarray, found: list[tuple[slice, int]]) -> np.ndarray:
        """The scores of some documents, whose places are in ascending order."""
        scores = np.zeros(len(docs), np.int64)
        for at, weight in found:
            place = np.searchsorted(self.owners[at], docs)
            place[place == at.stop - at.start] = 0
            scores += np.where(self.owners[at][place] == docs, weight * self.gains[at][place], 0)
        return scores

    def add_best(self, best: list[tuple[int, int]], weights: dict[int, int], most: int) -> list[tuple[int, int]]:
        """Merge this block's best documents for an item into the (-score, doc_id) pairs found so far."""
        found = [(slice(*np.searchsorted(self.terms, [term, term + 1])), weight) for term, weight in weights.items() if weight > 0]
        found = [(at, weight) for at, weight in found if at.start < at.stop]
        if not found:
            return best
        present = np.zeros((len(found), len(self.ids)), bool)
        for bitmap, (at, _) in zip(present, found):
            bitmap[self.owners[at]] = True
        matched = np.flatnonzero(present.any(0))
        packed = np.ascontiguousarray(np.packbits(present[:, matched], axis=0).T)
        masks, groups = np.unique(packed.view(f"V{packed.shape[1]}").ravel(), return_inverse=True)
        terms = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(found))
        bounds = terms.astype(np.int64) @ np.array([weight * self.gains[at].max() for at, weight in found])
        order = np.argsort(-bounds, kind="stable")
        turn = np.empty(len(masks), np.int64)
        turn[order] = np.arange(len(masks))
        turns = turn[groups]
        for start in range(0, len(masks), _MASKS_AT_ONCE):
            if len(best) >= most and bounds[order[start]] < -best[-1][0]:
                break
            docs = matched[(turns >= start) & (turns < start + _MASKS_AT_ONCE)]
            hits = zip((-self._scores(docs, found)).tolist(), self.ids[docs].tolist())
            best = heapq.nsmallest(most, [*best, *(hit for hit in hits if hit[0] < 0)])
        return best


def _blocks_of(items: DataFrame) -> Iterator[list[tuple[int | None, list[str]]]]:
    """The items' ids and terms, as many at a time as a worker can hold."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((row.item_id, terms_of(row.text)))
        size += len(block[-1][1]) + 1
        if size > _ITEM_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _ranked(docs: DataFrame, items: list[tuple[int | None, list[str]]], most: int) -> DataFrame:
    """Every item's best documents within each task, by the item's place."""
    vocabulary = sorted({term for _, terms in items for term in terms})
    index = staged(index_terms(docs, vocabulary), "term-index")
    totals = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = dict(map(tuple, index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()))
    weight = {t: math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1))) for t, df in holders.items()}
    places = {term: n for n, term in enumerate(vocabulary)}
    weights = [{t: uses * weight[t] for t, uses in Counter(map(places.get, terms)).items() if t in weight} for _, terms in items]
    shared = docs.sparkSession.sparkContext.broadcast((totals[0], totals[1], weights))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_docs, all_terms, weights = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in weights]
        for batch in batches:
            if all_terms:
                block = Block(batch, all_docs, all_terms)
                best = [block.add_best(hits, w, most) for hits, w in zip(best, weights)]
        rows = [(item, doc_id, -score) for item, hits in enumerate(best) for score, doc_id in hits]
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["item", "doc_id", "score"])

    return index.where("doc_id IS NOT NULL").mapInArrow(rank, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """Return item_id, rank, doc_id and score of each item's ``most`` best documents with a score above 0.

    A term counts more the fewer documents have it and the shorter the document, and each further use
    adds less (BM25 in whole numbers). Equal scores are ranked by doc_id. Every row of ``items`` is
    searched for by itself, also if its item_id is null or repeated. Null texts have no terms. Documents
    with a null doc_id count for the weights but are not returned; repeated rows each take a rank.
    """
    spark, found = docs.sparkSession, []
    for block in _blocks_of(items):
        ids = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], "item long, item_id long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = _ranked(docs, block, most).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        found.append(best.join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """The documents under root that fit each benchmark item best."""
    return search(documents(spark, root), read_parquet(spark, f"{root}/benchmark.parquet"))
