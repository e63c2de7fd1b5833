"""Find the phrases that each language uses far more often than their parts would suggest.

Every run of words gets a Rabin-Karp fingerprint from prefix polynomials, computed for a whole batch of
texts at once. Tasks add up equal fingerprints before they are shuffled, each with a pointer to a
document that holds the phrase. A phrase can only be frequent if its parts are, so longer phrases are
counted only where a fixed-size bitmap knows both parts. Only frequent phrases are turned into text again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.shared import documents, staged, whole_text

_BLANKS, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_WORD = r"[^ \t.,;:!?\n-\r]+"
#: Odd multipliers of two independent polynomials modulo 2**64; the second tells collisions of the first apart.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_BLOCK_BYTES = 1 << 20
_HELD_PHRASES = 1 << 21
_MAP_BITS = 1 << 27
_SLOTS = 8
_LISTS = 64

_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_KIND = np.zeros(256, np.uint8)
_KIND[list(_BLANKS)], _KIND[list(_BREAKS)] = 1, 2


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Polynomial:
    """Fingerprints of any stretch of a sequence from the sums of its prefixes."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.grow(1 << 16)

    def grow(self, size: int) -> None:
        self.up, self.down = (
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64))]) for b in (self.base, self.inverse)
        )

    def spans(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The fingerprint of ``codes[start:end]`` for every start and end, wherever the stretch lies."""
        if len(codes) >= len(self.up):
            self.grow(2 * len(codes))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * self.up[: len(codes)])])
        return _mixed((sums[ends] - sums[starts]) * self.down[starts])


@dataclass
class Words:
    """The words of some texts: where they are, the text and the piece each belongs to, and their codes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray
    codes: list[np.ndarray]

    def phrases(self, size: int, seeds: np.ndarray, polynomials: list[Polynomial]) -> tuple[np.ndarray, list[np.ndarray]]:
        """First words of all runs of ``size`` words within a piece, and the runs' two fingerprints."""
        first = np.arange(max(0, len(self.starts) - size + 1))
        first = first[self.pieces[first] == self.pieces[first + size - 1]]
        seed = seeds[self.texts[first]]
        return first, [_mixed(p.spans(c, first, first + size) + seed) for p, c in zip(polynomials, self.codes)]

    def text(self, first: int, size: int) -> str:
        """The phrase in lower case, its words joined by single spaces."""
        words = zip(self.starts[first : first + size], self.ends[first : first + size])
        return b" ".join(self.data[start:end].tobytes() for start, end in words).lower().decode()


def read_words(texts: pa.Array, polynomials: list[Polynomial]) -> Iterator[Words]:
    """Split texts into words, some texts at a time; a text is never cut."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + _BLOCK_BYTES, "right")) - 1)
        data = everything[offsets[begin] : offsets[end]]
        limits = offsets[begin : end + 1] - offsets[begin]
        kinds = _KIND[data]
        inside = kinds == 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        bounds = limits[(limits > 0) & (limits < len(data))]
        opens[bounds], closes[bounds - 1] = inside[bounds], inside[bounds - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        broken = (kinds == 2).astype(np.int32)
        broken[bounds] += 1
        codes = _LOWER[data]
        yield Words(
            data,
            starts,
            ends,
            begin + np.searchsorted(limits, starts, "right") - 1,
            np.cumsum(broken)[starts],
            [p.spans(codes, starts, ends) for p in polynomials],
        )
        begin = end


def _lang_seeds(langs: pa.Array) -> np.ndarray:
    """A number per text that keeps equal phrases of different languages apart."""
    kinds = langs.dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in kinds.dictionary.to_pylist()], np.uint64)
    return seeds[kinds.indices.to_numpy()]


def _summed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row per pair of fingerprints among the phrases held: the number of uses and the first text."""
    prints, checks, rows = map(np.concatenate, zip(*held))
    order = np.argsort(prints, kind="stable")
    prints, checks, rows = prints[order], checks[order], rows[order]
    first = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])]))
    uses = np.diff(np.append(first, len(prints)))
    columns = [prints[first].view(np.int64), checks[first].view(np.int64), uses, rows[first]]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["print", "check", "uses", "row"])


def _count_uses(texts: DataFrame, size: int, known: np.ndarray | None) -> DataFrame:
    """Uses of all phrases of ``size`` words whose shorter parts are all ``known`` to be frequent."""
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomials, held, waiting = [Polynomial(b) for b in _BASES], [], 0
        for batch in batches:
            seeds, rows = _lang_seeds(batch.column("lang")), batch.column("row").to_numpy()
            for words in read_words(batch.column("text"), polynomials):
                first, (prints, checks) = words.phrases(size, seeds, polynomials)
                if shared is not None:
                    shorter, (parts, _) = words.phrases(size - 1, seeds, polynomials)
                    frequent = np.zeros(len(words.starts), bool)
                    frequent[shorter] = _in_map(shared.value, parts)
                    likely = frequent[first] & frequent[first + 1]
                    first, prints, checks = first[likely], prints[likely], checks[likely]
                if len(first):
                    held.append((prints, checks, rows[words.texts[first]]))
                    waiting += len(first)
                if waiting > _HELD_PHRASES:
                    yield _summed(held)
                    held, waiting = [], 0
        if held:
            yield _summed(held)

    return texts.mapInArrow(count, "print long, check long, uses long, row long")


def _frequent_map(frequent: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for every fingerprint; it never misses one."""
    bit = F.pmod("print", F.lit(_MAP_BITS)) + 1
    parts = frequent.groupBy((F.bitmap_bucket_number(bit) - 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bits = np.zeros(_MAP_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits[row.part * 4096 : row.part * 4096 + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def _in_map(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints.view(np.int64) % _MAP_BITS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _written_out(texts: DataFrame, frequent: DataFrame, max_words: int) -> DataFrame:
    """Turn frequent fingerprints into phrases, read from the texts that their pointers name."""
    wanted = frequent.groupBy("row").agg(F.collect_list(F.struct("print", "check", "uses", "size")).alias("wanted"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomials = [Polynomial(b) for b in _BASES]
        for batch in batches:
            langs, seeds = batch.column("lang").to_pylist(), _lang_seeds(batch.column("lang"))
            lists = batch.column("wanted")
            ends = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
            print_, check, uses, sizes = (c.to_numpy() for c in lists.flatten().flatten())
            owners = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            for words in read_words(batch.column("text"), polynomials):
                found = []
                for size in range(1, max_words + 1):
                    first, (prints, checks) = words.phrases(size, seeds, polynomials)
                    order = np.lexsort((checks, prints, words.texts[first]))
                    keys = np.rec.fromarrays([words.texts[first][order], prints[order], checks[order]])
                    own = np.flatnonzero((sizes == size) & np.isin(owners, words.texts[first]))
                    asked = np.rec.fromarrays([owners[own], print_[own].view(np.uint64), check[own].view(np.uint64)], dtype=keys.dtype)
                    for n, at in zip(own, np.searchsorted(keys, asked)):
                        found.append((langs[owners[n]], words.text(int(first[order[at]]), size), size, int(uses[n])))
                if found:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["lang", "phrase", "size", "uses"])

    return texts.join(wanted, "row").select("lang", "text", "wanted").mapInArrow(
        write, "lang string, phrase string, size long, uses long"
    )


def frequent_phrases(texts: DataFrame, max_words: int, least_uses: int) -> DataFrame:
    """All phrases of up to ``max_words`` words used at least ``least_uses`` times: lang, phrase, size, uses.

    ``texts`` has the columns row (unique), lang and text, and is read several times.
    """
    levels, known = [], None
    for size in range(1, max_words + 1):
        summed = _count_uses(texts, size, known).groupBy("print", "check").agg(F.sum("uses").alias("uses"), F.min("row").alias("row"))
        levels.append(staged(summed.where(F.col("uses") >= least_uses), f"frequent-{size}").withColumn("size", F.lit(size)))
        known = _frequent_map(levels[-1]) if size < max_words else None
    return _written_out(texts, reduce(DataFrame.unionByName, levels), max_words)


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _with_cuts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Cut every candidate in two where that gives the lowest score, and add the uses of both parts.

    Very common words are part of very many candidates, so both sides are spread over slots.
    """
    slot = F.pmod(F.xxhash64("phrase"), F.lit(_SLOTS)).cast("int").alias("slot")
    cuts = candidates.select("*", slot, F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("k")).withColumns(
        {"first": _part(1, F.col("k")), "rest": _part(F.col("k") + 1, F.col("size").cast("int"))}
    )
    slots = F.explode(F.sequence(F.lit(0), F.lit(_SLOTS - 1))).alias("slot")
    for name, uses in (("first", "l"), ("rest", "r")):
        parts = phrases.select("lang", F.col("phrase").alias(name), F.col("uses").alias(uses), slots)
        cuts = cuts.join(parts, ["lang", name, "slot"])
    whole = lambda c: f"CAST({c} AS DECIMAL(15, 0))"
    score = F.expr(f"CAST(1000000 AS DECIMAL(7, 0)) * {whole('a')} * {whole('a')} div ({whole('l')} * {whole('r')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(lowest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, max_words: int = 3, least_uses: int = 10, inside_percent: int = 50, most: int = 2000) -> DataFrame:
    """Return each language's ``most`` best phrases: lang, rank, phrase, a, l, r, n and score.

    Words are divided by spaces and tabs, and no phrase crosses ``.,;:!?`` or a line end; A-Z count as
    a-z. ``a``, ``l`` and ``r`` are the uses of the phrase and of its two parts, ``n`` all words of the
    language. The score is a million times a * a / (l * r), rounded down, at the cut where it is lowest.
    A phrase is left out if a longer one around it has ``inside_percent`` of its uses. Null texts are
    empty, a null lang is ``und``, and every row counts, repeated ones too. Other columns are ignored.
    """
    lang = F.coalesce("lang", F.lit("und")).alias("lang")
    texts = staged(docs.select(F.monotonically_increasing_id().alias("row"), lang, whole_text().alias("text")), "phrase-texts")
    totals = texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(_WORD)).cast("long")).alias("n"))
    phrases = staged(frequent_phrases(texts, max_words, least_uses), "phrases")
    candidates = phrases.where("size > 1").withColumnRenamed("uses", "a")
    size = F.col("size").cast("int")
    parts = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _part(i, n)))
    )
    around = candidates.where("size > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = candidates.join(around, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {inside_percent} * a")
    best, order = _with_cuts(free.drop("longer"), phrases), [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for group in ([F.pmod(F.xxhash64("phrase"), F.lit(_LISTS))], []):  # the best of each part first, then those of all
        ranks = F.row_number().over(Window.partitionBy("lang", *group).orderBy(*order))
        best = best.withColumn("rank", ranks).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of every language among the documents under root."""
    return mine_phrases(documents(spark, root))
