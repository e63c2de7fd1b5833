"""Write token ids as Parquet that training jobs can read selectively.

Every document becomes one row with its ids in a list column. Rows are in document order over the
whole table, ids are dictionary-encoded, row groups and pages are small, and the page index lets a
reader of a few documents, or of the counts alone, skip everything else.
"""

from __future__ import annotations

import array
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.shared import (
    WordMemo,
    documents,
    has_new_characters,
    split_at_lone_spaces,
    tokenizer_file,
    whole_text,
)
from flightdeck.sources.files import read_parquet
from flightdeck.sources.lake import new_run_folder

#: The published split pattern of this family of byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PARQUET_LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "v2",  # delta encoding wherever the dictionary does not pay
}


class ByteLevelEncoder:
    """Encode whole texts as the tokenizers library does, asking it only once per repeated word."""

    def __init__(self, vocabulary: str):
        import tokenizers

        self.library = tokenizers.Tokenizer.from_file(vocabulary)
        self.model = self.library.model
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.letters = self._byte_letters()
        self.space = chr(self.letters[ord(" ")])
        self.words = regex.compile(WORDS)
        self.by_word = WordMemo(self._word)
        self.by_part = WordMemo(self._part)

    @staticmethod
    def _byte_letters() -> dict[int, int]:
        """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = (b for b in range(256) if b not in printable)
        return {b: 0x100 + n for n, b in enumerate(others)}

    def _word(self, word: str) -> bytes:
        return self._ids(word.encode().decode("latin-1").translate(self.letters))

    def _ids(self, letters: str) -> bytes:
        return array.array("i", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _part(self, part: str) -> bytes:
        if part.isalpha():  # in ASCII only the space in front is not written as itself
            return self._ids(self.space + part) if part.isascii() else self._word(" " + part)
        if part[:-1].isalpha() and part[-1] in ".,;:!?":
            return self.by_part[part[:-1]] + self.by_word[part[-1]]
        if has_new_characters(part):
            return self._whole(" " + part)
        return b"".join(map(self.by_word.__getitem__, self.words.findall(" " + part)))

    def _whole(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return array.array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers in this machine's byte order."""
        if any(s in text for s in self.special):
            return self._whole(text)
        first, *rest = split_at_lone_spaces(text)
        start = self._whole(first) if has_new_characters(first) else b"".join(map(self._word, self.words.findall(first)))
        return start + b"".join(map(self.by_part.__getitem__, rest))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(vocabulary)


def _int_lists(values: list[bytes]) -> pa.Array:
    """Ids held as bytes, as one Arrow list column, without a Python object for each id."""
    offsets = array.array("i", [0])
    for v in values:
        offsets.append(offsets[-1] + len(v) // 4)
    ids = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(values))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` and write the ids to ``path`` in ascending doc_id order.

    Columns written: ``part`` (number of the file's range of documents), ``doc_id``, ``n_tokens``,
    ``tokens`` (with ``end_id`` last) and ``before`` (tokens of the part's earlier documents).
    Null texts count as empty and get the end id alone. Null doc_ids come first. Rows that share a
    doc_id are all written, in the order of their text hash. Other columns of ``docs`` are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, before = _encoder(vocabulary), array.array("i", [end_id]).tobytes(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [encoder.encode(t.as_py()) + end for t in rows.column("text")]
                counts = [len(x) // 4 for x in ids]
                starts = []
                for n in counts:
                    starts.append(before)
                    before += n
                yield pa.RecordBatch.from_arrays(
                    [rows.column("part"), rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(starts, pa.int64()), _int_lists(ids)],
                    ["part", "doc_id", "n_tokens", "before", "tokens"],
                )

    ordered = (
        docs.select("doc_id", whole_text().alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
    )
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"part int, doc_id {kind}, n_tokens bigint, before bigint, tokens array<int>"
    ordered.mapInArrow(encode, schema).write.options(**PARQUET_LAYOUT).parquet(path)


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """Per document, how many tokens all documents before it hold; reads no token column."""
    counts = read_parquet(spark, path).select("part", "doc_id", "n_tokens", "before")
    return counts.join(F.broadcast(_part_starts(counts)), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens"
    )


def _part_starts(counts: DataFrame) -> DataFrame:
    """One row per written part, so as small as the list of files."""
    parts = counts.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))


def read_tokens(spark: SparkSession, path: str, first_doc: int, last_doc: int) -> DataFrame:
    """The ids of the documents from ``first_doc`` to ``last_doc``; other row groups are skipped."""
    chosen = read_parquet(spark, path).where(F.col("doc_id").between(first_doc, last_doc))
    return chosen.select("doc_id", "tokens")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read every id back and return each document's place, count and checksum.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            raw = memoryview(lists.values.to_numpy(zero_copy_only=True).astype("<i4", copy=False)).cast("B")
            ends = lists.offsets.to_pylist()
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), batch.column("before"), pa.array([b - a for a, b in zip(ends, ends[1:])], pa.int64()), pa.array(sums, pa.int64())],
                ["part", "doc_id", "before", "n_tokens", "ids_crc32"],
            )

    stored = read_parquet(spark, path)
    kind = dict(stored.dtypes)["doc_id"]
    schema = f"part int, doc_id {kind}, before bigint, n_tokens bigint, ids_crc32 bigint"
    read = stored.select("part", "doc_id", "before", "tokens").mapInArrow(digest, schema)
    starts = _part_starts(stored.select("part", "n_tokens"))
    return read.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents under root, read them back and return the digests."""
    path = new_run_folder(spark, "token-files")
    write_token_files(documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"))
    return token_digests(spark, path)
