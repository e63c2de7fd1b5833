"""Encode texts into the pieces of a sentencepiece BPE model, and decode them again.

The ids equal the library's own, but are found by backtracking over longest matches (see
``merge_tables``), and only once for each repeated word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm.merge_tables import Backtracker
from flightdeck.llm.shared import (
    WordMemo,
    documents,
    split_at_lone_spaces,
    tokenizer_file,
    whole_text,
)

SPACE = "▁"


class PieceEncoder:
    """The ids a BPE model with byte fallback, dummy prefix and no normalization gives a text."""

    def __init__(self, model: str):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model)
        plain = [i for i in range(len(lib)) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        pieces = {lib.id_to_piece(i): i for i in plain}
        scores = {p: -lib.get_score(i) for p, i in pieces.items()}
        self.bytes = {lib.id_to_piece(i): i for i in range(len(lib)) if lib.is_byte(i)}
        self.backtracker = Backtracker(pieces, lambda a, b: scores.get(a + b))
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        self.end_id = lib.eos_id()
        self.by_run = WordMemo(self._run, 100_000)
        self.by_part = WordMemo(lambda part: self._part(SPACE + part.replace(" ", SPACE)), 350_000)

    def _run(self, run: str) -> tuple[int, ...]:
        entries = self.backtracker.encode(run)
        if entries is None:  # a single character outside the vocabulary
            return tuple(self.bytes[f"<0x{b:02X}>"] for b in run.encode())
        return tuple(map(self.backtracker.ids.__getitem__, entries))

    def _part(self, part: str) -> tuple[int, ...]:
        """Split between characters that are neighbours in no piece, then encode each run."""
        cuts = [i for i in range(1, len(part)) if part[i - 1 : i + 1] not in self.joined]
        runs = (part[a:b] for a, b in zip([0, *cuts], [*cuts, len(part)]))
        return tuple(chain.from_iterable(map(self.by_run.__getitem__, runs)))

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` with the end id last; an empty text has the end id alone."""
        parts = split_at_lone_spaces(text) if text else []
        return [*chain.from_iterable(map(self.by_part.__getitem__, parts)), self.end_id]


@lru_cache(maxsize=1)
def _encoder(model: str) -> PieceEncoder:
    return PieceEncoder(model)


Batches = Iterable[pa.RecordBatch]


def _encoding(model: str) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = pa.array([encoder.encode(t.as_py()) for t in rows.column("text")], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])

    return encode


def _decoding(model: str, names: list[str]) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        library = _encoder(model).library
        decimal = [str(i) for i in range(len(library))]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for value in batch.column("ids"):
                ids = value.values.to_numpy().tolist()
                counts.append(len(ids))
                of_ids.append(sha(" ".join(map(decimal.__getitem__, ids))))
                of_text.append(sha(library.decode(ids)))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text), batch.column("ids")]
            yield pa.RecordBatch.from_arrays(columns[: len(names)], names)

    return decode


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Return (doc_id, ids) for every row, in any order; null texts count as empty.

    Repeated rows and null doc_ids are encoded like any other; other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(_encoding(model), f"doc_id {kind}, ids array<int>")


def encode_and_decode(docs: DataFrame, model: str, keep_ids: bool = False) -> DataFrame:
    """Encode every row as ``encode_pieces`` does and decode the ids again, in the same worker.

    Returns doc_id, n_tokens, ``ids_sha256`` over the decimal ids joined by one space, ``decoded_sha256``
    over the decoded text in UTF-8, and the ids themselves if asked for.
    """
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if keep_ids else "")
    encode, decode = _encoding(model), _decoding(model, [column.split()[0] for column in schema.split(", ")])
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(lambda batches: decode(encode(batches)), schema)


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents under root."""
    return encode_and_decode(documents(spark, root), tokenizer_file("piece_bpe_32k.model"))
