"""Exact token counts at every prefix of a text, without encoding it again.

A table per word holds, for each of its prefixes, the last vocabulary entry of the prefix's own
encoding and the number of entries. A longer prefix ends in the one entry that agrees with the entry
before it, so each table grows by one lookup per character (dynamic programming).
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.merge_tables import Backtracker
from flightdeck.llm.shared import (
    WordMemo,
    documents,
    has_new_characters,
    split_at_lone_spaces,
    tokenizer_file,
    whole_text,
)
from flightdeck.llm.token_files import ByteLevelEncoder

#: Stands for the vocabulary's end-of-word mark, as a single character that no word holds.
END = "\ue000"
#: The vocabulary's split pattern; white space between the matches is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class PrefixCounter:
    """Token counts for a lower-casing BPE vocabulary whose words carry an end mark."""

    def __init__(self, vocabulary: str):
        import tokenizers

        with open(vocabulary, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.library = tokenizers.Tokenizer.from_file(vocabulary)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        mark = model["end_of_word_suffix"]
        inner = lambda entry: entry.removesuffix(mark) + END if entry.endswith(mark) else entry
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        ranks = {(inner(a), inner(b)): n for n, (a, b) in enumerate(merges)}
        entries = {inner(e): i for e, i in model["vocab"].items() if e not in self.special}
        symbols = lambda text: [*text[:-2], text[-2:]] if text[-1] == END else list(text)
        self.backtracker = Backtracker(entries, lambda a, b: ranks.get((a, b)), symbols)
        self.letters = ByteLevelEncoder._byte_letters()
        self.words = regex.compile(WORDS)
        self.by_word = WordMemo(lambda word: self.word_prefixes(word)[-1], 500_000)
        self.by_part = WordMemo(self._part, 900_000)

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of each prefix of one word, each counted as a word of its own."""
        letters = word.encode().decode("latin-1").translate(self.letters)
        n, entries, agree = len(letters), self.backtracker.ids, self.backtracker.agree
        ending: list[list[str]] = [[] for _ in range(n + 1)]
        for end, entry in self.backtracker.matches.iter(letters):
            ending[end + 1].append(entry)
        last, count, closed = [""] * (n + 1), [0] * (n + 1), []
        for i in range(1, n + 1):
            for entry in ending[i]:
                before = i - len(entry)
                if not before or agree(last[before], entry):
                    last[i], count[i] = entry, count[before] + 1
                    break
            for before in range(i):
                entry = letters[before:i] + END
                if entry in entries and (not before or agree(last[before], entry)):
                    closed.append(count[before] + 1)
                    break
        ends, size = [], 0
        for c in word:
            size += len(c.encode())
            ends.append(closed[size - 1])
        return ends

    @staticmethod
    def normal(text: str) -> str:
        """Composed characters, each lower-cased by itself."""
        text = unicodedata.normalize("NFC", text)
        return "".join(map(str.lower, text)) if "Σ" in text else text.lower()

    def _whole(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> int:
        if has_new_characters(part):
            return self._whole(part)
        return sum(map(self.by_word.__getitem__, self.words.findall(self.normal(part))))

    def total(self, text: str) -> int:
        """How many tokens the whole text has."""
        if any(s in text for s in self.special):
            return self._whole(text)
        return sum(map(self.by_part.__getitem__, split_at_lone_spaces(text)))

    def prefixes(self, text: str) -> list[int]:
        """For each length from 1 on, how many tokens the text's prefix of that length has."""
        if any(s in text for s in self.special):
            return [self.total(text[:i]) for i in range(1, len(text) + 1)]
        counts, before = [], 0
        for n, part in enumerate(split_at_lone_spaces(text)):
            if n:
                counts.append(before)
            own = self._part_prefixes(part)
            counts += [before + x for x in own]
            before += own[-1] if own else 0
        return counts

    def _part_prefixes(self, part: str) -> list[int]:
        normal = self.normal(part)
        if "'" in part or len(normal) != len(part) or not part.isalnum():
            return [self._part(part[:i]) for i in range(1, len(part) + 1)]
        counts, before = [], 0
        for word in self.words.findall(normal):
            own = self.word_prefixes(word)
            counts += [before + x for x in own]
            before += own[-1]
        return counts


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def _with_counts(docs: DataFrame, vocabulary: str, name: str, kind: str, of) -> DataFrame:
    arrow = pa.int64() if kind == "bigint" else pa.list_(pa.int32())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            found = pa.array([of(counter, t.as_py()) for t in batch.column("text")], arrow)
            size = pa.compute.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, found], ["doc_id", "n_bytes", name])

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes bigint, {name} {kind}")


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Size in UTF-8 bytes and tokens of every whole text, and whether it has more than ``limit``.

    Null texts count as empty (no tokens). Every row gives a row; other columns are ignored.
    """
    counts = _with_counts(docs, vocabulary, "n_tokens", "bigint", PrefixCounter.total)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def prefix_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Store this to answer budget questions: ``counts[i]`` is the exact count of the first i+1 characters."""
    return _with_counts(docs, vocabulary, "counts", "array<int>", PrefixCounter.prefixes)


def longest_prefix(counts: DataFrame, budget: int) -> DataFrame:
    """From ``prefix_counts``, the length of each text's longest prefix of at most ``budget`` tokens."""
    fits = F.array_position(F.reverse(F.transform("counts", lambda n: n <= budget)), True)
    length = F.when(fits > 0, F.size("counts") - fits + 1).otherwise(0)
    return counts.select("doc_id", length.cast("int").alias("n_chars"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under root against a context of 2,048 tokens."""
    return count_tokens(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
