"""Helpers that several text operators need: staging, word splitting and a bounded word memo."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.sources.files import read_parquet
from flightdeck.sources.lake import new_run_folder

#: Characters with the Unicode property White_Space, and U+2581, which stands for a space in pieces.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\u2581"
_OTHER_SPACE = re.compile(f"[{SPACES.replace(' ', '')}]")
_UNEVEN = re.compile(f" [{SPACES}]|[{SPACES}] |^ | $")
_LONE_SPACE = re.compile(f"(?<=[^{SPACES}]) (?=[^{SPACES}])")
_LONGEST_KEPT = 64


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    folder = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return read_parquet(frame.sparkSession, folder)


def numbered(frame: DataFrame, label: str) -> DataFrame:
    """Stage whole rows as (number, row), so that a few columns can be judged apart from the rest."""
    return staged(frame.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), label)


def without(rows: DataFrame, rejected: DataFrame, label: str) -> DataFrame:
    """The ``numbered`` rows whose number is not in ``rejected``, whole and unchanged.

    The rejected numbers are staged first, so Spark knows their size when it chooses the join.
    """
    return rows.join(staged(rejected.select("number"), label), "number", "left_anti").select("row.*")


def documents(spark, root: str) -> DataFrame:
    """The documents table under root."""
    return read_parquet(spark, f"{root}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_at_lone_spaces(text: str) -> list[str]:
    """Split at spaces that stand alone between two characters that are not white space.

    Tokenizers always start a new word there, so the parts can be encoded one by one: every part
    after the first is encoded with its space in front. Longer white space stays inside a part.
    """
    uneven = "  " in text or text[:1] == " " or text[-1:] == " "
    if uneven or (_OTHER_SPACE.search(text) and _UNEVEN.search(text)):
        return _LONE_SPACE.split(text)
    return text.split(" ")


def has_new_characters(text: str) -> bool:
    """Whether Python's Unicode tables lack a character, so that others may class it differently."""
    return not text.isascii() and "Cn" in map(unicodedata.category, text)


class WordMemo(dict):
    """Results by word, computed at first use and forgotten together once there are ``limit``.

    Words repeat so often that most lookups are hits. The limit bounds a worker's memory and never
    changes a result. Very long words are not kept.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value
