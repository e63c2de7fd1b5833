"""Turn raw documents into encoded training data, stage by stage.

Each stage's result is written to the shared folder and read again by the next one, so lost executors
never cost more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm.exact_copies import drop_copies
from flightdeck.llm.fingerprints import drop_near_copies
from flightdeck.llm.mixing import apply_mix
from flightdeck.llm.pieces import encode_and_decode
from flightdeck.llm.shared import documents, staged, tokenizer_file
from flightdeck.llm.toxicity import drop_toxic
from flightdeck.sources.files import read_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model learnt from the labels under ``sf_dir`` calls toxic."""
    return drop_toxic(docs, read_parquet(spark, f"{sf_dir}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest doc_id."""
    return drop_copies(docs, keep_largest=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance text forms, languages and sources; documents of small ones may come twice."""
    return apply_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into pieces: the training data, with digests of the ids and of the decoded texts."""
    return encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"), keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
