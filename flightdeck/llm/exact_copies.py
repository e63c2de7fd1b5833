"""Find exact copies of documents by sorting their content.

Sampled splitters divide the texts into ranges, each range is sorted (on disk where memory is
short), and equal texts end up next to each other, where whole texts are compared. Only a text that
holds a large share of all rows is cut into slices, which may lie in different ranges; they then
meet as one row each. There are so few of them that their result is sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.shared import documents, staged, whole_text

_PREFIX = 16
_SHARE = 4096  # a text with more than one in so many rows is cut into slices of that size
_LEAST = 100  # copies that always stay together


def _common_texts(docs: DataFrame) -> DataFrame:
    """Hashes of the texts to cut, fewer than ``_SHARE``, and their numbers of slices."""
    most = max(_LEAST, docs.count() / _SHARE)
    copies = docs.groupBy(F.xxhash64(whole_text()).alias("common")).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > most).select("common", F.ceil(F.col("copies") / most).alias("slices"))


def _best(column: str, keep_largest: bool) -> Column:
    return F.max(column) if keep_largest else F.min(column)


def _sorted_runs(docs: DataFrame, payload: list[Column], keep_largest: bool) -> DataFrame:
    """Sort by content and number the rows of every run of equal texts, the row to keep first."""
    order = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    ranges = ["first", "hash", "slice"]
    text = whole_text()
    rows = docs.select(
        F.substring(text, 1, _PREFIX).alias("first"),
        F.xxhash64(text).alias("hash"),
        text.alias("content"),
        F.col("doc_id").alias("id"),
        *payload,
    )
    common = F.broadcast(_common_texts(docs))
    sliced = rows.join(common, F.col("hash") == F.col("common"), "left").withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.coalesce("slices", F.lit(1)))
    )
    run = Window.partitionBy(*ranges, "content")
    return (
        sliced.repartitionByRange(*ranges)
        .sortWithinPartitions(*ranges, "content", order)
        .withColumn("place", F.row_number().over(run.orderBy(order)))
        .withColumn("run_size", F.count(F.lit(1)).over(run))
        .withColumn("run_keeps", _best("id", keep_largest).over(run))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("cut", F.col("slices").isNotNull())
        .drop(*ranges, "content", "common", "copies", "slices")
    )


def _with_whole_groups(rows: DataFrame, keep_largest: bool) -> DataFrame:
    """Add keep_id and group_size: those of a row's run, or of all slices of its text."""
    slices = rows.where("cut AND place = 1").groupBy(F.col("text_sha256").alias("sha")).agg(
        _best("run_keeps", keep_largest).alias("all_keep"), F.sum("run_size").alias("all_size")
    )
    return rows.join(F.broadcast(slices), F.col("cut") & (F.col("text_sha256") == F.col("sha")), "left").withColumns(
        {"keep_id": F.coalesce("all_keep", "run_keeps"), "group_size": F.coalesce("all_size", "run_size")}
    )


def _stays() -> Column:
    return F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)


def label_copies(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return every row's doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical; null counts as empty. The row with the smallest doc_id
    stays, or with the largest. A null doc_id stays only if its group has no other, and of rows
    repeated with one doc_id exactly one is kept. Other columns are ignored.
    """
    rows = staged(_sorted_runs(docs, [], keep_largest), "sorted-texts")
    return _with_whole_groups(rows, keep_largest).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", _stays().alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return one whole row of ``docs`` per distinct text, chosen as in ``label_copies``."""
    columns = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    first = staged(_sorted_runs(docs, [columns], keep_largest).where("place = 1"), "text-runs")
    return _with_whole_groups(first, keep_largest).where(_stays()).select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Label the copies among all documents under root; the largest doc_id stays."""
    return label_copies(documents(spark, root), keep_largest=True)
