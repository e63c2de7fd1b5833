"""Judge urls against a list of host and path rules held as a sorted digest array.

A rule file holds the 64-bit hashes of its rules in ascending order, then the rules themselves.
Workers map the file into memory, look up all candidate rules of a batch of urls by one vectorised
binary search, and compare the stored text, so that hash collisions decide nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sources.files import read_parquet
from flightdeck.sources.lake import new_run_folder

SEED = 42  # Spark's xxhash64 uses it too
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _write_file(spark: SparkSession, path: str, keys: list[int], rules: list[bytes]) -> None:
    """Layout: rule count, sorted keys, ends of the rules, rules."""
    body = [np.array([len(keys)], "<i8"), np.array(keys, "<i8"), np.cumsum([len(r) for r in rules], dtype="<i8")]
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    for part in (*(x.tobytes() for x in body), b"".join(rules)):
        stream.write(bytearray(part))
    stream.close()


def write_rule_files(rules: DataFrame, rules_per_file: int = 1_000_000) -> list[str]:
    """Write (host, path, verdict) rules as digest files and hand them to all executors.

    Returns the files' names. The rules are sorted by hash on the cluster and pass through the driver
    one file at a time, so neither its memory nor a file depends on the length of the list. Rules
    with a null in any column are invalid and match nothing. If one host and path has both verdicts,
    block counts.
    """
    spark, folder = rules.sparkSession, new_run_folder(rules.sparkSession, "url-rules")
    rule = F.concat_ws("", "host", "path")
    ordered = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.xxhash64(rule).alias("key"), F.concat_ws("\n", "host", "path", "verdict").alias("rule"))
        .orderBy("key", "rule")
    )
    names, keys, texts = [], [], []

    def close() -> None:
        names.append(f"{folder.rpartition('/')[2]}-{len(names)}.rules")
        _write_file(spark, f"{folder}/{names[-1]}", keys, texts)
        spark.sparkContext.addFile(f"{folder}/{names[-1]}")
        keys.clear()
        texts.clear()

    for row in ordered.toLocalIterator():
        keys.append(row.key)
        texts.append(row.rule.encode())
        if len(keys) == rules_per_file:
            close()
    if keys:
        close()
    return names


class RuleFile:
    """One memory-mapped rule file."""

    def __init__(self, path: str):
        count = int(np.fromfile(path, "<i8", 1)[0])
        self.keys = np.memmap(path, "<i8", "r", 8, count)
        self.ends = np.memmap(path, "<i8", "r", 8 * (count + 1), count)
        self.text = np.memmap(path, np.uint8, "r", 8 * (2 * count + 1))

    def rule(self, i: int) -> tuple[str, str, str]:
        start = self.ends[i - 1] if i else 0
        host, path, verdict = bytes(self.text[start : self.ends[i]]).decode().split("\n")
        return host, path, verdict

    def path_lengths(self) -> set[int]:
        return {len(self.rule(i)[1]) for i in range(len(self.keys))}

    def find(self, digests: np.ndarray, candidates: list[tuple[str, str]]) -> Iterator[tuple[int, str]]:
        """Yield (candidate's place, verdict) for every candidate that is a rule of this file."""
        at = np.searchsorted(self.keys, digests)
        inside = at < len(self.keys)
        inside[inside] = self.keys[at[inside]] == digests[inside]
        for n in np.flatnonzero(inside):
            i = int(at[n])
            while i < len(self.keys) and self.keys[i] == digests[n]:
                host, path, verdict = self.rule(i)
                if (host, path) == candidates[n]:
                    yield int(n), verdict
                i += 1


@lru_cache(maxsize=8)
def _open(names: tuple[str, ...]) -> tuple[list[RuleFile], list[int]]:
    files = [RuleFile(SparkFiles.get(name)) for name in names]
    return files, sorted(set().union(*(f.path_lengths() for f in files)))


def _best_rules(files: list[RuleFile], lengths: list[int], urls: list[tuple[str, str]]) -> list[tuple | None]:
    """For each (host, path), its longest fitting rule as (rule, verdict)."""
    owners, candidates = [], []
    for n, (host, path) in enumerate(urls):
        labels = host.split(".") if host else []
        for i in range(len(labels)):
            for length in lengths:
                if length <= len(path):
                    owners.append(n)
                    candidates.append((".".join(labels[i:]), path[:length]))
    digests = np.fromiter((xxhash.xxh64_intdigest("".join(c), SEED) for c in candidates), np.uint64, len(candidates))
    best: list[tuple | None] = [None] * len(urls)
    for file in files:
        for n, verdict in file.find(digests.view(np.int64), candidates):
            host, path = candidates[n]
            found = (len(host) + len(path), len(host), host + path, verdict)
            best[owners[n]] = max(best[owners[n]] or found, found)
    return [b and b[2:] for b in best]


def judge_urls(pages: DataFrame, rule_files: list[str]) -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row of ``pages``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, in lower case; the path
    follows up to ``?``, ``#`` or the end. A null url, or one without ``://``, has neither. A rule
    fits its host and all subdomains if the path starts with the rule's path. The longest rule
    decides (of equal length, the one with the longer host); a url without a rule is allowed.
    """
    names = tuple(rule_files)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, lengths = _open(names) if names else ([], [])
        for batch in batches:
            urls = list(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()))
            best = _best_rules(files, lengths, urls)
            rule = pa.array([b and b[0] for b in best], pa.string())
            verdict = pa.array([b[1] if b else "allow" for b in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], ["page_id", "host", "path", "rule", "verdict"])

    start = F.instr("url", "://")
    rest = F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    kind = dict(pages.dtypes)["page_id"]
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge all pages under root by ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_parquet(spark, f"{root}/pages.parquet"), write_rule_files(rules))
