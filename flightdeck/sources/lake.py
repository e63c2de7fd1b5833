"""Lake layout: where raw, bronze, silver and gold tables live.

A lake is a root folder with one folder per layer. Raw tables may live
elsewhere (a landing area), so the raw location is its own argument. Paths are
strings understood by Spark (local paths, ``file:``, ``hdfs:``, ``s3a:`` ...).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightdeck.sources.files import read_csv, read_parquet, write_parquet
from flightdeck.sources.schemas import RAW_SCHEMAS

RAW_TABLES = ("airlines", "airports", "flights")


@dataclass(frozen=True)
class Lake:
    """Table locations under a lake root.

    ``raw`` is the folder holding the raw tables as ``<name>.parquet`` or
    ``<name>.csv``; it defaults to ``<root>/raw``.
    """

    root: str
    raw: str | None = None
    raw_format: str = "parquet"

    @property
    def raw_root(self) -> str:
        return self.raw if self.raw is not None else f"{self.root}/raw"

    def raw_path(self, name: str) -> str:
        return f"{self.raw_root}/{name}.{self.raw_format}"

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/flights_enriched"

    @property
    def silver_full_history(self) -> str:
        return f"{self.root}/silver/flights_full_history"

    @property
    def silver_validated(self) -> str:
        return f"{self.root}/silver/flights_validated"

    @property
    def silver_repaired(self) -> str:
        return f"{self.root}/silver/flights_repaired"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def held(self, name: str) -> str:
        return f"{self.root}/held/{name}"

    def read_raw(self, spark: SparkSession, name: str, declared_schema: bool = False) -> DataFrame:
        """Read one raw table; CSV is read with inference unless a declared schema is asked for."""
        path = self.raw_path(name)
        if self.raw_format == "csv":
            return read_csv(spark, path, RAW_SCHEMAS[name] if declared_schema else None)
        return read_parquet(spark, path)


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the raw Parquet table ``<root>/<name>.parquet``."""
    return read_parquet(spark, f"{root}/{name}.parquet")


def shared_scratch(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (or cut lineage) put them here, so
    every executor can reach them. A session without the setting is a
    configuration error on a cluster; tests set it explicitly.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared scratch folder for one run of a job."""
    return f"{shared_scratch(spark)}/flightdeck/{label}-{uuid.uuid4().hex}"


def stage(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write df once to a fresh folder in the shared scratch area and read it back.

    This cuts the lineage (the result no longer depends on the tables df read),
    so a job may then overwrite those tables. Returns the staged table and its
    folder, which the caller removes with ``remove_staged`` once it is done.
    """
    folder = new_run_folder(spark, label)
    write_parquet(df, folder)
    return read_parquet(spark, folder), folder


def remove_staged(spark: SparkSession, folder: str) -> None:
    """Remove a folder made by ``stage`` in this run."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is None or "/flightdeck/" not in folder:
        return
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
