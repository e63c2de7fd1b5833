"""CSV and Parquet readers and the Parquet sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableReadError(RuntimeError):
    """A table a job depends on could not be read."""


class TableLayoutError(RuntimeError):
    """A job was asked to write to a table that another kind of job keeps."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row.

    Without a schema, types are inferred, which costs one extra pass over the
    files. With a schema (which must list every column of the file, in order)
    there is no inference pass, a value that does not fit its type fails the
    read, and quoted text may hold line breaks; a file is then read by one task,
    so large tables should come in many files. Quotes within text are doubled;
    nothing between two commas is NULL, and "" is the empty text.
    Leading and trailing white space is kept, since codes must compare exactly.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "\0")  # what unquoted nothing is read as, so that it differs from ""
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("mode", "FAILFAST").option("multiLine", True)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table; raise TableReadError if it cannot be read."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        raise TableReadError(f"cannot read table at {path}: {exc}") from exc


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | tuple[str, ...] | None = None,
) -> None:
    """Write a DataFrame as Parquet; by default the table is replaced whole."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when path exists on its file system (local, HDFS, object store)."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        try:
            spark.read.parquet(path).schema
            return True
        except Exception:
            return False
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at path."""
    return path_exists(spark, path)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if it does not exist."""
    fs, path = _hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def kept_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a stream's file sink keeps the table; readers then only see the files in its log."""
    return "_spark_metadata" in child_names(spark, path)
