"""Dimension lookups: left joins that add attributes to the fact table.

The dimensions are joined as broadcast hash joins, so the fact table is never
shuffled while it is enriched. A broadcast is only hinted after the narrowed
dimension's in-memory size has been measured and found under a limit; beyond
it the join is left to Spark (sort-merge, with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest narrowed dimension, in measured bytes, that is broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Bytes per fixed-width field and per row in Spark's row format.
_FIELD_BYTES = 8
_ROW_BYTES = 16


def _row_bytes(df: DataFrame):
    size = F.lit(_ROW_BYTES)
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            size = size + F.lit(_FIELD_BYTES)
    return size.cast("bigint")


# Measured sizes, keyed by plan and by the size and modification time of every input file.
_MEASURED: dict[tuple, int] = {}


def _input_signature(df: DataFrame) -> tuple | None:
    """The plan's semantic hash and the status of its input files; None when it cannot be pinned."""
    spark = df.sparkSession
    jvm = getattr(spark, "_jvm", None)
    files = sorted(df.inputFiles())
    if jvm is None or not files:
        return None
    conf = spark._jsc.hadoopConfiguration()
    statuses = []
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        statuses.append((f, status.getLen(), status.getModificationTime()))
    return (df.semanticHash(), tuple(statuses))


def measured_bytes_of(*frames: DataFrame) -> list[int]:
    """The in-memory sizes of (small) DataFrames, measured together in one job.

    String and binary fields count their bytes, other fields 8 bytes, and
    every row 16 bytes of header. A size is remembered while the plan and its
    input files (size and modification time) stay the same, so a dimension is
    measured once per version of its files rather than once per query.
    """
    keys = [_input_signature(df) for df in frames]
    todo = [i for i, k in enumerate(keys) if k is None or k not in _MEASURED]
    sizes = {i: _MEASURED[k] for i, k in enumerate(keys) if k is not None and k in _MEASURED}
    if todo:
        parts = [
            frames[i].agg(F.sum(_row_bytes(frames[i])).alias("bytes")).select(F.lit(i).alias("i"), "bytes")
            for i in todo
        ]
        stacked = parts[0]
        for part in parts[1:]:
            stacked = stacked.unionByName(part)
        for r in stacked.collect():
            sizes[r["i"]] = int(r["bytes"] or 0)
        for i in todo:
            sizes.setdefault(i, 0)
            if keys[i] is not None:
                _MEASURED[keys[i]] = sizes[i]
    return [sizes[i] for i in range(len(frames))]


def measured_bytes(df: DataFrame) -> int:
    """The in-memory size of a (small) DataFrame, measured with one aggregate."""
    return measured_bytes_of(df)[0]


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast when the measured size is under ``limit_bytes``."""
    if measured_bytes(df) <= limit_bytes:
        return F.broadcast(df)
    return df


def narrow_dimension(dim: DataFrame, dim_key: str, columns: dict[str, str], key_alias: str) -> DataFrame:
    """The dimension's key (as text, under ``key_alias``) and renamed attributes."""
    return dim.select(
        F.col(dim_key).cast("string").alias(key_alias),
        *[F.col(source).alias(target) for source, target in columns.items()],
    )


def lookup(
    fact: DataFrame,
    narrowed: DataFrame,
    fact_key: str,
    key_alias: str,
) -> DataFrame:
    """Left join a narrowed dimension on exact key equality and drop its key.

    Keys compare as text, case and white space counting; a NULL or unmatched
    key keeps the fact row with NULL attributes, and a key listed twice in the
    dimension repeats the fact row once per match.
    """
    joined = fact.join(narrowed, F.col(fact_key).cast("string") == F.col(key_alias), "left")
    return joined.drop(key_alias)


AIRLINE_LOOKUP = {"AIRLINE": "AIRLINE_NAME"}
ORIGIN_LOOKUP = {"AIRPORT": "ORIGIN_AIRPORT_NAME", "CITY": "ORIGIN_CITY", "STATE": "ORIGIN_STATE"}
DEST_LOOKUP = {"AIRPORT": "DEST_AIRPORT_NAME", "CITY": "DEST_CITY", "STATE": "DEST_STATE"}


def enrich_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    broadcast_limit_bytes: int | None = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add the airline name and the origin and destination airport details.

    Three left joins in order (airline, origin, destination). The airports
    table plays two roles from one narrowed side, renamed after each join, so
    Spark broadcasts it once and reuses the exchange. Both dimensions are
    measured in one job. ``broadcast_limit_bytes=None`` leaves the join
    strategy entirely to Spark.
    """
    airline_dim = narrow_dimension(airlines, "IATA_CODE", AIRLINE_LOOKUP, "__airline_code")
    airport_dim = narrow_dimension(
        airports, "IATA_CODE", {"AIRPORT": "AIRPORT", "CITY": "CITY", "STATE": "STATE"}, "__airport_code"
    )
    if broadcast_limit_bytes is not None:
        airline_size, airport_size = measured_bytes_of(airline_dim, airport_dim)
        if airline_size <= broadcast_limit_bytes:
            airline_dim = F.broadcast(airline_dim)
        if airport_size <= broadcast_limit_bytes:
            airport_dim = F.broadcast(airport_dim)
    out = lookup(flights, airline_dim, "AIRLINE", "__airline_code")
    for role, fact_key, names in (("__origin", "ORIGIN_AIRPORT", ORIGIN_LOOKUP), ("__dest", "DESTINATION_AIRPORT", DEST_LOOKUP)):
        side = airport_dim.alias(role)
        joined = out.join(side, F.col(fact_key).cast("string") == F.col(f"{role}.__airport_code"), "left")
        out = joined.select(
            *[F.col(f"`{c}`") for c in out.columns],
            *[F.col(f"{role}.{source}").alias(target) for source, target in names.items()],
        )
    return out


def distinct_codes(dim: DataFrame, key: str = "IATA_CODE", alias: str = "__code") -> DataFrame:
    """The distinct non-NULL codes of a dimension, as text, for existence checks."""
    return dim.select(F.col(key).cast("string").alias(alias)).where(F.col(alias).isNotNull()).distinct()
