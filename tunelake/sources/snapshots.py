"""Versioned table snapshots: replace a table's contents without deleting files.

Each write lands in a new ``<root>/v<time>-<id>`` folder; only after it
succeeds is one row appended to the ``<root>/_versions`` Parquet log. Readers
take the newest logged version, so a failed or half-written attempt is never
visible and the previous snapshot stays readable until the new one is whole.
Nothing is removed: pruning old versions is left to the table's retention
policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "_versions"
_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
    note: str = "",
) -> str:
    """Write ``df`` as the newest version of the table at ``root``; return its path."""
    version = new_version_name()
    path = f"{root.rstrip('/')}/{version}"
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    spark.createDataFrame([(version, fmt, note)], _LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{root.rstrip('/')}/{_LOG}")
    return path


def latest_entry(spark: SparkSession, root: str) -> tuple[str | None, str | None]:
    """Path and note of the newest complete version, or (None, None) when nothing was written."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{_LOG}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None, None
        raise
    newest = log.agg(F.max(F.struct("version", "note")).alias("entry")).first().entry
    return (None, None) if newest is None else (f"{root.rstrip('/')}/{newest.version}", newest.note)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None when nothing was written."""
    return latest_entry(spark, root)[0]


def read_snapshot(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """The newest version of the table at ``root``; an empty typed frame when
    the table was never written."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "parquet":
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
