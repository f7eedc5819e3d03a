"""A compacted change log as the sink of a streaming query.

Each micro-batch appends its rows, tagged with the batch id, to the current part of
the log. When a part is full, it is folded together with the snapshot before it into a
new snapshot. So a read takes the newest snapshot and the few batches after it,
however old the stream is.

A batch that is replayed after a restart appends the same rows under the same id
again, which folding collapses. The batch that starts a new part compacts the ones
before: by then none of their batches can be replayed any more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.sources import snapshots

BATCH = "_batch_id"
BATCHES_PER_PART = 50

Fold = Callable[[DataFrame], DataFrame]


def newest_per(keys: Sequence[str]) -> Fold:
    """Keep each key's rows of its newest batch, equal rows once."""

    def fold(log: DataFrame) -> DataFrame:
        newest = F.max(BATCH).over(Window.partitionBy(*keys))
        return log.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).drop("_newest").distinct()

    return fold


class ChangeLog:
    """The log under ``path`` of rows with ``schema``.

    ``fold`` turns rows of several batches, each with its ``_batch_id``, into the current
    rows, with the same columns. It must give the same result when part of the rows was folded before.
    """

    def __init__(self, path: str, schema: T.StructType, fold: Fold, batches_per_part: int = BATCHES_PER_PART):
        self.path, self.schema, self.fold, self.per_part = path.rstrip("/"), schema, fold, batches_per_part

    def _rows(self, spark: SparkSession, until: int | None = None) -> tuple[DataFrame, int]:
        """The newest snapshot with all parts after it (before part ``until``), and the first part not in the snapshot."""
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        snapshot, covered = snapshots.latest_entry(spark, f"{self.path}/snapshots")
        covered = int(covered or 0)
        try:
            tail = spark.read.schema(T.StructType([*schema.fields, T.StructField("part", T.LongType())])).parquet(f"{self.path}/log")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            tail = spark.createDataFrame([], schema).withColumn("part", F.lit(0))
        wanted = F.col("part") >= covered
        tail = tail.where(wanted if until is None else wanted & (F.col("part") < until)).drop("part")
        return (tail if snapshot is None else spark.read.schema(schema).parquet(snapshot).unionByName(tail)), covered

    def append(self, prepare: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
        """A foreachBatch function that appends each batch's rows, and compacts the log when they start a new part."""

        def write(batch: DataFrame, batch_id: int) -> None:
            part = batch_id // self.per_part
            if batch_id % self.per_part == 0 and part > 0:
                self.compact(batch.sparkSession, part)
            rows = prepare(batch) if prepare else batch
            rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{self.path}/log/part={part}")

        return write

    def compact(self, spark: SparkSession, until: int) -> None:
        """Fold all parts before ``until`` into a new snapshot, unless that was done already."""
        rows, covered = self._rows(spark, until)
        if covered < until:
            snapshots.write_snapshot(self.fold(rows), f"{self.path}/snapshots", note=str(until))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self.fold(self._rows(spark)[0]).select(*self.schema.names)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that a stream has appended to ``path``."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return log.select(*schema.names)
