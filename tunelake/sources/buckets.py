"""A stored table in key buckets, to which a merge writes only what is new.

Rows are dealt into a fixed number of buckets by a hash of their key. Every merge
writes a part for each bucket that it has keys of, and then appends one small file
to the ``_versions`` log that says where these parts lie. Readers fold a bucket's
parts into its current rows. A merge into a bucket that has many parts already
folds them into one. So what a merge writes goes by the size of its batch, not of the
table, and a merge that fails half-way changes nothing. Old contents are left to the
table's retention policy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.sources.snapshots import new_version_name

_LOG = "version string, bucket int, whole boolean"
MOST_PARTS = 64


class BucketedTable:
    """The table at ``root`` with rows of ``schema``, bucketed by the column ``key``.

    ``fold`` turns all rows that were merged for some keys into their current rows, key by
    key. It must give the same result when part of the rows was folded before.

    The number of buckets must stay the same for the life of the table. It bounds
    what the Spark driver holds: up to ``most_parts`` versions for each bucket.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, key: str, fold: Callable[[DataFrame], DataFrame],
        buckets: int = 64, most_parts: int = MOST_PARTS,
    ):
        self.spark, self.root, self.schema, self.key, self.fold = spark, root.rstrip("/"), schema, key, fold
        self.buckets, self.most_parts = buckets, most_parts
        self.versions = self._logged_versions()

    def _logged_versions(self) -> dict[int, tuple[str, ...]]:
        """The versions that hold each bucket's parts: its newest whole one and those after it."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/_versions")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return {}
            raise
        whole = log.groupBy("bucket").agg(F.max(F.when(F.col("whole"), F.col("version"))).alias("newest"))
        parts = log.join(whole, "bucket").where("newest IS NULL OR version >= newest")
        found = parts.groupBy("bucket").agg(F.sort_array(F.collect_set("version")).alias("versions"))
        return {row.bucket: tuple(row.versions) for row in found.collect()}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _parts(self, buckets: set[int]) -> DataFrame:
        paths = [f"{self.root}/{v}/bucket={b}" for b in sorted(buckets) for v in self.versions.get(b, ())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or some."""
        return self.fold(self._parts(set(self.versions) if buckets is None else buckets)).select(*self.schema.names)

    def merge(self, incoming: DataFrame) -> set[int]:
        """Add a batch of rows; returns the buckets changed."""
        full = {b for b, versions in self.versions.items() if len(versions) >= self.most_parts}
        if full:
            full &= {row[0] for row in incoming.select(self._bucket()).distinct().collect()}
        rows = incoming.select(*self.schema.names)
        merged = self.fold(rows.unionByName(self._parts(full)) if full else rows).select(*self.schema.names, self._bucket().alias("bucket"))
        version = new_version_name()
        path = f"{self.root}/{version}"
        merged.repartition("bucket").write.partitionBy("bucket").parquet(path)
        files = self.spark.read.schema(self.schema).parquet(path).inputFiles()
        written = {int(name.split("/bucket=")[1].split("/")[0]) for name in files if "/bucket=" in name}
        if written:
            log = [(version, b, b in full) for b in sorted(written)]
            self.spark.createDataFrame(log, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        self.versions |= {b: (version,) if b in full else (*self.versions.get(b, ()), version) for b in written}
        return written
