"""The raw layer as JSON: nested records per range, and JSON array files.

Raw records are written as JSON Lines partitioned by ``time_range``, one record
per list item carrying ``user_id``, ``time_range``, ``list_rank`` and the item's
own fields, so list order survives without relying on file order.

Per-listener JSON array files (one array per list, as a single-user export
writes them) are read whole, parsed in FAILFAST mode so that a truncated file
fails the read instead of yielding fewer rows, and exploded with their
positions. Such files must be small; bulk data belongs in JSON Lines or Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.sources import snapshots
from tunelake.sources.pages import one_json_value

RECORD_KEYS = ("user_id", "time_range", "list_rank")
# Records repeat their field names and links; readers unpack them by themselves.
COMPRESSED = {"compression": "gzip"}


def write_raw_records(items: DataFrame, root: str, item: str = "item") -> str:
    """Write one JSON record per list item (key columns plus the item's fields),
    grouped by range and compressed, as the newest snapshot at ``root``; return its path."""
    item_fields = items.schema[item].dataType.names
    flat = items.select(*RECORD_KEYS, *[F.col(item).getField(n).alias(n) for n in item_fields])
    return snapshots.write_snapshot(flat, root, fmt="json", partition_by=["time_range"], options=COMPRESSED)


def read_raw_records(spark: SparkSession, root: str, item_schema: T.StructType) -> DataFrame:
    """Read back the newest raw records written by ``write_raw_records``."""
    schema = T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("list_rank", T.IntegerType()),
            *item_schema.fields,
            T.StructField("time_range", T.StringType()),
        ]
    )
    return snapshots.read_snapshot(spark, root, schema, fmt="json")


def read_json_array_files(spark: SparkSession, root: str, item_schema: T.StructType) -> DataFrame:
    """Rows of JSON array files laid out as ``user_id=<id>/time_range=<range>/``.

    One row per array element with ``user_id`` and ``time_range`` from the
    file's folder and ``list_rank`` as its 1-based position. An empty array
    gives no rows; a malformed file fails the read.
    """
    files = spark.read.text(root, wholetext=True)
    whole = F.try_variant_get(one_json_value(F.col("value")), "$", "array<variant>").isNotNull()
    failed = F.raise_error(F.concat(F.lit("not exactly one JSON array: user_id="), "user_id", F.lit(" "), "time_range"))
    parsed = files.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("time_range").cast("string").alias("time_range"),
        F.when(whole, F.from_json("value", T.ArrayType(item_schema), {"mode": "FAILFAST"})).otherwise(failed).alias("items"),
    )
    return parsed.select(
        "user_id", "time_range", F.posexplode("items").alias("_pos", "item")
    ).select(
        "user_id", "time_range", (F.col("_pos") + 1).cast("int").alias("list_rank"), "item"
    )
