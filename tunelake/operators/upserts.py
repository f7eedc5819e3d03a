"""Merging landed batches into stored current tables.

The tables are kept in key buckets. A merge adds what its batch has to the buckets
of its keys, and readers see the newest list or record. Merges are idempotent:
applying a batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.operators import features, lists
from tunelake.schemas import FEATURE_DIMENSION, PAGES
from tunelake.sources.buckets import BucketedTable
from tunelake.sources.pages import PAGE_KEYS

# The current lists, one row per page of a list with the ids of its items in order.
LIST_PAGES = T.StructType([*[PAGES[name] for name in PAGE_KEYS], T.StructField("items", T.ArrayType(T.StringType()))])

FEATURE_STATE = T.StructType(
    FEATURE_DIMENSION.fields
    + [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fetch_batch", T.LongType()),
        T.StructField("batch_pos", T.IntegerType()),
    ]
)


def list_store(spark: SparkSession, root: str, buckets: int = 64) -> BucketedTable:
    """The stored current lists of all listeners."""
    return BucketedTable(spark, root, LIST_PAGES, "user_id", lists.current_run_pages, buckets)


def merge_list_pages(store: BucketedTable, pages: DataFrame) -> set[int]:
    """Merge a batch of landed top-list pages into the stored lists; returns the buckets changed.

    A list is replaced whole and only by a run with a later ``requested_at``; a page
    of the stored run rebuilds that run's list from all its pages seen so far.
    Unusable pages change nothing.
    """
    return store.merge(lists.track_id_pages(pages))


def ranked_tracks(current: DataFrame) -> DataFrame:
    """The pages of current lists as ranked track ids."""
    earlier = Window.partitionBy("user_id", "time_range").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = current.withColumn("before", F.coalesce(F.sum(F.size("items")).over(earlier), F.lit(0)))
    items = placed.select("*", F.posexplode("items").alias("place", "track_id"))
    rank = (F.col("before") + F.col("place") + 1).cast("int").alias("list_rank")
    return items.select("user_id", "time_range", rank, "track_id", "fetch_id", "requested_at")


def stored_lists(store: BucketedTable) -> DataFrame:
    """The stored lists as ranked track ids."""
    return ranked_tracks(store.read())


def feature_store(spark: SparkSession, root: str, buckets: int = 64) -> BucketedTable:
    """The stored feature table, with what orders each track's records."""
    return BucketedTable(spark, root, FEATURE_STATE, "id", features.latest_per_id, buckets)


def ordered_records(records: DataFrame) -> DataFrame:
    """The valid records, NaN as NULL, with what orders them."""
    return features.valid_records(records).select("id", *features.clean_measures(), *features.RECORD_ORDER)


def merge_feature_records(store: BucketedTable, records: DataFrame) -> set[int]:
    """Merge landed feature records into the stored feature table; returns the buckets changed.

    Invalid ids never enter, NaN is stored as NULL, and a record replaces the
    stored one only when it ranks later by (fetched_at, fetch_batch, batch_pos).
    """
    return store.merge(ordered_records(records))


def stored_features(store: BucketedTable) -> DataFrame:
    """The stored feature table without its ordering columns."""
    return store.read().select(*FEATURE_DIMENSION.names)
