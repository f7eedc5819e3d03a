"""Replaying landed tables as daily batches into stored current tables.

Batches are the calendar days (UTC) of ``fetched_at``. The top-list replay
applies them oldest first and then the whole table once more; the feature
replay applies them in a shuffled order with some batches applied twice.
Both end equal to the one-shot batch result, which is what makes the merges
safe to re-run.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import upserts
from tunelake.plans import tables
from tunelake.session import new_run_dir


def utc_day(ts: str = "fetched_at"):
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def land_by_day(spark: SparkSession, df: DataFrame, purpose: str) -> tuple[DataFrame, list]:
    """Write ``df`` once partitioned by UTC day of ``fetched_at`` into a fresh
    folder, and return the re-read table with its days in order. Each daily
    batch then reads one partition (partition pruning) instead of scanning
    the whole table. Rows are put in order of time first, so a day lies in a few
    files, however many the table has."""
    root = new_run_dir(spark, purpose)
    df.withColumn("day", utc_day()).repartitionByRange("day", "fetched_at").write.partitionBy("day").parquet(root)
    landed_days = spark.read.parquet(root)
    days = [r["day"] for r in landed_days.select("day").distinct().orderBy("day").collect()]
    return landed_days, days


def _on_day(df: DataFrame, day) -> DataFrame:
    return df.where(F.col("day") == F.lit(day)).drop("day")


def upsert_top_lists(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """Merge top-track pages day by day, then the whole table again, into a
    stored current-lists table; return the stored lists."""
    pages = tables.landed(spark, tables_dir, "track_pages")
    by_day, days = land_by_day(spark, pages, "track_pages_by_day")
    store = upserts.list_store(spark, new_run_dir(spark, "current_lists"), buckets)
    for day in days:
        upserts.merge_list_pages(store, _on_day(by_day, day))
    upserts.merge_list_pages(store, pages)
    return upserts.stored_lists(store)


def upsert_feature_dimension(spark: SparkSession, tables_dir: str, seed: int = 7, buckets: int = 8) -> DataFrame:
    """Merge feature records day by day in a shuffled order, some days twice,
    into a stored feature table; return the stored table."""
    records = tables.landed(spark, tables_dir, "feature_records")
    by_day, days = land_by_day(spark, records, "feature_records_by_day")
    order = list(days) + days[: max(1, len(days) // 3)]
    random.Random(seed).shuffle(order)
    store = upserts.feature_store(spark, new_run_dir(spark, "feature_table"), buckets)
    for day in order:
        upserts.merge_feature_records(store, _on_day(by_day, day))
    return upserts.stored_features(store)
