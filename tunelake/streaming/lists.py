"""Streaming top lists: keep each listener's current lists as pages land.

Each micro-batch keeps the pages of its own newest run of every list and appends
them to a log. Compaction and readers choose among the runs of several batches by
the same rule. A list is replaced only by a run with a later ``requested_at``; a page
of the current run that lands later joins the others of its run; unusable pages
never change a list. No state is kept besides the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunelake.operators.lists import current_run_pages, track_id_pages
from tunelake.operators.upserts import LIST_PAGES, ranked_tracks
from tunelake.schemas import PAGES
from tunelake.sources import pages as page_source
from tunelake.streaming import changelog


def page_source_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _newest_runs(batch: DataFrame) -> DataFrame:
    """The pages, of those in a batch, that can make up current lists."""
    return current_run_pages(track_id_pages(batch))


def _log(store_dir: str) -> changelog.ChangeLog:
    return changelog.ChangeLog(f"{store_dir}/lists", LIST_PAGES, current_run_pages)


def _quarantine(store_dir: str) -> changelog.ChangeLog:
    return changelog.ChangeLog(f"{store_dir}/quarantine", page_source.BAD_PAGES, page_source.one_per_copy)


def start_top_list_snapshots(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the list query (log under ``store_dir/lists``) and the
    quarantine query for unreadable pages (``store_dir/quarantine``)."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    lists_query = (
        page_source_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(_log(store_dir).append(_newest_runs))
        .option("checkpointLocation", f"{checkpoint_dir}/lists")
        .trigger(**trigger)
        .start()
    )
    bad_query = (
        page_source_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(_quarantine(store_dir).append(lambda batch: page_source.bad_pages(batch, "tracks")))
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [lists_query, bad_query]


def current_lists(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current lists as ranked track ids."""
    return ranked_tracks(_log(store_dir).read(spark))


def quarantined_pages(spark: SparkSession, store_dir: str) -> DataFrame:
    """The unreadable pages set aside so far, with the reason."""
    return _quarantine(store_dir).read(spark)
