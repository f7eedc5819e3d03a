"""Top lists from landed pages.

A list is the items of one run's usable pages in page order, then array order.
A page that landed more than once counts once (its latest usable copy), NULL
items are dropped and the rest are ranked 1, 2, 3 ... without gaps, even where
a page was lost. The current list of a listener and range is the one from the
run with the latest ``requested_at`` among runs with a usable page.

Every window here is partitioned by the list's own key, so the whole assembly
runs on one hash exchange of page rows; a list holds at most one run's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.session import new_run_dir
from tunelake.sources import pages as page_source


def _latest_copies(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the latest usable copy of every page within each list key.

    Copies are ordered usable first, then newest first; the first copy of each
    page number is kept when it is usable.
    """
    by_page = Window.partitionBy(*keys).orderBy(
        "page_no", F.col("items").isNull(), F.desc("fetched_at")
    )
    previous = F.lag("page_no").over(by_page)
    first_copy = previous.isNull() | (previous != F.col("page_no"))
    return (
        pages.withColumn("_first_copy", first_copy)
        .where(F.col("_first_copy") & F.col("items").isNotNull())
        .drop("_first_copy")
    )


def _ranked_items(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Explode page items in order, drop NULL items, rank from 1 per list."""
    exploded = pages.select(
        *[c for c in pages.columns if c != "items"],
        F.posexplode("items").alias("_pos", "item"),
    ).where(F.col("item").isNotNull())
    in_order = Window.partitionBy(*keys).orderBy("page_no", "_pos")
    return exploded.withColumn("list_rank", F.row_number().over(in_order)).drop("_pos")


def run_list_items(pages: DataFrame, item_schema: T.StructType) -> DataFrame:
    """Ordered items of every run: one row per (fetch_id, time_range, list_rank).

    Columns: page keys, ``list_rank`` and the typed ``item`` struct.
    """
    keys = ["user_id", "time_range", "fetch_id"]
    parsed = page_source.parse_pages(pages, item_schema)
    return _ranked_items(_latest_copies(parsed, keys), keys).drop("page_no", "fetched_at")


def current_list_items(pages: DataFrame, item_schema: T.StructType) -> DataFrame:
    """Ordered items of each listener's current list per range.

    One row per (user_id, time_range, list_rank) with ``fetch_id``,
    ``requested_at`` of the chosen run and the typed ``item`` struct.
    """
    keys = ["user_id", "time_range"]
    current = current_run_pages(page_source.parse_pages(pages, item_schema))
    return _ranked_items(current, keys).drop("page_no", "fetched_at")


def item_field(name: str) -> Column:
    return F.col("item").getField(name)


def current_top_lists(track_pages: DataFrame) -> DataFrame:
    """Each listener's latest top-track list per range as ranked track ids."""
    items = current_list_items(track_pages, T.StructType([T.StructField("id", T.StringType())]))
    return items.select(
        "user_id",
        "time_range",
        F.col("list_rank").cast("int").alias("list_rank"),
        item_field("id").alias("track_id"),
        "fetch_id",
        "requested_at",
    )


def run_track_items(track_pages: DataFrame) -> DataFrame:
    """Every run's top-track list items with id and name."""
    schema = T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
    )
    return run_list_items(track_pages, schema).select(
        "fetch_id",
        "user_id",
        "time_range",
        "requested_at",
        F.col("list_rank").cast("int").alias("list_rank"),
        item_field("id").alias("track_id"),
        item_field("name").alias("track_name"),
    )


def run_artist_items(artist_pages: DataFrame) -> DataFrame:
    """Every run's top-artist list items with id, name and the genres array as given."""
    schema = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("genres", T.ArrayType(T.StringType())),
        ]
    )
    return run_list_items(artist_pages, schema).select(
        "fetch_id",
        "user_id",
        "time_range",
        "requested_at",
        F.col("list_rank").cast("int").alias("list_rank"),
        item_field("id").alias("artist_id"),
        item_field("name").alias("artist_name"),
        item_field("genres").alias("genres"),
    )


def list_drift(track_pages: DataFrame) -> DataFrame:
    """Tracks that enter, leave or stay on a top list from one fetch run to the next.

    Every run with a usable page is compared with the one before it, per listener
    and range. A run without items is an empty list. A track that stands on a list
    more than once takes its smallest rank; NULL track ids are ignored.
    """
    lists = ["user_id", "time_range"]
    in_order = Window.partitionBy(*lists).orderBy("requested_at", "fetch_id")
    # Written once, since both the runs and their items come from the parsed pages.
    path = new_run_dir(track_pages.sparkSession, "list-drift")
    run = [*lists, "fetch_id"]
    _latest_copies(track_id_pages(track_pages), run).write.parquet(path)
    pages = track_pages.sparkSession.read.parquet(path)
    runs = pages.select(*run, "requested_at").distinct()
    runs = runs.select(
        *lists,
        "fetch_id",
        F.when(F.lag("fetch_id").over(in_order).isNotNull(), F.struct("fetch_id", "requested_at")).alias("own"),
        F.lead(F.struct("fetch_id", "requested_at")).over(in_order).alias("next"),
    )
    earlier = Window.partitionBy(*run).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = pages.withColumn("before", F.coalesce(F.sum(F.size("items")).over(earlier), F.lit(0)))
    items = placed.select(*run, "before", F.posexplode("items").alias("place", "track_id")).where("track_id IS NOT NULL")
    ranks = items.withColumn("list_rank", (F.col("before") + F.col("place") + 1).cast("int"))
    ranks = ranks.groupBy(*lists, "fetch_id", "track_id").agg(F.min("list_rank").alias("list_rank"))
    # Each listed track counts for its own run as new, and for the next one as previous.
    no_rank = F.lit(None).cast("int")
    sides = F.array(
        F.struct(F.col("own").alias("run"), no_rank.alias("previous_rank"), F.col("list_rank").alias("new_rank")),
        F.struct(F.col("next").alias("run"), F.col("list_rank").alias("previous_rank"), no_rank.alias("new_rank")),
    )
    seen = ranks.join(runs, [*lists, "fetch_id"]).select(*lists, "track_id", F.inline(sides)).where("run IS NOT NULL")
    both = seen.groupBy(*lists, "run", "track_id").agg(
        F.max("previous_rank").alias("previous_rank"), F.max("new_rank").alias("new_rank")
    )
    change = F.when(F.col("previous_rank").isNull(), "entered").when(F.col("new_rank").isNull(), "left").otherwise("stayed")
    return both.select(
        *lists,
        "run.fetch_id",
        "run.requested_at",
        "track_id",
        change.alias("change"),
        "previous_rank",
        "new_rank",
        (F.col("previous_rank") - F.col("new_rank")).alias("rank_change"),
    )


def quarantine_pages(track_pages: DataFrame, artist_pages: DataFrame) -> DataFrame:
    """Unreadable top-track and top-artist pages with the reason."""
    return page_source.bad_pages(track_pages, "tracks").unionByName(
        page_source.bad_pages(artist_pages, "artists")
    )


def distinct_track_ids(current_lists: DataFrame) -> DataFrame:
    """Distinct non-null track ids over all current lists."""
    return current_lists.select("track_id").where(F.col("track_id").isNotNull()).distinct()


def track_id_pages(pages: DataFrame) -> DataFrame:
    """Page rows with the ids of their items (NULL items dropped) in ``items``: NULL exactly when the page is unusable."""
    parsed = page_source.parse_pages(pages, T.StructType([T.StructField("id", T.StringType())]))
    ids = F.transform(F.filter("items", lambda item: item.isNotNull()), lambda item: item["id"])
    return parsed.withColumn("items", ids)


def current_run_pages(parsed: DataFrame) -> DataFrame:
    """The parsed pages that make up each current list.

    For every (user_id, time_range), the latest usable copy of each page of the
    run with the latest ``requested_at``. This is the whole state a list needs:
    older runs can never become current again, and unusable copies never
    change a list.
    """
    keys = ["user_id", "time_range"]
    run_order = F.struct("requested_at", "fetch_id")
    usable_run = F.when(F.col("items").isNotNull(), run_order)
    newest = parsed.withColumn("_newest", F.max(usable_run).over(Window.partitionBy(*keys)))
    return _latest_copies(newest.where(run_order == F.col("_newest")).drop("_newest"), keys)
