"""Nested list items and play-log rows to the flat tracks, artists and
recently-played tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import text
from tunelake.functions import time as play_time
from tunelake.operators import lists
from tunelake.schemas import ARTIST_ITEM, TRACK_ITEM

MISSING = "missing"
UNPARSEABLE = "unparseable"


def _web_link(urls):
    return F.try_element_at(urls, F.lit("web"))


def flat_track_columns(item="item") -> list:
    """The flat track columns of a typed track item struct column."""
    it = F.col(item)
    artists = it.getField("artists")
    return [
        it.getField("id").alias("track_id"),
        it.getField("name").alias("track_name"),
        text.join_names(artists.getField("name")).alias("artist_names"),
        text.join_names(artists.getField("id")).alias("artist_ids"),
        text.first_or_null(artists).getField("name").alias("primary_artist"),
        it.getField("album").getField("name").alias("album_name"),
        it.getField("album").getField("id").alias("album_id"),
        it.getField("popularity").alias("popularity"),
        it.getField("duration_ms").alias("duration_ms"),
        F.coalesce(it.getField("explicit"), F.lit(False)).alias("explicit"),
        it.getField("preview_url").alias("preview_url"),
        _web_link(it.getField("external_urls")).alias("external_url"),
    ]


def flatten_tracks(track_pages: DataFrame) -> DataFrame:
    """One flat row per item of each listener's current top-track lists."""
    items = lists.current_list_items(track_pages, TRACK_ITEM)
    return items.select("user_id", "time_range", "list_rank", *flat_track_columns())


def flatten_artists(artist_pages: DataFrame) -> DataFrame:
    """One flat row per item of each listener's current top-artist lists."""
    items = lists.current_list_items(artist_pages, ARTIST_ITEM)
    it = F.col("item")
    return items.select(
        "user_id",
        "time_range",
        "list_rank",
        it.getField("id").alias("artist_id"),
        it.getField("name").alias("artist_name"),
        text.join_names(it.getField("genres")).alias("genres"),
        it.getField("popularity").alias("popularity"),
        F.coalesce(it.getField("followers").getField("total"), F.lit(0).cast("bigint")).alias(
            "followers"
        ),
        _web_link(it.getField("external_urls")).alias("external_url"),
    )


def flatten_plays(play_log: DataFrame) -> DataFrame:
    """Play-log rows with a valid play time, with calendar parts of the clock
    time as written. Repeated captures are kept."""
    clock = play_time.clock_of_valid(F.col("played_at"))
    track = F.col("track")
    return play_log.where(play_time.is_valid_play_time(F.col("played_at"))).select(
        "user_id",
        track.getField("id").alias("track_id"),
        track.getField("name").alias("track_name"),
        text.join_names(track.getField("artists").getField("name")).alias("artist_names"),
        "played_at",
        *play_time.calendar_parts(clock),
    )


def invalid_plays(play_log: DataFrame) -> DataFrame:
    """Play-log rows that flatten_plays drops, with the reason."""
    played_at = F.col("played_at")
    return play_log.where(~play_time.is_valid_play_time(played_at)).select(
        "user_id",
        "fetched_at",
        "played_at",
        F.col("track").getField("id").alias("track_id"),
        F.when(played_at.isNull() | (played_at == ""), F.lit(MISSING))
        .otherwise(F.lit(UNPARSEABLE))
        .alias("reason"),
    )
