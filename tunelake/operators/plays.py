"""Plays: merging repeated captures, latest plays, and play-level features.

The play log is the largest table and its listeners are very uneven, so the
heavy steps aggregate before they shuffle: repeated captures merge in a
partial (map-side) aggregation, per-listener top-n keeps only n rows per map
task before the exchange, and per-hour feature means join pre-aggregated
(listener, track, hour) play counts rather than single plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions import time as play_time

FEATURES_ON_PLAYS = ("energy", "valence", "danceability")


def dedup_plays(play_log: DataFrame) -> DataFrame:
    """One row per distinct (user_id, played_ts, track id) play.

    ``played_at`` is the text of the earliest-fetched copy (ties: smallest
    text), ``first_fetched_at`` the earliest capture, ``captures`` the count.
    """
    valid = play_log.where(play_time.is_valid_play_time(F.col("played_at"))).select(
        "user_id",
        play_time.instant_of_valid(F.col("played_at")).alias("played_ts"),
        F.col("track").getField("id").alias("track_id"),
        "played_at",
        "fetched_at",
    )
    merged = valid.groupBy("user_id", "played_ts", "track_id").agg(
        F.min(F.struct("fetched_at", "played_at")).alias("_first"),
        F.count(F.lit(1)).alias("captures"),
    )
    return merged.select(
        "user_id",
        "played_ts",
        "track_id",
        F.col("_first").getField("played_at").alias("played_at"),
        F.col("_first").getField("fetched_at").alias("first_fetched_at"),
        "captures",
    )


def recent_plays(distinct_plays: DataFrame, n: int = 50) -> DataFrame:
    """Each listener's latest n plays, newest first (ties: track id, NULL last)."""
    newest_first = Window.partitionBy("user_id").orderBy(
        F.desc("played_ts"), F.asc_nulls_last("track_id")
    )
    ranked = distinct_plays.withColumn("rank", F.row_number().over(newest_first)).where(
        F.col("rank") <= n
    )
    return ranked.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "played_ts", "played_at", "track_id"
    )


def plays_with_features(flat_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each play matched to the same listener's list rows of its track.

    A play repeats once per matching list row; an unmatched play appears once
    with NULL range and features.
    """
    listed = tracks.select(
        "user_id", "track_id", "time_range", *FEATURES_ON_PLAYS
    ).where(F.col("track_id").isNotNull())
    joined = flat_plays.select("user_id", "track_id", "played_at", "hour").join(
        listed, ["user_id", "track_id"], "left"
    )
    return joined.select(
        "user_id", "track_id", "played_at", "hour", "time_range", *FEATURES_ON_PLAYS
    )


def _play_counts(flat_plays: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = list(dict.fromkeys(["user_id", *by, "track_id", "hour"]))
    return flat_plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("_plays"))


def hourly_features(flat_plays: DataFrame, tracks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean energy, valence, danceability per hour over plays_with_features rows.

    A play weighs once per list row of its track (a track in three ranges
    weighs three times). Computed as sum(plays x feature sum) / sum(plays x
    feature count) over (listener, track, hour) aggregates, which equals the
    mean over the expanded rows without materialising them.
    """
    listed = tracks.where(F.col("track_id").isNotNull()).groupBy("user_id", "track_id").agg(
        *[F.sum(f).alias(f"_sum_{f}") for f in FEATURES_ON_PLAYS],
        *[F.count(f).alias(f"_n_{f}") for f in FEATURES_ON_PLAYS],
    )
    joined = _play_counts(flat_plays, by).join(listed, ["user_id", "track_id"], "left")
    return joined.groupBy(*by, "hour").agg(
        *[
            F.try_divide(
                F.sum(F.col("_plays") * F.col(f"_sum_{f}")),
                F.sum(F.col("_plays") * F.col(f"_n_{f}")).cast("double"),
            ).alias(f)
            for f in FEATURES_ON_PLAYS
        ]
    )


def hourly_features_per_play(
    flat_plays: DataFrame, tracks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Mean energy, valence, danceability per hour, each play counted once.

    Equal track ids carry equal features, so one value per (listener, track)
    is taken (the maximum, which is that value exactly).
    """
    listed = tracks.where(F.col("track_id").isNotNull()).groupBy("user_id", "track_id").agg(
        *[F.max(f).alias(f"_v_{f}") for f in FEATURES_ON_PLAYS]
    )
    joined = _play_counts(flat_plays, by).join(listed, ["user_id", "track_id"], "left")
    return joined.groupBy(*by, "hour").agg(
        *[
            F.try_divide(
                F.sum(F.col("_plays") * F.col(f"_v_{f}")),
                F.sum(F.when(F.col(f"_v_{f}").isNotNull(), F.col("_plays"))).cast("double"),
            ).alias(f)
            for f in FEATURES_ON_PLAYS
        ]
    )
