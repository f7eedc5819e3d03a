"""One report per listener with everything that is known about their taste and habits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators import activity, moods, taste
from tunelake.operators import plays as play_ops

PROFILE = ("danceability", "energy", "valence", "acousticness", "tempo_scaled")


def _in_order(rows: DataFrame, name: str, order: list[Column], columns: list[str]) -> DataFrame:
    """Each listener's rows as one array of structs."""
    keyed = F.struct(*[key.alias(f"_{k}") for k, key in enumerate(order)], F.struct(*columns).alias("entry"))
    lists = rows.groupBy("user_id").agg(F.array_sort(F.collect_list(keyed)).alias("entries"))
    return lists.select("user_id", F.transform("entries", lambda x: x["entry"]).alias(name))


def listener_reports(tracks: DataFrame, artists: DataFrame, plays: DataFrame, clustered: DataFrame | None, top: int = 15) -> DataFrame:
    """One row per listener with a list or a play: counts, favourite genres and artists,
    feature profile (both of the short-term lists), moods, and when they play what.

    ``tracks``, ``artists`` and ``plays`` are the processed tables, ``clustered`` the tracks
    with moods, if there are any. Lists without entries are empty arrays.

    Every part is grouped by listener, so the parts are joined without moving them again.
    All of them are small: a listener has at most ``top`` genres, 168 hours of the week and so on.
    """
    by = ("user_id",)
    in_week = activity.plays_by_day_hour(plays, by=by)
    rank, cell = [F.col("rank")], [F.col("day_of_week_num"), F.col("hour")]
    parts = [
        taste.overview_counts(tracks, artists, clustered, by=by),
        _in_order(taste.top_genres(artists, "short_term", top, by), "top_genres", rank, ["genre", "n_rows"]),
        _in_order(taste.top_artists(artists, "short_term", top, by), "top_artists", rank, ["artist_name", "n_rows"]),
        taste.feature_profile(tracks, "short_term", by).select("user_id", *PROFILE),
        _in_order(in_week, "activity", cell, ["day_of_week_num", "hour", "plays"]),
        _in_order(play_ops.hourly_features(plays, tracks, by), "hourly_features", [F.col("hour")], ["hour", "energy", "valence", "danceability"]),
    ]
    if clustered is not None:
        most = [-F.col("tracks"), F.col("mood_label")]
        parts.append(_in_order(moods.mood_shares(clustered, by=by), "mood_mix", most, ["mood_label", "tracks", "share"]))
    reports = tracks.select("user_id").union(artists.select("user_id")).union(plays.select("user_id")).distinct()
    for part in parts:
        reports = reports.join(part, "user_id", "left")
    if clustered is None:
        reports = reports.withColumn("mood_mix", F.lit(None).cast("array<struct<mood_label: string, tracks: bigint, share: double>>"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    entries = lambda name: F.coalesce(name, F.array().cast(reports.schema[name].dataType)).alias(name)
    return reports.select(
        "user_id",
        *map(count, ("tracks", "artists", "genres")),
        "moods",
        *map(entries, ("top_genres", "top_artists")),
        *PROFILE,
        *map(entries, ("mood_mix", "activity", "hourly_features")),
    )
