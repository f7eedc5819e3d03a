"""Approximate distinct counts for very large inputs.

HyperLogLog++ sketches (``approx_count_distinct``) are built per map task and
merged, so no exact-distinct shuffle of the values is needed and a hot key
costs no more than any other. A relative standard deviation of 1% keeps
estimates well inside a 5% error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.taste import genre_rows

RSD = 0.01


def approx_overview_counts(track_ids: DataFrame, artists: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct track ids, artist ids and genre pieces (one row)."""
    values = (
        track_ids.select(F.lit("tracks").alias("kind"), F.col("track_id").alias("value"))
        .unionByName(artists.select(F.lit("artists").alias("kind"), F.col("artist_id").alias("value")))
        .unionByName(genre_rows(artists).select(F.lit("genres").alias("kind"), F.col("genre").alias("value")))
    )
    return values.agg(
        *[
            F.approx_count_distinct(F.when(F.col("kind") == kind, F.col("value")), rsd)
            .cast("double")
            .alias(kind)
            for kind in ("tracks", "artists", "genres")
        ]
    )


def approx_listener_distinct_tracks(play_log: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct track ids each listener played (0 when none)."""
    return play_log.groupBy("user_id").agg(
        F.approx_count_distinct(F.col("track").getField("id"), rsd).cast("double").alias(
            "distinct_tracks"
        )
    )
