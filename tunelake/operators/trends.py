"""How listening changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import time as play_time
from tunelake.operators.taste import genre_rows


def track_genres(catalogue: DataFrame, artists: DataFrame) -> DataFrame:
    """The genres of every catalogue track: those listed for any artist it credits.

    One row per ``track_id`` and ``genre``, however many artists or list rows lead there.
    """
    genres = genre_rows(artists.where("artist_id IS NOT NULL"), keep=("artist_id",)).distinct()
    credits = catalogue.select(F.col("id").alias("track_id"), F.explode(F.array_distinct("artists.id")).alias("artist_id"))
    return credits.join(genres, "artist_id").select("track_id", "genre").distinct()


def genre_evolution(distinct_plays: DataFrame, catalogue: DataFrame, artists: DataFrame) -> DataFrame:
    """Each genre's plays per calendar month of the clock time as written, and their share of all plays of the month.

    A play counts once for each genre of its track. Plays are counted by month and
    track before the join, so a track that everybody plays is a single row in it.
    """
    month = F.trunc(F.to_date(play_time.clock_of_valid(F.col("played_at"))), "month").alias("month")
    counted = distinct_plays.select(month, "track_id").groupBy("month", "track_id").agg(F.count(F.lit(1)).alias("plays"))
    totals = counted.groupBy("month").agg(F.sum("plays").alias("month_plays"))
    by_genre = counted.join(track_genres(catalogue, artists), "track_id").groupBy("month", "genre").agg(F.sum("plays").alias("plays"))
    return by_genre.join(totals, "month").select("month", "genre", "plays", "month_plays", (F.col("plays") / F.col("month_plays")).alias("share"))
