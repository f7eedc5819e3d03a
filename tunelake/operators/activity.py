"""When listeners play: counts per weekday and hour, and the weekday x hour grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import time as play_time

from tunelake.functions.time import weekday_name

HOURS = tuple(range(24))


def plays_by_day_hour(flat_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Play rows per observed (weekday number, hour) of the clock time as written."""
    return flat_plays.groupBy(*by, "day_of_week_num", "hour").agg(
        F.count(F.lit(1)).alias("plays")
    )


def activity_heatmap(day_hour_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot (weekday, hour) counts to one row per weekday with h00..h23.

    Every hour column is present; hours without plays hold 0. Only weekdays
    with a play appear.
    """
    cells = [
        F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("plays"))), F.lit(0))
        .cast("bigint")
        .alias(f"h{h:02d}")
        for h in HOURS
    ]
    grid = day_hour_counts.groupBy(*by, "day_of_week_num").agg(*cells)
    return grid.select(
        *by,
        F.col("day_of_week_num").cast("int").alias("day_of_week_num"),
        weekday_name(F.col("day_of_week_num")).alias("day_of_week"),
        *[f"h{h:02d}" for h in HOURS],
    )


def weekly_activity(distinct_plays: DataFrame) -> DataFrame:
    """Distinct plays per listener and ISO week of the clock time as written.

    ``iso_year`` is the year the week belongs to: 30 December 2024 is in week 1 of 2025.
    """
    day = F.to_date(play_time.clock_of_valid(F.col("played_at")))
    week_start = F.date_sub(day, F.weekday(day)).alias("week_start")
    weeks = distinct_plays.select("user_id", week_start).groupBy("user_id", "week_start").agg(F.count(F.lit(1)).alias("plays"))
    return weeks.select(
        "user_id",
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "week_start",
        "plays",
    )
