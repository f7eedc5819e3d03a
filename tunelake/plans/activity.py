"""Listening-time jobs over the recently_played table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators import activity
from tunelake.operators import plays as play_ops
from tunelake.plans import tables
from tunelake.plans.plays import CHECKED_PLAYS_SQL


def plays_by_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play counts per weekday and hour."""
    return activity.plays_by_day_hour(tables.plays(spark, tables_dir))


def activity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday x hour grid of play counts."""
    return activity.activity_heatmap(plays_by_day_hour(spark, tables_dir))


def listener_activity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's weekday x hour grid."""
    counts = activity.plays_by_day_hour(tables.plays(spark, tables_dir), by=("user_id",))
    return activity.activity_heatmap(counts, by=("user_id",))


def listener_hourly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener and hour, feature means of played listed tracks."""
    return play_ops.hourly_features(
        tables.plays(spark, tables_dir), tables.tracks(spark, tables_dir), by=("user_id",)
    )


def listener_weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per listener and ISO week, to follow how listening changes."""
    return activity.weekly_activity(play_ops.dedup_plays(tables.landed(spark, tables_dir, "play_log")))


# Reference SQL (DuckDB dialect) over the landed tables; tests compare with it.

PLAYS_BY_DAY_HOUR_SQL = "WITH " + CHECKED_PLAYS_SQL + """
SELECT CAST(isodow(clock) - 1 AS INTEGER) AS day_of_week_num, CAST(hour(clock) AS INTEGER) AS hour,
       count(*) AS plays
FROM checked_plays WHERE valid
GROUP BY ALL
"""

# One count column per hour of the day, h00 to h23.
_HOUR_CELLS_SQL = ",\n       ".join(
    f"count(*) FILTER (WHERE hour(clock) = {h}) AS h{h:02d}" for h in range(24)
)

ACTIVITY_HEATMAP_SQL = "WITH " + CHECKED_PLAYS_SQL + """
SELECT CAST(isodow(clock) - 1 AS INTEGER) AS day_of_week_num, dayname(clock) AS day_of_week,
       """ + _HOUR_CELLS_SQL + """
FROM checked_plays WHERE valid
GROUP BY ALL
"""

LISTENER_ACTIVITY_HEATMAP_SQL = "WITH " + CHECKED_PLAYS_SQL + """
SELECT user_id, CAST(isodow(clock) - 1 AS INTEGER) AS day_of_week_num, dayname(clock) AS day_of_week,
       """ + _HOUR_CELLS_SQL + """
FROM checked_plays WHERE valid
GROUP BY ALL
"""
