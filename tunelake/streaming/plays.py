"""Streaming play ingest and activity counts.

Captures land late and repeat earlier captures, and a wrong device clock can date a
play far ahead. So no play time ever closes the stream: each micro-batch merges its
own captures by (listener, instant, track) and appends them to a log. Compaction and
readers merge the log by the same key. Nothing is dropped, and no state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions import time as play_time
from tunelake.operators.flatten import invalid_plays
from tunelake.schemas import PLAY_LOG
from tunelake.streaming import changelog

PLAY_KEY = ("user_id", "played_ts", "track_id")

INGESTED_PLAYS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("played_ts", T.TimestampType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("played_at", T.StringType()),
        T.StructField("first_fetched_at", T.TimestampType()),
        T.StructField("captures", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("day_of_week_num", T.IntegerType()),
    ]
)

CAPTURES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("played_ts", T.TimestampType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("first", T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("played_at", T.StringType())])),
        T.StructField("captures", T.LongType()),
    ]
)

INVALID_PLAYS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("played_at", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def play_source(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PLAY_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _valid_plays(stream: DataFrame) -> DataFrame:
    return stream.where(play_time.is_valid_play_time(F.col("played_at"))).select(
        "user_id",
        play_time.instant_of_valid(F.col("played_at")).alias("played_ts"),
        F.col("track").getField("id").alias("track_id"),
        "played_at",
        "fetched_at",
    )


def _merged_captures(batch: DataFrame) -> DataFrame:
    """A batch's captures of each play as one row: the earliest and their number."""
    return batch.groupBy(*PLAY_KEY).agg(
        F.min(F.struct("fetched_at", "played_at")).alias("first"), F.count(F.lit(1)).alias("captures")
    )


def _merged_batches(log: DataFrame) -> DataFrame:
    """The captures of each play over several batches as one row; a replayed batch counts once.

    Dealt by play first, so that both steps share one shuffle."""
    return log.repartition(*PLAY_KEY).dropDuplicates([*PLAY_KEY, changelog.BATCH]).groupBy(*PLAY_KEY).agg(
        F.min("first").alias("first"), F.sum("captures").alias("captures"), F.max(changelog.BATCH).alias(changelog.BATCH)
    )


def _log(sink_dir: str) -> changelog.ChangeLog:
    return changelog.ChangeLog(f"{sink_dir}/plays", CAPTURES, _merged_batches)


def _with_calendar(plays: DataFrame) -> DataFrame:
    clock = play_time.clock_of_valid(F.col("played_at"))
    return plays.select("*", *play_time.calendar_parts(clock))


def start_play_ingest(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the ingest: distinct plays into ``sink_dir/plays`` and rejected
    rows into ``sink_dir/invalid``. Returns the two running queries."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    plays_query = (
        _valid_plays(play_source(spark, landing_dir, files_per_batch))
        .writeStream.foreachBatch(_log(sink_dir).append(_merged_captures))
        .option("checkpointLocation", f"{checkpoint_dir}/plays")
        .trigger(**trigger)
        .start()
    )
    invalid_query = (
        invalid_plays(play_source(spark, landing_dir, files_per_batch))
        .writeStream.format("parquet")
        .option("path", f"{sink_dir}/invalid")
        .option("checkpointLocation", f"{checkpoint_dir}/invalid")
        .trigger(**trigger)
        .start()
    )
    return [plays_query, invalid_query]


def ingested_plays(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current table of distinct valid plays with calendar parts."""
    plays = _log(sink_dir).read(spark).select(*PLAY_KEY, "first.played_at", F.col("first.fetched_at").alias("first_fetched_at"), "captures")
    return _with_calendar(plays).select(*INGESTED_PLAYS.names)


def rejected_plays(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Play-log rows set aside for a missing or unreadable play time."""
    return changelog.read_appended(spark, f"{sink_dir}/invalid", INVALID_PLAYS)


def start_activity_counts(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep what per-listener (weekday, hour) counts of distinct plays need.

    The counts come from merged plays, so a recapture never adds to a count and a
    play counts at the clock time of its earliest capture.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        _valid_plays(play_source(spark, landing_dir, files_per_batch))
        .writeStream.foreachBatch(_log(sink_dir).append(_merged_captures))
        .option("checkpointLocation", f"{checkpoint_dir}/activity")
        .trigger(**trigger)
        .start()
    )


def activity_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current per-listener weekday and hour counts."""
    plays = ingested_plays(spark, sink_dir)
    return plays.groupBy("user_id", "day_of_week_num", "hour").agg(F.count(F.lit(1)).alias("plays"))
