"""Audio-feature records: the current record per track, rejects, and the join
onto listed tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions.scaling import nan_to_null
from tunelake.schemas import FEATURE_DIMENSION, FEATURE_MEASURES

NULL_ID = "null_id"
EMPTY_ID = "empty_id"

# Later records win: by landing time, then batch, then position in the batch.
RECORD_ORDER = ("fetched_at", "fetch_batch", "batch_pos")


def valid_records(feature_records: DataFrame) -> DataFrame:
    """Records that can serve as a track's features: id present and not ''."""
    return feature_records.where(F.col("id").isNotNull() & (F.col("id") != ""))


def clean_measures() -> list:
    """The thirteen measures with NaN turned into NULL."""
    cols = []
    for field in FEATURE_DIMENSION.fields:
        if field.name == "id":
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return cols


def latest_per_id(records: DataFrame) -> DataFrame:
    """Keep, for each id, the record that ranks last by RECORD_ORDER, whole."""
    newest_first = Window.partitionBy("id").orderBy(*[F.desc(c) for c in RECORD_ORDER])
    return (
        records.withColumn("_n", F.row_number().over(newest_first))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def feature_dimension(feature_records: DataFrame) -> DataFrame:
    """One current feature record per track id; NaN stored as NULL."""
    latest = latest_per_id(valid_records(feature_records))
    return latest.select("id", *clean_measures())


def rejected_feature_records(feature_records: DataFrame) -> DataFrame:
    """Records with a NULL or empty id, with the reason; repeats repeat."""
    return feature_records.where(F.col("id").isNull() | (F.col("id") == "")).select(
        "fetch_batch",
        "batch_pos",
        "fetched_at",
        "id",
        F.when(F.col("id").isNull(), F.lit(NULL_ID)).otherwise(F.lit(EMPTY_ID)).alias("reason"),
    )


def features_for_tracks(track_ids: DataFrame, dimension: DataFrame) -> DataFrame:
    """Current feature records of the given track ids; unknown ids vanish."""
    wanted = track_ids.select(F.col("track_id").alias("id"))
    return dimension.join(wanted, "id", "left_semi")


def tracks_with_features(flat_tracks: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach the thirteen measures to every flat track row (row count kept).

    The record's own duration is named ``duration_ms_feature``.
    """
    measures = dimension.select(
        F.col("id").alias("_feature_id"),
        *[
            F.col(m).alias("duration_ms_feature" if m == "duration_ms" else m)
            for m in FEATURE_MEASURES
        ],
    )
    joined = flat_tracks.join(
        measures, flat_tracks["track_id"] == measures["_feature_id"], "left"
    ).drop("_feature_id")
    return joined


def tracks_without_features(flat_tracks: DataFrame, dimension: DataFrame) -> DataFrame:
    """Listed track ids with no current feature record, with their reach."""
    missing = flat_tracks.where(F.col("track_id").isNotNull()).join(
        dimension.select(F.col("id").alias("track_id")), "track_id", "left_anti"
    )
    return missing.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("list_rows"), F.count_distinct("user_id").alias("listeners")
    )
