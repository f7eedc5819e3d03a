"""The derived tables every job starts from, built from a folder of landed tables.

Each builder is lazy except ``clustered_tracks``, which reads the newest table that
the clustering job wrote for the folder, and runs the job if there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators import features, flatten
from tunelake.operators.moods import ClusteringError
from tunelake.session import output_root
from tunelake.sources import snapshots
from tunelake.sources.landed import read_landed



def landed(spark: SparkSession, tables_dir: str, name: str, required: bool = True) -> DataFrame:
    return read_landed(spark, tables_dir, name, required=required)


def feature_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_dimension(landed(spark, tables_dir, "feature_records", required=False))


def flat_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.flatten_tracks(landed(spark, tables_dir, "track_pages", required=False))


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks table: current list rows with their audio features."""
    return features.tracks_with_features(
        flat_tracks(spark, tables_dir), feature_dimension(spark, tables_dir)
    )


def artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artists table: current top-artist list rows, flattened."""
    return flatten.flatten_artists(landed(spark, tables_dir, "artist_pages", required=False))


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recently_played table: valid play-log rows with calendar parts."""
    return flatten.flatten_plays(landed(spark, tables_dir, "play_log", required=False))


def clustered_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks table clustered into moods, as the clustering job last wrote it."""
    from tunelake.plans import moods as mood_plans

    path = snapshots.latest_version(spark, output_root(spark, mood_plans.CLUSTERED, tables_dir))
    return spark.read.parquet(path or mood_plans.write_clustered_tracks(spark, tables_dir))


def clustered_tracks_if_any(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """``clustered_tracks``, or None when the tracks have no features to cluster by."""
    try:
        return clustered_tracks(spark, tables_dir)
    except ClusteringError:
        return None
