"""Mood clustering job and the reports over its clustered table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators import listener_moods, moods
from tunelake.operators import plays as play_ops
from tunelake.plans import features, tables
from tunelake.session import output_root
from tunelake.sources import snapshots

CLUSTERED = "tracks_with_clusters"


def write_clustered_tracks(
    spark: SparkSession, tables_dir: str, show_report: bool = True, k: int = 4, seed: int = 42
) -> str:
    """Cluster the tracks table, print the cluster report, write the clustered
    table as the newest snapshot for ``tables_dir`` and return its path."""
    clustered = moods.cluster_tracks(tables.tracks(spark, tables_dir), k=k, seed=seed)
    path = snapshots.write_snapshot(clustered, output_root(spark, CLUSTERED, tables_dir))
    written = spark.read.parquet(path)
    if show_report:
        moods.cluster_report(written, k).show(truncate=False)
        moods.cluster_examples(written).show(truncate=False)
    return path


def mood_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the current tracks into four labelled moods; the reports then read the result."""
    return spark.read.parquet(write_clustered_tracks(spark, tables_dir))


def cluster_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh clustering fit of the tracks table, not written."""
    return moods.cluster_tracks(tables.tracks(spark, tables_dir))


def filter_complete_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed tracks with all five clustering features."""
    return moods.filter_complete_features(tables.tracks(spark, tables_dir))


def feature_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL counts of the clustering features."""
    return moods.feature_availability(tables.tracks(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the five features over complete rows."""
    return moods.standardize_features(tables.tracks(spark, tables_dir))


def kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means cluster of each complete row (k = 4)."""
    standardized = moods.standardize_features(tables.tracks(spark, tables_dir))
    return moods.kmeans_clusters(standardized).select(*moods.KEY, "track_id", "cluster")


def compare_cluster_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed tracks clustered with two to eight moods, to choose how many to use."""
    return moods.compare_cluster_counts(moods.standardize(moods.filter_complete_features(tables.tracks(spark, tables_dir))))


def label_moods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mood label of each clustered row from its cluster's means."""
    labelled = moods.label_moods(tables.clustered_tracks(spark, tables_dir), k=4)
    return labelled.select(*moods.KEY, "cluster", "mood_label")


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster id 0..3: mood, size and four mean features, as the clustering job prints it."""
    return moods.cluster_report(tables.clustered_tracks(spark, tables_dir))


def cluster_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three tracks of each cluster in list order, captioned."""
    return moods.cluster_examples(tables.clustered_tracks(spark, tables_dir))


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unscaled features and row count per cluster and mood."""
    return moods.cluster_summary(tables.clustered_tracks(spark, tables_dir))


def cluster_radar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster and mood: mean features with tempo min-max scaled, for a radar view."""
    return moods.cluster_radar(tables.clustered_tracks(spark, tables_dir))


def mood_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per mood label and their share, largest first."""
    return moods.mood_distribution(tables.clustered_tracks(spark, tables_dir))


def mood_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct mood labels, numbered in ascending order."""
    return moods.mood_options(tables.clustered_tracks(spark, tables_dir))


def mood_tracks(spark: SparkSession, tables_dir: str, mood: str | None = None) -> DataFrame:
    """The first twenty tracks of one mood (default: the first label) with its total."""
    return moods.mood_tracks(tables.clustered_tracks(spark, tables_dir), mood=mood)


def genre_mood_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each genre, the share of each mood among the listed tracks of its artists."""
    return moods.genre_mood_mix(tables.clustered_tracks(spark, tables_dir), tables.artists(spark, tables_dir))


def mood_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listener one playlist per mood, of their own listed tracks."""
    return moods.mood_playlists(tables.clustered_tracks(spark, tables_dir))


def listener_mood_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's share of listed tracks per mood."""
    shares = moods.mood_shares(tables.clustered_tracks(spark, tables_dir), by=("user_id",))
    return shares.select("user_id", "mood_label", "tracks", "share")


def played_moods_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plays per hour and mood of the played track."""
    distinct_plays = play_ops.dedup_plays(tables.landed(spark, tables_dir, "play_log"))
    return moods.played_moods(distinct_plays, tables.clustered_tracks(spark, tables_dir))


def listener_recent_moods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mood mix of each listener's latest 50 plays."""
    recent = play_ops.recent_plays(
        play_ops.dedup_plays(tables.landed(spark, tables_dir, "play_log")), n=50
    )
    return moods.recent_moods(recent, tables.clustered_tracks(spark, tables_dir))


def listener_mood_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's own tracks clustered into four moods."""
    return listener_moods.listener_clusters(tables.tracks(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the landed tables; tests compare with it.

COMPLETE_SQL = (
    "danceability IS NOT NULL AND energy IS NOT NULL AND valence IS NOT NULL"
    " AND acousticness IS NOT NULL AND tempo IS NOT NULL"
)

FILTER_COMPLETE_FEATURES_SQL = "WITH " + features.FLAT_TRACKS_SQL + """
SELECT user_id, time_range, list_rank, track_id, danceability, energy, valence, acousticness, tempo
FROM tracks_with_features WHERE """ + COMPLETE_SQL + "\n"

FEATURE_AVAILABILITY_SQL = "WITH " + features.FLAT_TRACKS_SQL + """,
counts AS (
  SELECT count(danceability) AS danceability, count(energy) AS energy, count(valence) AS valence,
         count(acousticness) AS acousticness, count(tempo) AS tempo
  FROM tracks_with_features
)
SELECT feature, non_null, non_null > 0 AS available
FROM counts UNPIVOT (non_null FOR feature IN (danceability, energy, valence, acousticness, tempo))
"""
