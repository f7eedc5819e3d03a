"""Audio-feature jobs: the current record per track and its join onto lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators import features
from tunelake.plans import lists as list_plans
from tunelake.plans import tables


def feature_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current audio-feature record per track id."""
    return features.feature_dimension(tables.landed(spark, tables_dir, "feature_records"))


def rejected_feature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature records with a NULL or empty id."""
    return features.rejected_feature_records(tables.landed(spark, tables_dir, "feature_records"))


def features_for_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current feature records of every distinct listed track id."""
    return features.features_for_tracks(
        list_plans.distinct_track_ids(spark, tables_dir), feature_dimension(spark, tables_dir)
    )


def tracks_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks table: flat current list rows with their audio features."""
    return tables.tracks(spark, tables_dir)


def tracks_without_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed track ids without a usable feature record, and their reach."""
    return features.tracks_without_features(
        tables.flat_tracks(spark, tables_dir), tables.feature_dimension(spark, tables_dir)
    )


def flatten_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per current top-track list item."""
    return tables.flat_tracks(spark, tables_dir)


# Reference SQL (DuckDB dialect) over the landed tables; tests compare with it.

FEATURE_DIMENSION_SQL = """
SELECT id,
       CASE WHEN isnan(danceability) THEN NULL ELSE danceability END AS danceability,
       CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
       key,
       CASE WHEN isnan(loudness) THEN NULL ELSE loudness END AS loudness,
       mode,
       CASE WHEN isnan(speechiness) THEN NULL ELSE speechiness END AS speechiness,
       CASE WHEN isnan(acousticness) THEN NULL ELSE acousticness END AS acousticness,
       CASE WHEN isnan(instrumentalness) THEN NULL ELSE instrumentalness END AS instrumentalness,
       CASE WHEN isnan(liveness) THEN NULL ELSE liveness END AS liveness,
       CASE WHEN isnan(valence) THEN NULL ELSE valence END AS valence,
       CASE WHEN isnan(tempo) THEN NULL ELSE tempo END AS tempo,
       duration_ms, time_signature
FROM feature_records
WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY fetched_at DESC, fetch_batch DESC, batch_pos DESC) = 1
"""

REJECTED_FEATURE_RECORDS_SQL = """
SELECT fetch_batch, batch_pos, fetched_at, id,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'empty_id' END AS reason
FROM feature_records
WHERE id IS NULL OR id = ''
"""

TRACKS_WITHOUT_FEATURES_SQL = "WITH " + list_plans.CURRENT_ITEMS_SQL.format(pages="track_pages") + """,
valid_ids AS (SELECT DISTINCT id FROM feature_records WHERE id IS NOT NULL AND id <> ''),
listed AS (
  SELECT user_id, json_extract_string(item, '$.id') AS track_id FROM current_track_pages
)
SELECT track_id, count(*) AS list_rows, count(DISTINCT user_id) AS listeners
FROM listed
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM valid_ids)
GROUP BY track_id
"""

# Flat rows of the current top-track lists, as flatten_tracks builds them.
FLAT_TRACKS_SQL = list_plans.CURRENT_ITEMS_SQL.format(pages="track_pages") + """,
flat_tracks AS (
  SELECT user_id, time_range, list_rank,
         json_extract_string(item, '$.id') AS track_id,
         json_extract_string(item, '$.name') AS track_name,
         coalesce(array_to_string(list_filter(json_extract_string(item, '$.artists[*].name'),
                                              lambda x: x IS NOT NULL), ', '), '') AS artist_names,
         coalesce(array_to_string(list_filter(json_extract_string(item, '$.artists[*].id'),
                                              lambda x: x IS NOT NULL), ', '), '') AS artist_ids,
         json_extract_string(item, '$.artists[0].name') AS primary_artist,
         json_extract_string(item, '$.album.name') AS album_name,
         json_extract_string(item, '$.album.id') AS album_id,
         TRY_CAST(json_extract(item, '$.popularity') AS INTEGER) AS popularity,
         TRY_CAST(json_extract(item, '$.duration_ms') AS BIGINT) AS duration_ms,
         coalesce(TRY_CAST(json_extract(item, '$.explicit') AS BOOLEAN), false) AS explicit,
         json_extract_string(item, '$.preview_url') AS preview_url,
         json_extract_string(item, '$.external_urls.web') AS external_url
  FROM current_track_pages
), feature_dimension AS (""" + FEATURE_DIMENSION_SQL + """),
tracks_with_features AS (
  SELECT t.*, f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness,
         f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo,
         f.duration_ms AS duration_ms_feature, f.time_signature
  FROM flat_tracks t LEFT JOIN feature_dimension f ON t.track_id = f.id
)"""

FLATTEN_TRACKS_SQL = "WITH " + FLAT_TRACKS_SQL + "\nSELECT * FROM flat_tracks\n"

TRACKS_WITH_FEATURES_SQL = "WITH " + FLAT_TRACKS_SQL + "\nSELECT * FROM tracks_with_features\n"

FEATURES_FOR_TRACKS_SQL = "WITH " + FLAT_TRACKS_SQL + """
SELECT * FROM feature_dimension
WHERE id IN (SELECT track_id FROM flat_tracks WHERE track_id IS NOT NULL)
"""

