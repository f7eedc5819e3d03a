"""Dashboard jobs over the tracks and artists tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators import plays as play_ops
from tunelake.operators import similar, taste, trends
from tunelake.plans import features, tables
from tunelake.plans.lists import CURRENT_ITEMS_SQL
from tunelake.plans.plays import DEDUP_PLAYS_SQL


def filter_time_range(spark: SparkSession, tables_dir: str, time_range: str | None = "short_term") -> DataFrame:
    """Tracks rows of one range (default short_term); 'All' keeps all."""
    return taste.filter_time_range(tables.tracks(spark, tables_dir), time_range)


def select_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks rows projected onto the display columns that exist."""
    return taste.select_available(tables.tracks(spark, tables_dir))


def top_genres(spark: SparkSession, tables_dir: str, time_range: str | None = None, n: int = 10) -> DataFrame:
    """The most frequent genres over listed artists."""
    return taste.top_genres(tables.artists(spark, tables_dir), time_range=time_range, n=n)


def top_artists(spark: SparkSession, tables_dir: str, time_range: str | None = None, n: int = 10) -> DataFrame:
    """The artist names listed most often."""
    return taste.top_artists(tables.artists(spark, tables_dir), time_range=time_range, n=n)


def top_genres_by_range(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top genres of each time range side by side."""
    return taste.top_genres(tables.artists(spark, tables_dir), n=n, by=("time_range",))


def feature_profile(spark: SparkSession, tables_dir: str, time_range: str | None = "short_term") -> DataFrame:
    """Average features of one range with tempo on a 0-1 scale."""
    return taste.feature_profile(tables.tracks(spark, tables_dir), time_range=time_range)


def feature_profile_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average features of each time range."""
    return taste.feature_profile(tables.tracks(spark, tables_dir), time_range=None, by=("time_range",))


def feature_histogram(spark: SparkSession, tables_dir: str, feature: str = "danceability") -> DataFrame:
    """30-bin histogram of one feature."""
    return taste.feature_histogram(tables.tracks(spark, tables_dir), feature=feature)


def energy_valence_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valence (x) against energy (y) per range."""
    return taste.scatter_points(tables.tracks(spark, tables_dir), "valence", "energy")


def tempo_danceability_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Danceability (x) against tempo (y) per range."""
    return taste.scatter_points(tables.tracks(spark, tables_dir), "danceability", "tempo")


def overview_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracks, artists, genres and mood labels across all listeners."""
    return taste.overview_counts(
        tables.tracks(spark, tables_dir),
        tables.artists(spark, tables_dir),
        tables.clustered_tracks_if_any(spark, tables_dir),
    )


def listener_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline counts per listener."""
    return taste.overview_counts(
        tables.tracks(spark, tables_dir),
        tables.artists(spark, tables_dir),
        tables.clustered_tracks_if_any(spark, tables_dir),
        by=("user_id",),
    )


def listener_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 15 most frequent short-term genres."""
    return taste.top_genres(
        tables.artists(spark, tables_dir), time_range="short_term", n=15, by=("user_id",)
    )


def listener_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 15 most listed short-term artist names."""
    return taste.top_artists(
        tables.artists(spark, tables_dir), time_range="short_term", n=15, by=("user_id",)
    )


def listener_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average features per listener and range."""
    return taste.feature_profile(
        tables.tracks(spark, tables_dir), time_range=None, by=("user_id", "time_range")
    )


def similar_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listener and range, the ten listeners with the most similar feature profile."""
    return similar.similar_listeners(listener_feature_profile(spark, tables_dir))


def genre_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre's plays and share of all listening, month by month."""
    plays = play_ops.dedup_plays(tables.landed(spark, tables_dir, "play_log"))
    return trends.genre_evolution(plays, tables.landed(spark, tables_dir, "track_catalogue"), tables.artists(spark, tables_dir))


def approx_overview_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tracks, artists and genres (within 5%)."""
    from tunelake.operators import approx, lists

    track_ids = lists.current_top_lists(tables.landed(spark, tables_dir, "track_pages"))
    return approx.approx_overview_counts(track_ids, tables.artists(spark, tables_dir))


def flatten_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per current top-artist list item."""
    return tables.artists(spark, tables_dir)


# Reference SQL (DuckDB dialect) over the landed tables; tests compare with it.

# Genre pieces of each current artist row: the genres array joined with ", ",
# split on "," and stripped of edge white space as Python's str.strip() does.
GENRE_PIECES_SQL = "WITH " + CURRENT_ITEMS_SQL.format(pages="artist_pages") + r""",
artist_rows AS (
  SELECT user_id, time_range, list_rank,
         coalesce(array_to_string(list_filter(try_cast(json_extract(item, '$.genres') AS VARCHAR[]),
                                              lambda x: x IS NOT NULL), ', '), '') AS genres
  FROM current_artist_pages
), pieces AS (
  SELECT user_id, time_range,
         regexp_replace(unnest(string_split(genres, ',')),
           '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS genre
  FROM artist_rows WHERE genres <> ''
)"""

TOP_GENRES_SQL = GENRE_PIECES_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, genre, n_rows FROM (
  SELECT genre, count(*) AS n_rows,
         row_number() OVER (ORDER BY count(*) DESC, genre) AS rank
  FROM pieces GROUP BY genre
) WHERE rank <= 10
"""

LISTENER_TOP_GENRES_SQL = GENRE_PIECES_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, genre, n_rows FROM (
  SELECT user_id, genre, count(*) AS n_rows,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) AS rank
  FROM pieces WHERE time_range = 'short_term' GROUP BY user_id, genre
) WHERE rank <= 15
"""

TOP_ARTISTS_SQL = "WITH " + CURRENT_ITEMS_SQL.format(pages="artist_pages") + """,
named AS (
  SELECT user_id, list_rank, json_extract_string(item, '$.name') AS artist_name,
         CASE time_range WHEN 'short_term' THEN 0 WHEN 'medium_term' THEN 1
                         WHEN 'long_term' THEN 2 ELSE 3 END AS range_no
  FROM current_artist_pages
)
SELECT CAST(rank AS INTEGER) AS rank, artist_name, n_rows FROM (
  SELECT artist_name, count(*) AS n_rows,
         row_number() OVER (ORDER BY count(*) DESC, min((user_id, range_no, list_rank))) AS rank
  FROM named WHERE artist_name IS NOT NULL GROUP BY artist_name
) WHERE rank <= 10
"""

TOP_GENRES_BY_RANGE_SQL = GENRE_PIECES_SQL + """
SELECT time_range, CAST(rank AS INTEGER) AS rank, genre, n_rows FROM (
  SELECT time_range, genre, count(*) AS n_rows,
         row_number() OVER (PARTITION BY time_range ORDER BY count(*) DESC, genre) AS rank
  FROM pieces GROUP BY time_range, genre
) WHERE rank <= 10
"""

LISTENER_TOP_ARTISTS_SQL = "WITH " + CURRENT_ITEMS_SQL.format(pages="artist_pages") + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, artist_name, n_rows FROM (
  SELECT user_id, json_extract_string(item, '$.name') AS artist_name, count(*) AS n_rows,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(list_rank)) AS rank
  FROM current_artist_pages
  WHERE time_range = 'short_term' AND json_extract_string(item, '$.name') IS NOT NULL
  GROUP BY user_id, json_extract_string(item, '$.name')
) WHERE rank <= 15
"""

FLATTEN_ARTISTS_SQL = "WITH " + CURRENT_ITEMS_SQL.format(pages="artist_pages") + """
SELECT user_id, time_range, list_rank,
       json_extract_string(item, '$.id') AS artist_id,
       json_extract_string(item, '$.name') AS artist_name,
       coalesce(array_to_string(list_filter(TRY_CAST(json_extract(item, '$.genres') AS VARCHAR[]),
                                            lambda x: x IS NOT NULL), ', '), '') AS genres,
       TRY_CAST(json_extract(item, '$.popularity') AS INTEGER) AS popularity,
       coalesce(TRY_CAST(json_extract(item, '$.followers.total') AS BIGINT), 0) AS followers,
       json_extract_string(item, '$.external_urls.web') AS external_url
FROM current_artist_pages
"""

FILTER_TIME_RANGE_SQL = "WITH " + features.FLAT_TRACKS_SQL + """
SELECT * FROM tracks_with_features WHERE time_range = 'short_term'
"""

SELECT_AVAILABLE_SQL = "WITH " + features.FLAT_TRACKS_SQL + """
SELECT track_name, primary_artist, energy, valence, danceability FROM tracks_with_features
"""

ENERGY_VALENCE_POINTS_SQL = "WITH " + features.FLAT_TRACKS_SQL + """
SELECT user_id, time_range, list_rank, track_name, valence AS x, energy AS y, time_range AS series
FROM tracks_with_features WHERE valence IS NOT NULL AND energy IS NOT NULL
"""

TEMPO_DANCEABILITY_POINTS_SQL = "WITH " + features.FLAT_TRACKS_SQL + """
SELECT user_id, time_range, list_rank, track_name, danceability AS x, tempo AS y, time_range AS series
FROM tracks_with_features WHERE danceability IS NOT NULL AND tempo IS NOT NULL
"""

GENRE_EVOLUTION_SQL = f"""
WITH flat_artists AS ({FLATTEN_ARTISTS_SQL}), plays AS ({DEDUP_PLAYS_SQL}),
artist_genres AS (
  SELECT DISTINCT artist_id, trim(unnest(string_split(genres, ',')), E' \\t\\n\\r') AS genre FROM flat_artists WHERE genres <> ''
), credits AS (
  SELECT id AS track_id, unnest(artists).id AS artist_id FROM track_catalogue
), track_genres AS (
  SELECT DISTINCT track_id, genre FROM credits JOIN artist_genres USING (artist_id)
), monthly AS (
  SELECT CAST(date_trunc('month', CAST(left(played_at, 10) AS DATE)) AS DATE) AS month, track_id FROM plays
), totals AS (
  SELECT month, count(*) AS month_plays FROM monthly GROUP BY month
)
SELECT month, genre, count(*) AS plays, month_plays, count(*) / month_plays AS share
FROM monthly JOIN track_genres USING (track_id) JOIN totals USING (month)
GROUP BY month, genre, month_plays
"""
