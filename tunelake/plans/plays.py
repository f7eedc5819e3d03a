"""Play-log jobs: flat plays, rejects, merged captures and latest plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import flatten
from tunelake.operators import plays as play_ops
from tunelake.plans import features, tables


def flatten_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-log rows with a valid play time and calendar parts."""
    return tables.plays(spark, tables_dir)


def invalid_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-log rows with a missing or unreadable play time."""
    return flatten.invalid_plays(tables.landed(spark, tables_dir, "play_log"))


def dedup_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct play."""
    return play_ops.dedup_plays(tables.landed(spark, tables_dir, "play_log"))


def recent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's latest 50 distinct plays."""
    return play_ops.recent_plays(dedup_plays(spark, tables_dir), n=50)


def track_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue records of every distinct track id in the play log.

    Ids are de-duplicated with a partial aggregation before the shuffle, so a
    very popular track moves once per map task, not once per play.
    """
    played = (
        tables.landed(spark, tables_dir, "play_log")
        .select(F.col("track").getField("id").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    catalogue = tables.landed(spark, tables_dir, "track_catalogue")
    return catalogue.join(played, "id", "left_semi").select(
        "id", "name", "artists", "album", "popularity", "duration_ms", "explicit",
        "preview_url", "external_url",
    )


def plays_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play with energy, valence and danceability from the listener's lists."""
    return play_ops.plays_with_features(tables.plays(spark, tables_dir), tables.tracks(spark, tables_dir))


def hourly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hour feature means, weighted by list membership."""
    return play_ops.hourly_features(tables.plays(spark, tables_dir), tables.tracks(spark, tables_dir))


def hourly_features_per_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hour feature means, each play counted once."""
    return play_ops.hourly_features_per_play(
        tables.plays(spark, tables_dir), tables.tracks(spark, tables_dir)
    )


def approx_listener_distinct_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tracks each listener played (within 5%)."""
    from tunelake.operators import approx

    return approx.approx_listener_distinct_tracks(tables.landed(spark, tables_dir, "play_log"))


# Reference SQL (DuckDB dialect) over the landed tables; tests compare with it.

# Play-log rows with validity of the play time and its clock time as written.
CHECKED_PLAYS_SQL = r"""
checked_plays AS (
  SELECT *,
         coalesce(
           regexp_full_match(played_at,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
           AND try_strptime(substr(played_at, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           AND (NOT regexp_matches(played_at, '[+-][0-9]{2}:[0-9]{2}$')
                OR (TRY_CAST(substr(played_at, -5, 2) AS INTEGER) < 24
                    AND TRY_CAST(substr(played_at, -2, 2) AS INTEGER) < 60)),
           false) AS valid,
         try_strptime(substr(played_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS clock
  FROM play_log
)"""

INVALID_PLAYS_SQL = "WITH " + CHECKED_PLAYS_SQL + """
SELECT user_id, fetched_at, played_at, track.id AS track_id,
       CASE WHEN played_at IS NULL OR played_at = '' THEN 'missing' ELSE 'unparseable' END AS reason
FROM checked_plays WHERE NOT valid
"""

TRACK_LOOKUP_SQL = """
SELECT id, name, artists, album, popularity, duration_ms, explicit, preview_url, external_url
FROM track_catalogue
WHERE id IN (SELECT track.id FROM play_log WHERE track.id IS NOT NULL)
"""

# Valid plays with their instant: the clock time minus the written offset.
PLAY_INSTANTS_SQL = CHECKED_PLAYS_SQL + r""",
valid_plays AS (
  SELECT user_id, fetched_at, played_at, track, clock,
         (clock
          + to_microseconds(coalesce(TRY_CAST(rpad(regexp_extract(played_at, '\.([0-9]{1,6})', 1), 6, '0') AS BIGINT), 0))
          - CASE WHEN regexp_matches(played_at, '[+-][0-9]{2}:[0-9]{2}$')
                 THEN (CASE WHEN substr(played_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                      * to_minutes(TRY_CAST(substr(played_at, -5, 2) AS INTEGER) * 60
                                   + TRY_CAST(substr(played_at, -2, 2) AS INTEGER))
                 ELSE INTERVAL 0 MINUTE END
         ) AS played_ts
  FROM checked_plays WHERE valid
), distinct_plays AS (
  SELECT user_id, timezone('UTC', played_ts) AS played_ts, track.id AS track_id,
         first(played_at ORDER BY fetched_at, played_at) AS played_at,
         min(fetched_at) AS first_fetched_at, count(*) AS captures
  FROM valid_plays GROUP BY user_id, played_ts, track.id
)"""

FLATTEN_PLAYS_SQL = "WITH " + CHECKED_PLAYS_SQL + """
SELECT user_id, track.id AS track_id, track.name AS track_name,
       coalesce(array_to_string(list_filter(list_transform(track.artists, lambda a: a.name),
                                            lambda x: x IS NOT NULL), ', '), '') AS artist_names,
       played_at, CAST(clock AS DATE) AS date, CAST(hour(clock) AS INTEGER) AS hour,
       dayname(clock) AS day_of_week, CAST(isodow(clock) - 1 AS INTEGER) AS day_of_week_num
FROM checked_plays WHERE valid
"""

DEDUP_PLAYS_SQL = "WITH " + PLAY_INSTANTS_SQL + "\nSELECT * FROM distinct_plays\n"

RECENT_PLAYS_SQL = "WITH " + PLAY_INSTANTS_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, played_ts, played_at, track_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY played_ts DESC, track_id ASC NULLS LAST) AS rank
  FROM distinct_plays
) WHERE rank <= 50
"""

PLAYS_WITH_FEATURES_SQL = "WITH " + features.FLAT_TRACKS_SQL + ", " + CHECKED_PLAYS_SQL + """
SELECT p.user_id, p.track.id AS track_id, p.played_at, CAST(hour(p.clock) AS INTEGER) AS hour,
       t.time_range, t.energy, t.valence, t.danceability
FROM checked_plays p
LEFT JOIN tracks_with_features t ON t.user_id = p.user_id AND t.track_id = p.track.id
WHERE p.valid
"""
