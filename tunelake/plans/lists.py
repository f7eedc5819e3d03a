"""Top-list jobs over landed response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators import lists
from tunelake.plans.tables import landed


def current_top_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's latest top-track list per range, as ranked track ids."""
    return lists.current_top_lists(landed(spark, tables_dir, "track_pages"))


def scan_track_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered top-track items of every run."""
    return lists.run_track_items(landed(spark, tables_dir, "track_pages"))


def scan_artist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered top-artist items of every run."""
    return lists.run_artist_items(landed(spark, tables_dir, "artist_pages"))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable top-list pages with the reason."""
    return lists.quarantine_pages(
        landed(spark, tables_dir, "track_pages"), landed(spark, tables_dir, "artist_pages")
    )


def list_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks entering and leaving each top list between consecutive fetch runs, with rank changes."""
    return lists.list_drift(landed(spark, tables_dir, "track_pages"))


def distinct_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct track ids on any current top-track list."""
    return lists.distinct_track_ids(current_top_lists(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the landed tables registered as views
# under their own names; tests compare the jobs above with it.

# Usable pages of a pages table with their items as a list of JSON values.
PARSED_PAGES_SQL = """
parsed_{pages} AS (
  SELECT fetch_id, user_id, time_range, page_no, requested_at, fetched_at, body,
         CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM {pages}
), classified_{pages} AS (
  SELECT *,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN doc IS NULL THEN 'malformed'
              WHEN json_type(doc) <> 'OBJECT'
                   OR coalesce(json_type(doc, '$.items'), '') <> 'ARRAY' THEN 'no_items'
         END AS reason,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.items') = 'ARRAY'
              THEN try_cast(json_extract(doc, '$.items') AS JSON[]) END AS items
  FROM parsed_{pages}
)"""

# Items of each listener's current list per range, in list order.
CURRENT_ITEMS_SQL = PARSED_PAGES_SQL + """,
chosen_{pages} AS (
  SELECT * FROM classified_{pages} WHERE items IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY user_id, time_range
                             ORDER BY requested_at DESC, fetch_id DESC) = 1
), latest_{pages} AS (
  SELECT * FROM chosen_{pages}
  QUALIFY row_number() OVER (PARTITION BY user_id, time_range, page_no
                             ORDER BY fetched_at DESC) = 1
), exploded_{pages} AS (
  SELECT user_id, time_range, fetch_id, requested_at, page_no,
         unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM latest_{pages}
), current_{pages} AS (
  SELECT user_id, time_range, fetch_id, requested_at, item,
         CAST(row_number() OVER (PARTITION BY user_id, time_range
                                 ORDER BY page_no, pos) AS INTEGER) AS list_rank
  FROM exploded_{pages} WHERE item IS NOT NULL
)"""

CURRENT_TOP_LISTS_SQL = "WITH " + CURRENT_ITEMS_SQL.format(pages="track_pages") + """
SELECT user_id, time_range, list_rank, json_extract_string(item, '$.id') AS track_id,
       fetch_id, requested_at
FROM current_track_pages
"""

DISTINCT_TRACK_IDS_SQL = "WITH " + CURRENT_ITEMS_SQL.format(pages="track_pages") + """
SELECT DISTINCT json_extract_string(item, '$.id') AS track_id
FROM current_track_pages WHERE json_extract_string(item, '$.id') IS NOT NULL
"""

SCAN_TRACK_PAGES_SQL = "WITH " + PARSED_PAGES_SQL.format(pages="track_pages") + """,
latest AS (
  SELECT * FROM classified_track_pages WHERE items IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetch_id, time_range, page_no
                             ORDER BY fetched_at DESC) = 1
), exploded AS (
  SELECT fetch_id, user_id, time_range, requested_at, page_no,
         unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM latest
)
SELECT fetch_id, user_id, time_range, requested_at,
       CAST(row_number() OVER (PARTITION BY fetch_id, time_range ORDER BY page_no, pos) AS INTEGER)
         AS list_rank,
       json_extract_string(item, '$.id') AS track_id,
       json_extract_string(item, '$.name') AS track_name
FROM exploded WHERE item IS NOT NULL
"""

QUARANTINE_BAD_PAGES_SQL = (
    "WITH "
    + PARSED_PAGES_SQL.format(pages="track_pages")
    + ","
    + PARSED_PAGES_SQL.format(pages="artist_pages")
    + """
SELECT DISTINCT 'tracks' AS dataset, fetch_id, user_id, time_range, page_no, fetched_at, reason
FROM classified_track_pages WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'artists' AS dataset, fetch_id, user_id, time_range, page_no, fetched_at, reason
FROM classified_artist_pages WHERE reason IS NOT NULL
"""
)

SCAN_ARTIST_PAGES_SQL = "WITH " + PARSED_PAGES_SQL.format(pages="artist_pages") + """,
latest AS (
  SELECT * FROM classified_artist_pages WHERE items IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetch_id, time_range, page_no
                             ORDER BY fetched_at DESC) = 1
), exploded AS (
  SELECT fetch_id, user_id, time_range, requested_at, page_no,
         unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM latest
)
SELECT fetch_id, user_id, time_range, requested_at,
       CAST(row_number() OVER (PARTITION BY fetch_id, time_range ORDER BY page_no, pos) AS INTEGER)
         AS list_rank,
       json_extract_string(item, '$.id') AS artist_id,
       json_extract_string(item, '$.name') AS artist_name,
       TRY_CAST(json_extract(item, '$.genres') AS VARCHAR[]) AS genres
FROM exploded WHERE item IS NOT NULL
"""
