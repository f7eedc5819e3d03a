"""Build small landed tables for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from tunelake.schemas import FEATURE_RECORDS, PAGES, PLAY_LOG, TRACK_CATALOGUE

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 10, 12, 0, tzinfo=UTC)


def page_rows(lists: dict, user_id: int = 1, fetch_id: int = 100, page_size: int = 50, requested_at=T0):
    """Pages of one fetch run: {range: [item, ...]} split into pages."""
    rows = []
    for time_range, items in lists.items():
        pages = [items[i : i + page_size] for i in range(0, max(len(items), 1), page_size)] or [[]]
        for no, page in enumerate(pages):
            body = json.dumps({"items": page, "limit": page_size, "offset": no * page_size, "total": len(items)})
            rows.append((fetch_id, user_id, time_range, no, requested_at, requested_at + dt.timedelta(seconds=no + 1), body))
    return rows


def write_landed(spark: SparkSession, folder: str, track_pages=(), artist_pages=(), feature_records=(), play_log=(), catalogue=()):
    for name, rows, schema in (
        ("track_pages", track_pages, PAGES),
        ("artist_pages", artist_pages, PAGES),
        ("feature_records", feature_records, FEATURE_RECORDS),
        ("play_log", play_log, PLAY_LOG),
        ("track_catalogue", catalogue, TRACK_CATALOGUE),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
