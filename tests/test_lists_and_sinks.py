"""List assembly edge cases and sink round trips. All values are made up for the tests."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.landed import T0
from tunelake.operators import lists as list_ops
from tunelake.plans import lists
from tunelake.schemas import PAGES, TRACK_ITEM
from tunelake.session import new_run_dir
from tunelake.sources import raw_json, snapshots


def page(fetch_id, no, items, requested_at=T0, fetched_delay=1, body=None, time_range="short_term"):
    text = body if body is not None else json.dumps({"items": items})
    return (fetch_id, 1, time_range, no, requested_at, requested_at + dt.timedelta(seconds=fetched_delay), text)


def test_list_rules(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        page(1, 0, [{"id": "old"}]),
        page(2, 0, [{"id": "a"}, None, {"id": "b"}], requested_at=later),
        page(2, 0, [{"id": "stale"}], requested_at=later, fetched_delay=0),
        page(2, 2, [{"id": "c"}], requested_at=later),
        page(2, 3, None, requested_at=later, body="{\"items\": ["),
        page(3, 0, None, requested_at=later + dt.timedelta(days=1), body="{\"other\": 1}"),
    ]
    df = spark.createDataFrame(rows, PAGES)
    got = [(r.list_rank, r.track_id, r.fetch_id) for r in list_ops.current_top_lists(df).orderBy("list_rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]
    bad = {r.reason for r in list_ops.quarantine_pages(df, df.limit(0)).collect()}
    assert bad == {"malformed", "no_items"}


def test_raw_json_round_trip_keeps_text(spark):
    items = spark.createDataFrame(
        [(1, "short_term", 1, {"id": "x", "name": 'tab\there, "q", new\nline 🎵', "artists": [{"id": "a", "name": "é, ü"}]})],
        "user_id bigint, time_range string, list_rank int, item " + TRACK_ITEM.simpleString(),
    )
    root = new_run_dir(spark, "test_raw_json")
    raw_json.write_raw_records(items, root)
    raw_json.write_raw_records(items.withColumn("list_rank", F.lit(2)), root)
    back = raw_json.read_raw_records(spark, root, TRACK_ITEM).collect()
    assert len(back) == 1 and back[0].list_rank == 2
    assert back[0].name == 'tab\there, "q", new\nline 🎵' and back[0].artists[0].name == "é, ü"


def test_snapshot_never_written_reads_empty(spark):
    root = new_run_dir(spark, "test_empty")
    assert snapshots.read_snapshot(spark, root, PAGES).count() == 0


def empty_as_null(df):
    """CSV cannot tell an empty string from a missing value."""
    return df.select(
        [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )


def test_truncated_json_array_file_fails(spark, tmp_path):
    target = tmp_path / "user_id=1" / "time_range=short_term"
    target.mkdir(parents=True)
    (target / "a.json").write_text('[\n  {"id": "x"},\n  {"id": "y"\n')
    with pytest.raises(Exception):
        raw_json.read_json_array_files(spark, str(tmp_path), TRACK_ITEM).collect()
    (target / "a.json").write_text('[\n  {"id": "x"},\n  {"id": "y"}\n]')
    got = raw_json.read_json_array_files(spark, str(tmp_path), TRACK_ITEM).collect()
    assert [(r.user_id, r.time_range, r.list_rank, r.item.id) for r in got] == [
        (1, "short_term", 1, "x"), (1, "short_term", 2, "y")]


def test_raw_records_are_compressed(spark, tmp_path):
    items = spark.createDataFrame([(1, "short_term", 1, ("x",))], "user_id long, time_range string, list_rank int, item struct<id: string>")
    path = raw_json.write_raw_records(items, str(tmp_path))
    assert list(Path(path).rglob("*.json.gz")) and not list(Path(path).rglob("part-*.json"))
    schema = items.schema["item"].dataType
    assert [tuple(r) for r in raw_json.read_raw_records(spark, str(tmp_path), schema).collect()] == [(1, 1, "x", "short_term")]
