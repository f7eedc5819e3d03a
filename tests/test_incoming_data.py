"""Odd but possible input: wrong clocks, late captures, missing tables, broken JSON, few points.
All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunelake.operators import activity as activity_ops
from tunelake.operators import moods as mood_ops
from tunelake.operators.plays import dedup_plays
from tunelake.plans import moods, taste
from tunelake.schemas import PLAY_LOG
from tunelake.session import new_run_dir
from tunelake.sources.pages import page_problem
from tunelake.sources.raw_json import read_json_array_files
from tunelake.schemas import TRACK_ITEM
from tunelake.streaming import plays as play_stream
from tests.conftest import data_dir


def _play(user, fetched, played_at, track):
    return {"user_id": user, "fetched_at": fetched, "played_at": played_at, "track": {"id": track}}


def test_play_streams_lose_nothing_across_a_restart(spark):
    day = dt.datetime(2024, 7, 1)
    first = [
        _play(1, day, "2024-07-01T10:00:00Z", "a"),
        _play(1, day, "2024-12-01T10:00:00Z", "ahead"),  # a device clock five months ahead
        _play(2, day + dt.timedelta(hours=1), "2024-07-01T15:30:00+05:30", "b"),
    ]
    second = [
        _play(1, day + dt.timedelta(days=2), "2024-07-02T10:00:00Z", "c"),
        _play(2, day, "2024-07-01T10:00:00Z", "b"),  # an earlier capture of the same play, written in UTC
        _play(1, day + dt.timedelta(days=90), "2024-06-01T10:00:00Z", "late"),
    ]
    root = new_run_dir(spark, "test_play_stream")
    for rows in (first, second):
        spark.createDataFrame(rows, PLAY_LOG).write.mode("append").parquet(f"{root}/landing")
        for query in play_stream.start_play_ingest(spark, f"{root}/landing", f"{root}/out", f"{root}/check"):
            query.awaitTermination()
        play_stream.start_activity_counts(spark, f"{root}/landing", f"{root}/counts", f"{root}/check2").awaitTermination()
    want = dedup_plays(spark.createDataFrame(first + second, PLAY_LOG))
    got = play_stream.ingested_plays(spark, f"{root}/out")
    assert want.count() == 5
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    counts = {(r.user_id, r.hour): r.plays for r in play_stream.activity_counts(spark, f"{root}/counts").where("user_id = 2").collect()}
    assert counts == {(2, 10): 1}


def _points(spark, values):
    rows = [tuple(float(v) for _ in mood_ops.Z_COLUMNS) for v in values]
    return spark.createDataFrame(rows, list(mood_ops.Z_COLUMNS))


@pytest.mark.parametrize("values, clusters", [([0, 1, 2, 3] * 5, 4), ([0, 1, 2] * 2, 3), ([0, 0, 0, 0, 0, 1, 2, 3, 50], 4)])
def test_clusters_of_few_distinct_points(spark, values, clusters):
    found = mood_ops.kmeans_clusters(_points(spark, values), k=4)
    assert found.count() == len(values)
    assert found.select("cluster").distinct().count() == clusters


def test_too_few_rows_for_the_clusters_fail(spark):
    with pytest.raises(mood_ops.ClusteringError):
        mood_ops.kmeans_clusters(_points(spark, [1, 2, 3]), k=4)


def _tables_without(spark, *missing):
    root = new_run_dir(spark, "test_tables")
    for name in ("track_pages", "artist_pages", "feature_records", "play_log", "track_catalogue"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (table.limit(0) if name in missing else table).write.parquet(f"{root}/{name}.parquet")
    return root


def test_overview_without_features_has_no_moods(spark):
    root = _tables_without(spark, "feature_records")
    row = taste.overview_counts(spark, root).first()
    assert row.moods is None and row.tracks > 0
    assert taste.listener_overview(spark, root).where("moods IS NOT NULL").count() == 0


def test_clustering_follows_new_pages(spark):
    root = _tables_without(spark)
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    before = moods.mood_clustering(spark, root).count()
    pages = spark.read.parquet(f"{root}/track_pages.parquet")
    extra = spark.createDataFrame(pages.limit(20).collect(), pages.schema).withColumn("user_id", F.col("user_id") + 1_000_000)
    extra.write.mode("append").parquet(f"{root}/track_pages.parquet")
    after = moods.mood_clustering(spark, root).count()
    assert after > before
    assert moods.mood_distribution(spark, root).agg(F.sum("tracks")).first()[0] == after
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_page_bodies_are_exactly_one_json_object(spark):
    bodies = {'{"items": []}': None, '{"items": []} x': "malformed", '{"items": []}, {}': "malformed", '{"items": [], "a": 1, "a": 2}': None, "": "malformed", "[]": "no_items"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", page_problem(F.col("body")).alias("why"))
    assert {r.body: r.why for r in rows.collect()} == bodies


@pytest.mark.parametrize("text", ["", "[] x", '{"id": "a"}'])
def test_files_other_than_one_json_array_fail(spark, text):
    root = new_run_dir(spark, "test_arrays")
    files = spark.createDataFrame([(1, "short_term", text), (2, "short_term", '[{"id": "b"}]')], "user_id long, time_range string, value string")
    files.repartition(2, "user_id").write.option("lineSep", "\n").partitionBy("user_id", "time_range").text(root)
    with pytest.raises(Exception, match="not exactly one JSON array"):
        read_json_array_files(spark, root, TRACK_ITEM).collect()


def test_weeks_follow_iso_8601(spark):
    plays = spark.createDataFrame([(1, "2024-12-30T01:00:00Z"), (1, "2024-12-29T23:00:00-05:00"), (1, "2024-12-29T10:00:00Z")], "user_id long, played_at string")
    rows = {(r.iso_year, r.iso_week, str(r.week_start), r.plays) for r in activity_ops.weekly_activity(plays).collect()}
    assert rows == {(2025, 1, "2024-12-30", 1), (2024, 52, "2024-12-23", 2)}
