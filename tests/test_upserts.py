"""Stored tables that take landed batches: results, idempotence and which buckets a merge rewrites."""

import datetime as dt
import json

import pytest

from tests.compare import rows_of_spark
from tests.conftest import data_dir
from tests.landed import T0, page_rows
from tunelake.operators import lists, upserts
from tunelake.plans import features, upserts as jobs
from tunelake.plans import lists as list_jobs
from tunelake.schemas import PAGES
from tunelake.session import new_run_dir


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES)


def _tracks(*ids):
    return [{"id": i} for i in ids]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_merges_end_at_the_batch_result(spark, folder):
    tables_dir = data_dir(folder)
    assert rows_of_spark(jobs.upsert_top_lists(spark, tables_dir)) == rows_of_spark(list_jobs.current_top_lists(spark, tables_dir))
    assert rows_of_spark(jobs.upsert_feature_dimension(spark, tables_dir)) == rows_of_spark(features.feature_dimension(spark, tables_dir))


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    root = new_run_dir(spark, "test_lists")
    store = upserts.list_store(spark, root, buckets=16)
    first = [row for user in range(40) for row in page_rows({"short_term": _tracks("a", "b", "c")}, user_id=user, page_size=2)]
    assert len(upserts.merge_list_pages(store, _pages(spark, first))) > 8
    before = dict(store.versions)
    later = page_rows({"short_term": _tracks("x")}, user_id=7, fetch_id=200, requested_at=T0 + dt.timedelta(days=1))
    (bucket,) = upserts.merge_list_pages(store, _pages(spark, later))
    assert {b for b, v in store.versions.items() if v != before[b]} == {bucket}
    both = rows_of_spark(upserts.stored_lists(store))
    assert both == rows_of_spark(lists.current_top_lists(_pages(spark, first + later)))
    # Again, an older run, and a reader that opens the table anew.
    upserts.merge_list_pages(store, _pages(spark, later))
    upserts.merge_list_pages(store, _pages(spark, first))
    assert rows_of_spark(upserts.stored_lists(upserts.list_store(spark, root, buckets=16))) == both


def test_all_readers_of_pages_agree_on_text_after_the_json(spark):
    good = page_rows({"short_term": _tracks("a", "b")})
    newer = T0 + dt.timedelta(days=1)
    for end in (" trailing", "] trailing", ', "end"]', ",1", "}"):
        bad = [(*row[:6], json.dumps({"items": _tracks("z")}) + end) for row in page_rows({"short_term": []}, fetch_id=300, requested_at=newer)]
        pages = _pages(spark, good + bad)
        current = lists.current_top_lists(pages)
        assert [r.track_id for r in current.orderBy("list_rank").collect()] == ["a", "b"]
        store = upserts.list_store(spark, new_run_dir(spark, "test_lists"), buckets=2)
        for rows in (good, bad):
            upserts.merge_list_pages(store, _pages(spark, rows))
        assert rows_of_spark(upserts.stored_lists(store)) == rows_of_spark(current)
        assert lists.list_drift(pages).count() == 0
        assert [r.reason for r in lists.quarantine_pages(pages, pages.limit(0)).collect()] == ["malformed"]


def test_a_merge_writes_what_its_batch_has_and_parts_are_folded(spark):
    root = new_run_dir(spark, "test_lists")
    store = upserts.list_store(spark, root, buckets=1)
    store.most_parts = 3
    landed = [row for user in range(20) for row in page_rows({"short_term": _tracks("a", "b", "c")}, user_id=user, page_size=2)]
    upserts.merge_list_pages(store, _pages(spark, landed))
    for day in range(1, 5):
        later = page_rows({"short_term": _tracks(f"x{day}")}, user_id=day, fetch_id=200 + day, requested_at=T0 + dt.timedelta(days=day))
        landed += later
        upserts.merge_list_pages(store, _pages(spark, later))
        if day == 1:
            assert spark.read.parquet(f"{root}/{store.versions[0][-1]}").count() == 1
        assert len(store.versions[0]) <= 3
    again = upserts.list_store(spark, root, buckets=1)
    assert again.versions == store.versions
    assert rows_of_spark(upserts.stored_lists(again)) == rows_of_spark(lists.current_top_lists(_pages(spark, landed)))


def test_a_day_lies_in_few_files_however_many_the_table_has(spark):
    rows = [row for day in range(3) for user in range(40) for row in page_rows({"short_term": _tracks("a")}, user_id=user, requested_at=T0 + dt.timedelta(days=day))]
    pages = _pages(spark, rows).repartition(40)
    by_day, days = jobs.land_by_day(spark, pages, "test_by_day")
    assert by_day.count() == len(rows)
    assert len(by_day.inputFiles()) <= len(days) + int(spark.conf.get("spark.sql.shuffle.partitions"))
