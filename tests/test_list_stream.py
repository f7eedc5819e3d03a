"""The stream of top-list pages: current lists, and unreadable pages set aside once."""

import datetime as dt

from tests.compare import rows_of_spark
from tests.landed import T0, page_rows
from tunelake.operators.lists import current_top_lists
from tunelake.schemas import PAGES
from tunelake.session import new_run_dir
from tunelake.streaming import lists


def test_lists_follow_the_newest_run_over_batches_and_restarts(spark):
    root = new_run_dir(spark, "test_list_stream")
    newer = page_rows({"short_term": [{"id": i} for i in "abc"]}, fetch_id=200, page_size=2, requested_at=T0 + dt.timedelta(days=1))
    older = page_rows({"short_term": [{"id": "z"}]}, fetch_id=100)
    broken = [(*older[0][:6], "{")]  # a page cut short, made up for the test
    for rows in (newer[1:] + broken, older + broken, newer[:1]):
        spark.createDataFrame(rows, PAGES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        for query in lists.start_top_list_snapshots(spark, f"{root}/landing", f"{root}/store", f"{root}/checkpoint"):
            query.awaitTermination()
    assert rows_of_spark(lists.current_lists(spark, f"{root}/store")) == rows_of_spark(current_top_lists(spark.createDataFrame(newer + older, PAGES)))
    assert [r.reason for r in lists.quarantined_pages(spark, f"{root}/store").collect()] == ["malformed"]
