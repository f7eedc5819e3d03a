"""Changes of top lists between fetch runs. All listeners and tracks are made up for the test."""

import datetime as dt

from tests.landed import T0, page_rows
from tunelake.operators.lists import list_drift
from tunelake.schemas import PAGES


def test_tracks_enter_leave_and_stay(spark):
    runs = [["a", "b", "c"], ["b", "d", "b", None], [], ["d"]]
    pages = []
    for n, ids in enumerate(runs):
        items = [{"id": x, "name": "made up"} for x in ids]
        pages += page_rows({"short_term": items}, fetch_id=10 - n, requested_at=T0 + dt.timedelta(days=n))
    drift = list_drift(spark.createDataFrame(pages + pages[:2], PAGES))
    found = {(r.fetch_id, r.track_id): (r.change, r.previous_rank, r.new_rank, r.rank_change) for r in drift.collect()}
    assert found == {
        (9, "a"): ("left", 1, None, None),
        (9, "b"): ("stayed", 2, 1, 1),
        (9, "c"): ("left", 3, None, None),
        (9, "d"): ("entered", None, 2, None),
        (8, "b"): ("left", 1, None, None),
        (8, "d"): ("left", 2, None, None),
        (7, "d"): ("entered", None, 1, None),
    }
