"""Similar listeners against a comparison of all pairs, on profiles made up for the test."""

import numpy as np
import pytest

from tunelake.operators import similar

SCHEMA = "user_id long, time_range string, danceability double, energy double, valence double, acousticness double, tempo_scaled double, tempo double"


def _all_pairs(rows, n):
    want = set()
    for time_range in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == time_range and None not in r[2:7]]
        points, ids = np.array([r[2:7] for r in own]), np.array([r[0] for r in own])
        for me, point in zip(ids, points):
            distance = np.round(np.sqrt(((points - point) ** 2).sum(axis=1)), 9)
            order = [k for k in np.lexsort((ids, distance)) if ids[k] != me][:n]
            want |= {(int(me), time_range, rank, int(ids[k]), float(distance[k])) for rank, k in enumerate(order, 1)}
    return want


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.random((6, 5))
    rows = []
    for user in range(700):
        point = np.clip(centres[user % 6] + rng.normal(0, 0.05, 5), 0, 1) if user % 10 else rng.random(5)
        rows.append((user, "short_term", *map(float, point), 120.0))
        if user % 3 == 0:
            rows.append((user, "long_term", *map(float, np.round(point, 1)), 90.0))  # many ties and equal profiles
    rows += [(1000 + k, "short_term", 0.5, 0.5, 0.5, 0.5, 0.5, None) for k in range(60)]
    rows += [(2000, "short_term", None, 0.5, 0.5, 0.5, 0.5, None), *((3000 + k, "medium_term", 0.1 * k, 0.2, 0.3, 0.4, 0.5, None) for k in range(3))]
    return rows


@pytest.mark.parametrize("settings", [{}, {"cell_points": 20, "visitors_per_task": 50}, {"cell_points": 5, "n": 3}])
def test_equals_comparing_all_pairs(spark, rows, settings):
    found = similar.similar_listeners(spark.createDataFrame(rows, SCHEMA), **settings)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == _all_pairs(rows, settings.get("n", 10))


def test_plan_has_no_cross_join_and_empty_input_works(spark, rows, capsys):
    similar.similar_listeners(spark.createDataFrame(rows[:50], SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert similar.similar_listeners(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = similar.similar_listeners(spark.createDataFrame([(1, "short_term", 0.1, 0.2, 0.3, 0.4, 0.5, 80.0)], SCHEMA))
    assert alone.count() == 0
