"""Laws of the comparison of cluster counts."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunelake.operators import moods as mood_ops
from tunelake.plans import moods
from tunelake.schemas import CLUSTER_FEATURES


@pytest.fixture(scope="module")
def compared(spark):
    return moods.compare_cluster_counts(spark, data_dir("sf0.001")).toPandas()


def test_every_count_has_its_clusters_and_all_rows(spark, compared):
    rows = moods.filter_complete_features(spark, data_dir("sf0.001")).toPandas()
    z = moods.standardize_features(spark, data_dir("sf0.001")).toPandas()[list(mood_ops.Z_COLUMNS)]
    varying = int((z.std(ddof=0) > 0.5).sum())
    assert sorted(compared.k.unique()) == list(range(2, 9))
    mean, deviation = rows[list(CLUSTER_FEATURES)].mean(), rows[list(CLUSTER_FEATURES)].std(ddof=0)
    before = float("inf")
    for k, own in compared.groupby("k"):
        assert sorted(own.cluster) == list(range(k)) and own.tracks.min() > 0 and own.tracks.sum() == len(rows)
        squares = (((own[list(CLUSTER_FEATURES)] - mean) / deviation) ** 2).sum(axis=1)
        assert own.cost.sum() + (own.tracks * squares).sum() == pytest.approx(len(rows) * varying)
        assert own.cost.sum() <= before * (1 + 1e-6)
        before = own.cost.sum()


def test_counts_above_the_distinct_points_are_left_out(spark):
    rows = [(1, "short_term", k, f"t{k}", 0.1 * (k % 3), 0.5, 0.5, 0.5, 100.0) for k in range(9)]
    tracks = spark.createDataFrame(rows, "user_id long, time_range string, list_rank int, track_id string, " + ", ".join(f"{f} double" for f in CLUSTER_FEATURES))
    found = mood_ops.compare_cluster_counts(mood_ops.standardize(tracks))
    assert {tuple(r) for r in found.groupBy("k").agg(F.count("*"), F.sum("tracks")).collect()} == {(2, 2, 9), (3, 3, 9)}
    assert found.where("k = 3").agg(F.sum("cost")).first()[0] == pytest.approx(0)


def test_a_clustering_step_needs_no_query_of_its_own(spark):
    rows = [(float(x), 0.0, 0.0, 0.0, 0.0, 1.0 + (x == 3)) for x in range(6)]
    points = spark.createDataFrame(rows, [*mood_ops.Z_COLUMNS, "_w"]).repartition(3)
    mood_ops.ship_package(spark)
    first = [[0.0] * 5, [5.0, 0.0, 0.0, 0.0, 0.0]]
    means, moved = mood_ops._lloyd_step(points, first, None)
    assert moved and means == {0: [1.0, 0.0, 0.0, 0.0, 0.0], 1: [3.75, 0.0, 0.0, 0.0, 0.0]}
    assert mood_ops._lloyd_step(points, [means[0], means[1]], first) == (means, False)
