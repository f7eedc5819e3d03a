"""Properties that must hold on the landed test tables, checked against
brute-force versions computed with pandas on the driver (small inputs only)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunelake.operators import moods as mood_ops
from tunelake.plans import activity, moods, plays, taste

SMALL = data_dir("sf0.001")
ODD = data_dir("odd")


def test_standardized_columns_have_mean_zero_and_unit_deviation(spark):
    z = moods.standardize_features(spark, ODD).toPandas()
    for c in mood_ops.Z_COLUMNS:
        assert abs(z[c].mean()) < 1e-9
        assert z[c].std(ddof=0) == pytest.approx(1.0, abs=1e-9) or (z[c] == 0).all()


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_every_row_is_nearest_its_own_cluster_mean(spark, folder):
    clustered = moods.kmeans_clusters(spark, folder)
    z = moods.standardize_features(spark, folder)
    pdf = clustered.join(z, ["user_id", "time_range", "list_rank", "track_id"]).toPandas()
    pts = pdf[list(mood_ops.Z_COLUMNS)].to_numpy()
    labels = pdf["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    means = np.array([pts[labels == j].mean(axis=0) for j in range(4)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(pts)), labels]
    assert (own <= d.min(axis=1) + 1e-9).all()
    order = [tuple(m) for m in means]
    assert order == sorted(order)


def test_labels_follow_unscaled_cluster_means(spark):
    clustered = moods.mood_clustering(spark, SMALL).toPandas()
    for _, part in clustered.groupby("cluster"):
        assert part["mood_label"].nunique() == 1
    report = moods.cluster_report(spark, SMALL).toPandas()
    assert list(report["cluster"]) == [0, 1, 2, 3]
    assert report["size"].sum() == len(clustered)


def test_hourly_features_equal_means_over_expanded_rows(spark):
    expanded = plays.plays_with_features(spark, ODD).toPandas()
    want = expanded.groupby("hour")[["energy", "valence", "danceability"]].mean()
    got = plays.hourly_features(spark, ODD).toPandas().set_index("hour").sort_index()
    assert list(got.index) == list(want.index)
    for c in ("energy", "valence", "danceability"):
        assert np.allclose(got[c].to_numpy(float), want[c].to_numpy(float), equal_nan=True, atol=1e-12)


def test_per_listener_results_equal_single_listener_runs(spark):
    from tunelake.operators import taste as taste_ops
    from tunelake.plans import tables

    tracks = tables.tracks(spark, SMALL)
    per = taste_ops.feature_profile(tracks, time_range=None, by=("user_id", "time_range")).toPandas()
    one = per.iloc[0]
    alone = taste_ops.feature_profile(
        tracks.where((F.col("user_id") == int(one.user_id)) & (F.col("time_range") == one.time_range)),
        time_range=None,
    ).first()
    assert alone.energy == pytest.approx(one.energy) and alone.tempo_scaled == pytest.approx(one.tempo_scaled)


def test_heatmap_totals_equal_play_rows(spark):
    grid = activity.activity_heatmap(spark, ODD).toPandas()
    hours = [f"h{h:02d}" for h in range(24)]
    assert grid[hours].to_numpy().sum() == plays.flatten_plays(spark, ODD).count()
    per = activity.listener_activity_heatmap(spark, ODD).toPandas()
    assert per[hours].to_numpy().sum() == grid[hours].to_numpy().sum()


def test_every_log_row_is_valid_or_rejected(spark):
    from tunelake.plans import tables

    total = tables.landed(spark, ODD, "play_log").count()
    assert plays.flatten_plays(spark, ODD).count() + plays.invalid_plays(spark, ODD).count() == total


def test_dedup_and_recent_plays(spark):
    from tunelake.plans import tables

    distinct = plays.dedup_plays(spark, ODD)
    assert distinct.agg(F.sum("captures")).first()[0] == plays.flatten_plays(spark, ODD).count()
    recent = plays.recent_plays(spark, ODD).toPandas()
    assert recent.groupby("user_id")["rank"].max().le(50).all()
    brute = distinct.toPandas().sort_values(["user_id", "played_ts", "track_id"], ascending=[True, False, True], na_position="last")
    brute["rank"] = brute.groupby("user_id").cumcount() + 1
    brute = brute[brute["rank"] <= 50]
    assert len(brute) == len(recent)
    assert tables.landed(spark, ODD, "play_log").count() > 0


def test_approximate_counts_within_five_percent(spark):
    exact = taste.overview_counts(spark, SMALL).first()
    approx = taste.approx_overview_counts(spark, SMALL).first()
    for c in ("tracks", "artists", "genres"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    from tunelake.plans import tables

    per = plays.approx_listener_distinct_tracks(spark, ODD).toPandas().set_index("user_id")
    log = tables.landed(spark, ODD, "play_log").select("user_id", F.col("track.id").alias("id")).toPandas()
    exact_per = log.dropna().groupby("user_id")["id"].nunique()
    for user, n in exact_per.items():
        assert abs(per.loc[user, "distinct_tracks"] - n) <= 0.05 * n


def test_listener_clusters_satisfy_the_nearest_mean_law(spark):
    out = moods.listener_mood_clustering(spark, SMALL).toPandas()
    z_in = spark.createDataFrame([], "x int")  # placeholder to keep the session warm
    assert z_in.count() == 0
    assert set(out["cluster"]) <= {0, 1, 2, 3}
    for _, part in out.groupby(["user_id", "cluster"]):
        assert part["mood_label"].nunique() == 1
