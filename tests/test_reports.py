"""Mood reports, per-listener views and histograms against brute-force pandas
versions computed from the same clustered or flat tables (small inputs only)."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tunelake.plans import activity, moods, plays, taste

ODD = data_dir("odd")
SMALL = data_dir("sf0.001")
RANGE_NO = {"short_term": 0, "medium_term": 1, "long_term": 2}


def in_source_order(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.assign(_r=pdf["time_range"].map(RANGE_NO))
    return pdf.sort_values(["user_id", "_r", "list_rank"]).drop(columns="_r")


def genre_pieces(text):
    if text is None or text == "":
        return []
    return [p.strip() for p in text.split(",")]


@pytest.fixture(scope="module")
def clustered(spark):
    return moods.mood_clustering(spark, ODD).toPandas()


def test_cluster_examples_are_first_rows_in_source_order(spark, clustered):
    got = moods.cluster_examples(spark, ODD).toPandas()
    want = in_source_order(clustered).groupby("cluster").head(3)
    assert len(got) == len(want)
    for cluster, part in want.groupby("cluster"):
        mine = got[got["cluster"] == cluster].sort_values("example_no")
        assert list(mine["track_name"]) == list(part["track_name"])
        assert list(mine["example_no"]) == list(range(1, len(part) + 1))


def test_mood_tracks_and_options(spark, clustered):
    options = moods.mood_options(spark, ODD).toPandas()
    labels = sorted(clustered["mood_label"].unique())
    assert list(options.sort_values("option_no")["mood_label"]) == labels
    got = moods.mood_tracks(spark, ODD).toPandas().sort_values("row_no")
    first = in_source_order(clustered[clustered["mood_label"] == labels[0]])
    assert list(got["track_name"]) == list(first["track_name"].head(20))
    assert (got["total"] == len(first)).all()


def test_mood_shares(spark, clustered):
    dist = moods.mood_distribution(spark, ODD).toPandas()
    assert dist["tracks"].sum() == len(clustered)
    assert dist["share"].sum() == pytest.approx(1.0)
    mix = moods.listener_mood_mix(spark, ODD).toPandas()
    assert np.allclose(mix.groupby("user_id")["share"].sum(), 1.0)


def test_cluster_summary_and_radar(spark, clustered):
    summary = moods.cluster_summary(spark, ODD).toPandas().set_index("cluster")
    want = clustered.groupby("cluster")[["energy", "tempo"]].mean()
    assert np.allclose(summary.loc[want.index, "energy"], want["energy"])
    lo, hi = clustered["tempo"].min(), clustered["tempo"].max()
    radar = moods.cluster_radar(spark, ODD).toPandas().set_index("cluster")
    scaled = ((clustered["tempo"] - lo) / (hi - lo)).groupby(clustered["cluster"]).mean()
    assert np.allclose(radar.loc[scaled.index, "tempo_normalized"], scaled)
    assert all(c.startswith("Cluster ") for c in radar["caption"])


def test_played_moods_total_distinct_plays(spark):
    by_hour = moods.played_moods_by_hour(spark, ODD).toPandas()
    assert by_hour["plays"].sum() == plays.dedup_plays(spark, ODD).count()
    recent = moods.listener_recent_moods(spark, ODD).toPandas()
    per_user = plays.recent_plays(spark, ODD).toPandas().groupby("user_id").size()
    assert recent.groupby("user_id")["plays"].sum().sort_index().equals(per_user.sort_index())
    assert np.allclose(recent.groupby("user_id")["share"].sum(), 1.0)


def test_genre_counts_follow_python_strip(spark):
    artists = taste.flatten_artists(spark, ODD).toPandas()
    pieces = [p for g in artists["genres"] for p in genre_pieces(g)]
    overview = taste.overview_counts(spark, ODD).first()
    assert overview.genres == len(set(pieces))
    assert overview.artists == artists["artist_id"].dropna().nunique()
    counts = pd.Series(pieces).value_counts()
    top = taste.top_genres(spark, ODD).toPandas()
    assert list(top["n_rows"]) == sorted(counts.values, reverse=True)[: len(top)]


def test_listener_overview_matches_brute_force(spark, clustered):
    over = taste.listener_overview(spark, ODD).toPandas().set_index("user_id")
    tracks = taste.filter_time_range(spark, ODD, "All").toPandas()
    artists = taste.flatten_artists(spark, ODD).toPandas()
    for user in list(over.index)[:5]:
        row = over.loc[user]
        assert row["tracks"] == tracks[tracks.user_id == user]["track_id"].dropna().nunique()
        mine = artists[artists.user_id == user]
        assert row["artists"] == mine["artist_id"].dropna().nunique()
        assert row["genres"] == len({p for g in mine["genres"] for p in genre_pieces(g)})
        labels = clustered[clustered.user_id == user]["mood_label"].nunique()
        assert (row["moods"] == labels) if labels else (row["moods"] is None or math.isnan(row["moods"]))


def test_listener_hourly_features_equal_single_listener_runs(spark):
    per = plays.hourly_features(spark, ODD)
    listener = activity.listener_hourly_features(spark, ODD).toPandas()
    expanded = plays.plays_with_features(spark, ODD).toPandas()
    user = listener["user_id"].iloc[0]
    want = expanded[expanded.user_id == user].groupby("hour")["energy"].mean()
    got = listener[listener.user_id == user].set_index("hour").sort_index()["energy"]
    assert np.allclose(got.to_numpy(float), want.sort_index().to_numpy(float), equal_nan=True)
    assert per.count() <= 24


def test_histogram_matches_numpy(spark):
    tracks = taste.filter_time_range(spark, ODD, "All").toPandas()
    x = tracks["danceability"].dropna().to_numpy()
    lo, hi = x.min(), x.max()
    bins = np.minimum(np.floor(30 * (x - lo) / (hi - lo)), 29).astype(int)
    got = taste.feature_histogram(spark, ODD).toPandas().set_index("bin")["n"]
    assert list(got.sort_index()) == list(np.bincount(bins, minlength=30))


def test_listener_clusters_laws(spark):
    out = moods.listener_mood_clustering(spark, SMALL).toPandas()
    tracks = taste.filter_time_range(spark, SMALL, "All").toPandas()
    feats = ["danceability", "energy", "valence", "acousticness", "tempo"]
    merged = out.merge(tracks, on=["user_id", "time_range", "list_rank"])
    for user, part in merged.groupby("user_id"):
        x = part[feats].to_numpy(float)
        sd = x.std(axis=0)
        z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
        labels = part["cluster"].to_numpy()
        means = np.array([z[labels == j].mean(axis=0) for j in range(4)])
        d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(-1)
        assert (d[np.arange(len(z)), labels] <= d.min(axis=1) + 1e-9).all()
        assert [tuple(m) for m in means] == sorted(tuple(m) for m in means)
