"""A hand-worked single-listener fixture with results worked out by hand.

All names, ids and values are made up for the test.
"""

import datetime as dt

import pytest

from tests.landed import T0, UTC, page_rows, write_landed
from tunelake.plans import activity, features, lists, moods, plays, taste

TRACKS = {
    "t1": {"id": "t1", "name": "Rise", "artists": [{"id": "a1", "name": "Ada"}, {"id": "a2", "name": "Bo"}],
           "album": {"id": "b1", "name": "First"}, "popularity": 80, "duration_ms": 200000, "explicit": True,
           "preview_url": None, "external_urls": {"web": "https://example.net/t1"}},
    "t2": {"id": "t2", "name": 'Rain, "Again"', "artists": [{"id": "a2", "name": "Bo"}]},
    "t3": {"id": "t3", "name": "Café", "artists": [{"id": "a3", "name": "Cy"}]},
    "t4": {"id": "t4", "name": "Floor", "artists": [{"id": "a1", "name": "Ada"}]},
    "t5": {"id": "t5", "name": "Orphan", "artists": []},
    "t6": {"id": "t6", "name": "Rubato", "artists": [{"id": "a4", "name": "Bo"}]},
}
ARTISTS = {
    "a1": {"id": "a1", "name": "Ada", "genres": ["pop", "dance pop"], "popularity": 70, "followers": {"total": 100}},
    "a2": {"id": "a2", "name": "Bo", "genres": ["indie", "pop"], "followers": {"total": 50}},
    "a3": {"id": "a3", "name": "Cy", "genres": []},
    "a4": {"id": "a4", "name": "Bo", "genres": ["folk, rock"], "followers": {"total": 5}},
}
TRACK_LISTS = {"short_term": ["t1", "t2", "t5"], "medium_term": ["t1", "t3", "t6"], "long_term": ["t1", "t4"]}
ARTIST_LISTS = {"short_term": ["a1", "a2", "a3"], "medium_term": ["a1", "a4"], "long_term": ["a1", "a2"]}


def feature(fid, batch, pos, at, **values):
    cols = ["danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
            "instrumentalness", "liveness", "valence", "tempo", "duration_ms", "time_signature"]
    return (batch, pos, at, fid, *[values.get(c) for c in cols])


def play(played_at, track_id, name=None, artists=None):
    track = None if track_id is None else (track_id, name, None, None, artists)
    return (1, T0, played_at, track, None)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    later = T0 + dt.timedelta(days=1)
    records = [
        feature("t1", 1, 0, T0, danceability=0.1, energy=0.1, valence=0.1, acousticness=0.9, tempo=61.0),
        feature(None, 1, 1, T0),
        feature("", 1, 2, T0, energy=0.5),
        feature("t1", 2, 0, later, danceability=0.6, energy=0.9, valence=0.8, acousticness=0.1, tempo=150.0),
        feature("t2", 2, 1, later, danceability=0.3, energy=0.2, valence=0.2, acousticness=0.6, tempo=70.0),
        feature("t3", 2, 2, later, danceability=0.5, energy=0.5, valence=0.5, acousticness=0.8, tempo=100.0),
        feature("t4", 2, 3, later, danceability=0.8, energy=0.6, valence=0.5, acousticness=0.1, tempo=120.0),
        feature("t6", 2, 4, later, danceability=0.4, energy=0.7, valence=0.6, acousticness=0.5),
    ]
    play_log = [
        play("2024-01-01T08:15:00.123Z", "t1", "Rise", [("a1", "Ada"), ("a2", "Bo")]),
        play("2024-01-01T08:45:00Z", "t2"),
        play("2024-01-07T23:59:59Z", "t9"),
        play("2024-01-02T01:30:00+05:00", "t3"),
        play(None, "t1"),
        play("", "t1"),
        play("yesterday", "t1"),
    ]
    write_landed(
        spark,
        folder,
        track_pages=page_rows({r: [TRACKS[t] for t in ids] for r, ids in TRACK_LISTS.items()}),
        artist_pages=page_rows({r: [ARTISTS[a] for a in ids] for r, ids in ARTIST_LISTS.items()}),
        feature_records=records,
        play_log=play_log,
    )
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tracks_table(spark, golden):
    tracks = {(r.time_range, r.list_rank): r for r in features.tracks_with_features(spark, golden).collect()}
    assert len(tracks) == 8
    t1 = tracks[("short_term", 1)]
    assert t1.artist_names == "Ada, Bo" and t1.energy == 0.9 and t1.external_url == "https://example.net/t1"
    t5 = tracks[("short_term", 3)]
    assert t5.artist_names == "" and t5.primary_artist is None and t5.explicit is False and t5.energy is None
    assert tracks[("short_term", 2)].track_name == 'Rain, "Again"'


def test_feature_dimension_and_rejects(spark, golden):
    assert features.feature_dimension(spark, golden).count() == 5
    assert rows(features.rejected_feature_records(spark, golden), "reason") == [("empty_id",), ("null_id",)]


def test_artists_table(spark, golden):
    artists = {(r.time_range, r.list_rank): r for r in taste.flatten_artists(spark, golden).collect()}
    assert len(artists) == 7
    cy = artists[("short_term", 3)]
    assert cy.genres == "" and cy.followers == 0


def test_plays(spark, golden):
    flat = plays.flatten_plays(spark, golden).collect()
    assert len(flat) == 4
    offset = [r for r in flat if r.track_id == "t3"][0]
    assert (offset.day_of_week, offset.hour, offset.day_of_week_num) == ("Tuesday", 1, 1)
    reasons = rows(plays.invalid_plays(spark, golden), "reason")
    assert reasons == [("missing",), ("missing",), ("unparseable",)]


def test_rankings(spark, golden):
    assert rows(taste.top_genres(spark, golden), "rank", "genre", "n_rows") == [
        (1, "pop", 5), (2, "dance pop", 3), (3, "indie", 2), (4, "folk", 1), (5, "rock", 1)]
    assert rows(taste.top_genres(spark, golden, time_range="short_term"), "genre", "n_rows") == [
        ("dance pop", 1), ("indie", 1), ("pop", 2)]
    assert rows(taste.top_artists(spark, golden), "rank", "artist_name", "n_rows") == [
        (1, "Ada", 3), (2, "Bo", 3), (3, "Cy", 1)]


def test_feature_profile_and_histogram(spark, golden):
    p = taste.feature_profile(spark, golden, time_range="All").first()
    assert p.danceability == pytest.approx(0.542857, abs=1e-6)
    assert p.energy == pytest.approx(0.671429, abs=1e-6)
    assert p.valence == pytest.approx(0.6)
    assert p.tempo == pytest.approx(123.333333, abs=1e-6)
    assert p.tempo_scaled == pytest.approx(0.527778, abs=1e-6)
    hist = {r.bin: r.n for r in taste.feature_histogram(spark, golden, feature="tempo").collect()}
    assert len(hist) == 30 and hist[0] == 1 and hist[11] == 1 and hist[18] == 1 and hist[29] == 3
    assert sum(hist.values()) == 6


def test_activity(spark, golden):
    assert rows(activity.plays_by_day_hour(spark, golden), "day_of_week_num", "hour", "plays") == [
        (0, 8, 2), (1, 1, 1), (6, 23, 1)]
    grid = {r.day_of_week: r for r in activity.activity_heatmap(spark, golden).collect()}
    assert set(grid) == {"Monday", "Tuesday", "Sunday"}
    assert grid["Monday"].h08 == 2 and grid["Monday"].h01 == 0


def test_play_features(spark, golden):
    assert plays.plays_with_features(spark, golden).count() == 6
    weighted = {r.hour: r.energy for r in plays.hourly_features(spark, golden).collect()}
    assert weighted[1] == pytest.approx(0.5) and weighted[8] == pytest.approx(0.725) and weighted[23] is None
    once = {r.hour: r.energy for r in plays.hourly_features_per_play(spark, golden).collect()}
    assert once[8] == pytest.approx(0.55)


def test_moods(spark, golden):
    clustered = moods.mood_clustering(spark, golden)
    labels = {(r.time_range, r.list_rank): r.mood_label for r in clustered.collect()}
    assert len(labels) == 6
    assert labels[("short_term", 1)] == "High-Energy Hype"
    assert labels[("short_term", 2)] == "Melancholy / Low Energy"
    assert labels[("medium_term", 2)] == "Chill / Acoustic"
    assert labels[("long_term", 2)] == "Dance Party"
    dist = {r.mood_label: (r.tracks, r.share) for r in moods.mood_distribution(spark, golden).collect()}
    assert dist["High-Energy Hype"] == (3, 0.5)
    radar = {r.mood_label: r.tempo_normalized for r in moods.cluster_radar(spark, golden).collect()}
    assert radar["High-Energy Hype"] == pytest.approx(1.0) and radar["Chill / Acoustic"] == pytest.approx(0.375)
    overview = taste.overview_counts(spark, golden).first()
    assert (overview.tracks, overview.artists, overview.genres, overview.moods) == (6, 4, 5, 4)


def test_current_lists(spark, golden):
    assert rows(lists.current_top_lists(spark, golden), "time_range", "list_rank", "track_id") == sorted(
        (r, i + 1, t) for r, ids in TRACK_LISTS.items() for i, t in enumerate(ids))
