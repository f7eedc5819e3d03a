"""Playlists from moods. All listeners and tracks are made up for the test."""

from tunelake.operators.moods import mood_playlists


def test_a_track_stands_once_in_list_order(spark):
    rows = [(1, "long_term", 1, "a", "calm"), (1, "short_term", 2, "a", "lively"), (1, "short_term", 1, "b", "lively"), (1, "medium_term", 1, "c", "calm"), (2, "long_term", 3, "a", "calm")]
    clustered = spark.createDataFrame(
        [(*r, f"name of {r[3]}", "artist", None) for r in rows],
        "user_id long, time_range string, list_rank int, track_id string, mood_label string, track_name string, primary_artist string, external_url string",
    )
    found = {tuple(r)[:4] for r in mood_playlists(clustered).collect()}
    assert found == {(1, "lively", 1, "b"), (1, "lively", 2, "a"), (1, "calm", 1, "c"), (2, "calm", 1, "a")}
