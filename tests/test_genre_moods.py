"""Moods of each genre's tracks. All artists and moods are made up for the test."""

from tunelake.operators.moods import genre_mood_mix


def test_a_track_counts_once_for_each_genre(spark):
    clustered = spark.createDataFrame(
        [(1, "short_term", 1, "calm", "a1, a2"), (1, "short_term", 2, "lively", "a2"), (2, "short_term", 1, "calm", ""), (2, "long_term", 1, "calm", "a1, a1")],
        "user_id long, time_range string, list_rank int, mood_label string, artist_ids string",
    )
    artists = spark.createDataFrame(
        [("a1", "pop, folk"), ("a1", "pop"), ("a2", "pop,"), ("", "none"), (None, "none"), ("a3", "jazz")], "artist_id string, genres string"
    )
    found = {tuple(r) for r in genre_mood_mix(clustered, artists).collect()}
    assert found == {
        ("pop", "calm", 2, 3, 2 / 3),
        ("pop", "lively", 1, 3, 1 / 3),
        ("folk", "calm", 2, 2, 1.0),
        ("", "calm", 1, 2, 0.5),
        ("", "lively", 1, 2, 0.5),
    }
