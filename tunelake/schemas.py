"""Schemas and fixed vocabularies shared by every job.

All tables are declared with explicit types so that an empty or missing input
still yields a frame with the full, typed column set.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The three top-list horizons, in the order the service reports them.
TIME_RANGES = ("short_term", "medium_term", "long_term")

# The five audio features that drive mood clustering, in matrix order.
CLUSTER_FEATURES = ("danceability", "energy", "valence", "acousticness", "tempo")

# The thirteen measures of an audio-feature record, in record order.
FEATURE_MEASURES = (
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
)

# Monday is 0 and Sunday is 6.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

ARTIST_REF = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)

ALBUM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("album_type", T.StringType()),
    ]
)

# One element of a top-tracks response page.
TRACK_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "artists",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("type", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("album", ALBUM),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("preview_url", T.StringType()),
        T.StructField("external_urls", T.MapType(T.StringType(), T.StringType())),
        T.StructField("track_number", T.IntegerType()),
        T.StructField("is_local", T.BooleanType()),
    ]
)

# One element of a top-artists response page.
ARTIST_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("popularity", T.IntegerType()),
        T.StructField(
            "followers",
            T.StructType(
                [T.StructField("href", T.StringType()), T.StructField("total", T.LongType())]
            ),
        ),
        T.StructField("external_urls", T.MapType(T.StringType(), T.StringType())),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FEATURE_RECORDS = T.StructType(
    [
        T.StructField("fetch_batch", T.LongType()),
        T.StructField("batch_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("time_signature", T.IntegerType()),
    ]
)

PLAY_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("played_at", T.StringType()),
        T.StructField(
            "track",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("duration_ms", T.LongType()),
                    T.StructField("explicit", T.BooleanType()),
                    T.StructField("artists", T.ArrayType(ARTIST_REF)),
                ]
            ),
        ),
        T.StructField("context_type", T.StringType()),
    ]
)

TRACK_CATALOGUE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists", T.ArrayType(ARTIST_REF)),
        T.StructField("album", ALBUM),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("preview_url", T.StringType()),
        T.StructField("external_url", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Landed tables by name, so a missing table can still be read as an empty frame.
LANDED = {
    "track_pages": PAGES,
    "artist_pages": PAGES,
    "feature_records": FEATURE_RECORDS,
    "play_log": PLAY_LOG,
    "track_catalogue": TRACK_CATALOGUE,
}

# Flat track rows, without features.
FLAT_TRACKS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("list_rank", T.IntegerType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_names", T.StringType()),
        T.StructField("artist_ids", T.StringType()),
        T.StructField("primary_artist", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_id", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("preview_url", T.StringType()),
        T.StructField("external_url", T.StringType()),
    ]
)

FEATURE_DIMENSION = T.StructType(
    [T.StructField("id", T.StringType())]
    + [f for f in FEATURE_RECORDS.fields if f.name in FEATURE_MEASURES]
)

TRACKS = T.StructType(
    FLAT_TRACKS.fields
    + [
        T.StructField("duration_ms_feature" if f.name == "duration_ms" else f.name, f.dataType)
        for f in FEATURE_DIMENSION.fields
        if f.name != "id"
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("list_rank", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("followers", T.LongType()),
        T.StructField("external_url", T.StringType()),
    ]
)

RECENTLY_PLAYED = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_names", T.StringType()),
        T.StructField("played_at", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("day_of_week_num", T.IntegerType()),
    ]
)
