"""Taste summaries over the tracks and artists tables: range filters, genre and
artist rankings, feature profiles, histograms, scatter points and headline
distinct counts.

Rankings count with a partial aggregation and take the top n with a
``row_number`` window; Spark keeps only n rows per group on the map side
before the exchange (a partial window group limit), so a large or skewed group
never moves whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions import text
from tunelake.functions.scaling import tempo_fixed_scale
from tunelake.schemas import CLUSTER_FEATURES, TIME_RANGES

ALL_RANGES = "All"
DISPLAY_COLUMNS = ("track_name", "primary_artist", "energy", "valence", "danceability")


def range_ordinal(time_range="time_range"):
    """short_term 0, medium_term 1, long_term 2 (source order), others last."""
    col = F.col(time_range)
    expr = F.when(col == TIME_RANGES[0], 0)
    for i, name in enumerate(TIME_RANGES[1:], start=1):
        expr = expr.when(col == name, i)
    return expr.otherwise(len(TIME_RANGES))


def source_order() -> list:
    """(user_id, range in short/medium/long order, list_rank) as sort columns."""
    return [F.col("user_id"), range_ordinal(), F.col("list_rank")]


def filter_time_range(df: DataFrame, time_range: str | None = "short_term") -> DataFrame:
    """Rows of one range; ``All`` or None keeps every row."""
    if time_range is None or time_range == ALL_RANGES:
        return df
    return df.where(F.col("time_range") == F.lit(time_range))


def select_available(df: DataFrame, wanted: Sequence[str] = DISPLAY_COLUMNS) -> DataFrame:
    """The wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def top_n(rows: DataFrame, by: Sequence[str], order: list, n: int, name: str = "rank") -> DataFrame:
    """The first n rows per ``by`` group in ``order``, numbered 1..n in ``name``.

    Per group: a row_number window whose partial group limit keeps n rows per
    map task before the exchange. Overall (no ``by``): a take-ordered limit
    keeps n rows per partition, and only those n rows are numbered.
    """
    if by:
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = rows.withColumn(name, F.row_number().over(window)).where(F.col(name) <= n)
    else:
        first = rows.orderBy(*order).limit(n)
        ranked = first.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return ranked.withColumn(name, F.col(name).cast("int"))


def genre_rows(artists: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per genre piece of each artist row (see text.genre_pieces)."""
    return artists.select(*keep, F.explode(text.genre_pieces(F.col("genres"))).alias("genre"))


def top_genres(
    artists: DataFrame, time_range: str | None = None, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """The n most frequent genre pieces (count desc, then genre by code point)."""
    rows = genre_rows(filter_time_range(artists, time_range), keep=by)
    counts = rows.groupBy(*by, "genre").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_n(counts, by, [F.desc("n_rows"), F.asc("genre")], n)
    return ranked.select(*by, "rank", "genre", "n_rows")


def top_artists(
    artists: DataFrame, time_range: str | None = None, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """The n artist names listed most often; ties go to the earliest row in
    source order. Namesakes merge; plays are not counted."""
    rows = filter_time_range(artists, time_range).where(F.col("artist_name").isNotNull())
    counts = rows.groupBy(*by, "artist_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(source_order())])).alias(
            "_first_seen"
        ),
    )
    ranked = top_n(counts, by, [F.desc("n_rows"), F.asc("_first_seen")], n)
    return ranked.select(*by, "rank", "artist_name", "n_rows")


def feature_profile(
    tracks: DataFrame, time_range: str | None = "short_term", by: Sequence[str] = ()
) -> DataFrame:
    """Means of the five features (NULLs skipped) and the mean tempo on a 0-1
    scale; one row per ``by`` group (one row overall when ``by`` is empty)."""
    rows = filter_time_range(tracks, time_range)
    means = rows.groupBy(*by).agg(*[F.avg(f).alias(f) for f in CLUSTER_FEATURES])
    return means.withColumn("tempo_scaled", tempo_fixed_scale(F.col("tempo")))


HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def feature_histogram(tracks: DataFrame, feature: str = "danceability", bins: int = 30) -> DataFrame:
    """Counts of one feature in equal-width bins from its minimum to maximum.

    Bounds come from one aggregate (two numbers). A constant feature spans
    value +/- 0.5. The maximum falls in the last bin; empty bins are kept.
    """
    spark = tracks.sparkSession
    values = tracks.select(F.col(feature).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = values.select(
        F.least(
            F.floor(F.lit(float(bins)) * (F.col("x") - F.lit(lo)) / F.lit(hi - lo)),
            F.lit(bins - 1),
        ).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    every_bin = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return every_bin.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
    )


def scatter_points(tracks: DataFrame, x: str, y: str, series: str = "time_range") -> DataFrame:
    """Rows with both values present as (x, y, series) points with their key."""
    return tracks.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        "user_id",
        "time_range",
        "list_rank",
        "track_name",
        F.col(x).alias("x"),
        F.col(y).alias("y"),
        F.col(series).cast("string").alias("series"),
    )


def _kinds(tracks: DataFrame, artists: DataFrame, clustered: DataFrame | None, by: Sequence[str]):
    """(by..., kind, value) rows for every distinct-count family."""
    parts = [
        tracks.select(*by, F.lit("tracks").alias("kind"), F.col("track_id").alias("value")),
        artists.select(*by, F.lit("artists").alias("kind"), F.col("artist_id").alias("value")),
        genre_rows(artists, keep=by).select(*by, F.lit("genres").alias("kind"), F.col("genre").alias("value")),
    ]
    if clustered is not None:
        parts.append(
            clustered.select(*by, F.lit("moods").alias("kind"), F.col("mood_label").alias("value"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overview_counts(
    tracks: DataFrame, artists: DataFrame, clustered: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Distinct track ids, artist ids, genre pieces and mood labels.

    The four families are unioned into (kind, value) rows, de-duplicated in one
    shuffle and counted in one aggregate. ``moods`` is NULL where there are no
    clustered rows. With ``by`` the counts are per group, and a group present
    in any input gets a row (0 where it has no values of a family).
    """
    rows = _kinds(tracks, artists, clustered, by).distinct()

    def present(kind):
        return F.col("kind") == kind

    counts = rows.groupBy(*by).agg(
        *[
            F.count_if(present(kind) & F.col("value").isNotNull()).alias(kind)
            for kind in ("tracks", "artists", "genres")
        ],
        F.count_if(present("moods") & F.col("value").isNotNull()).alias("_moods"),
        F.count_if(present("moods")).alias("_mood_rows"),
    )
    return counts.select(
        *by,
        "tracks",
        "artists",
        "genres",
        F.when(F.col("_mood_rows") > 0, F.col("_moods")).alias("moods"),
    )
