"""Mood clustering of listed tracks and the reports built on it.

Clustering standardizes the five features over complete rows, fits MLlib
k-means from several seeded starts and keeps the lowest-cost fit. Only
model-sized statistics reach the driver: feature means and deviations (ten
numbers) and cluster centres (k x 5 numbers). The data stays distributed and
persisted across the fits.

Reports accept any clustered table with an integer ``cluster`` and a
``mood_label`` column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.errors.exceptions.captured import ArrayIndexOutOfBoundsException
from pyspark.sql import functions as F

from tunelake.functions import moods as mood_fn
from tunelake.functions.text import genre_pieces
from tunelake.operators.taste import source_order, top_n
from tunelake.schemas import CLUSTER_FEATURES
from tunelake.session import new_run_dir, ship_package

KEY = ("user_id", "time_range", "list_rank")
Z_COLUMNS = tuple(f"z_{f}" for f in CLUSTER_FEATURES)
LABEL_FEATURES = ("energy", "valence", "danceability", "acousticness")
POINTS_PER_PARTITION = 100_000


class ClusteringError(ValueError):
    """Raised when the input cannot be clustered."""


def feature_availability(tracks: DataFrame) -> DataFrame:
    """Per clustering feature: non-NULL row count and whether it can be used.

    A feature missing from the schema counts as 0 rows.
    """
    present = set(tracks.columns)
    counts = tracks.agg(
        *[
            (F.count(f) if f in present else F.lit(0).cast("bigint")).alias(f)
            for f in CLUSTER_FEATURES
        ]
    )
    rows = counts.unpivot([], list(CLUSTER_FEATURES), "feature", "non_null")
    return rows.withColumn("available", F.col("non_null") > 0)


def complete_rows(tracks: DataFrame) -> DataFrame:
    """Rows with all five clustering features present."""
    cond = F.lit(True)
    for f in CLUSTER_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return tracks.where(cond)


def stored_complete_rows(tracks: DataFrame) -> DataFrame:
    """The complete rows, written to the shared folder, so that the lists behind
    them are put together once however often the rows are read. Fails when there are none."""
    missing = [f for f in CLUSTER_FEATURES if f not in tracks.columns]
    if not missing:
        path = new_run_dir(tracks.sparkSession, "complete-tracks")
        complete_rows(tracks).write.parquet(path)
        complete = tracks.sparkSession.read.parquet(path)
        if not complete.isEmpty():
            return complete
        missing = [r["feature"] for r in feature_availability(tracks).where("NOT available").collect()]
    if missing:
        raise ClusteringError(f"audio features missing or entirely null: {', '.join(missing)}")
    raise ClusteringError("no tracks with complete audio features")


def filter_complete_features(tracks: DataFrame) -> DataFrame:
    """Key, track id and the five features of complete rows; fails when none."""
    return stored_complete_rows(tracks).select(*KEY, "track_id", *CLUSTER_FEATURES)


def standardize(complete: DataFrame) -> DataFrame:
    """Add z_<feature> columns: (x - mean) / population deviation over all given
    rows, 0 when the deviation is 0."""
    stats = complete.agg(
        *[F.avg(f).alias(f"m_{f}") for f in CLUSTER_FEATURES],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in CLUSTER_FEATURES],
    ).first()
    z = []
    for f in CLUSTER_FEATURES:
        mean, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        if sd is None or sd == 0:
            z.append(F.lit(0.0).alias(f"z_{f}"))
        else:
            z.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(f"z_{f}"))
    return complete.select("*", *z)


def standardize_features(tracks: DataFrame) -> DataFrame:
    """Key, track id and the five z values of the complete rows."""
    return standardize(filter_complete_features(tracks)).select(*KEY, "track_id", *Z_COLUMNS)


def _sq_distance(center) -> Column:
    total = None
    for col, c in zip(Z_COLUMNS, center):
        term = (F.col(col) - F.lit(float(c))) * (F.col(col) - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def nearest_center(centers) -> Column:
    """Index of the nearest centre by exact squared distance (ties: lowest)."""
    dists = [_sq_distance(c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = F.when(dists[0] == best, F.lit(0))
    for j in range(1, len(dists)):
        expr = expr.when(dists[j] == best, F.lit(j))
    return expr


def _farthest(points: DataFrame, centers) -> list[float]:
    """The point with the largest distance from its nearest centre."""
    gap = F.least(*[_sq_distance(c) for c in centers], F.lit(float("inf")))
    point = points.orderBy(gap.desc(), *Z_COLUMNS).first()
    return [point[c] for c in Z_COLUMNS]


def _nearest(points: np.ndarray, centers) -> np.ndarray:
    """``nearest_center`` of the rows of an array, with the same roundings."""
    found = [sum((points[:, i] - c) * (points[:, i] - c) for i, c in enumerate(center)) for center in centers]
    return np.argmin(found, axis=0)


def _lloyd_step(points: DataFrame, centers, before) -> tuple[dict[int, list[float]], bool]:
    """The means of the points nearest to each centre, and whether any point had another centre ``before``.

    The centres travel with the function: as literals of a query they would have it
    compiled anew in every step, which takes longer than the step."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, moved = np.zeros((len(centers), len(Z_COLUMNS) + 1)), before is None
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            own, weights = _nearest(rows, centers), rows[:, -1]
            moved = moved or bool((own != _nearest(rows, before)).any())
            for i in range(len(Z_COLUMNS)):
                total[:, i] += np.bincount(own, rows[:, i] * weights, len(centers))
            total[:, -1] += np.bincount(own, weights, len(centers))
        yield pa.RecordBatch.from_pydict({"sums": [total.ravel().tolist()], "moved": [moved]})

    parts = points.select(*Z_COLUMNS, "_w").mapInArrow(sums, "sums array<double>, moved boolean").collect()
    total = np.sum([part.sums for part in parts], axis=0).reshape(len(centers), -1)
    means = {j: (row[:-1] / row[-1]).tolist() for j, row in enumerate(total) if row[-1] > 0}
    return means, any(part.moved for part in parts)


def _settle(points: DataFrame, centers, k: int, max_rounds: int = 1000):
    """Lloyd steps until reassigning every point to its cluster mean changes
    nothing, so each row is nearest its own cluster's mean. An empty cluster
    restarts at the point farthest from its centre. Needs k distinct points.

    Every step is one pass over the points, weighted by ``_w``."""
    ship_package(points.sparkSession)
    before = None
    for _ in range(max_rounds):
        means, moved = _lloyd_step(points, centers, before)
        empty = [j for j in range(k) if j not in means]
        if empty:
            farthest = _farthest(points, centers)
            before, centers = None, [list(c) for c in centers]
            centers[empty[0]] = farthest
        elif moved:
            before, centers = centers, [means[j] for j in range(k)]
        else:
            return centers
    raise ClusteringError(f"k-means did not settle in {max_rounds} rounds")


def _weighted_points(standardized: DataFrame) -> tuple[DataFrame, int]:
    """The distinct points with their number of rows in ``_w``, persisted, and how many there are."""
    weighted = (
        standardized.groupBy(*Z_COLUMNS)
        .agg(F.count(F.lit(1)).cast("double").alias("_w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n_points = weighted.count()
    # Each Lloyd step is one job over the points; size partitions by point
    # count so a small point set is not spread over many near-empty tasks.
    parts = max(1, math.ceil(n_points / POINTS_PER_PARTITION))
    assembler = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="_z")
    points = assembler.transform(weighted.coalesce(parts)).persist(StorageLevel.MEMORY_AND_DISK)
    points.count()
    weighted.unpersist()
    return points, n_points


def _best_means(points: DataFrame, n_points: int, k: int, n_init: int, seed: int, max_iter: int):
    """The cluster means of the best of ``n_init`` seeded fits."""
    if n_points <= k:
        # Each distinct point is a cluster of its own.
        return [list(r) for r in points.select(*Z_COLUMNS).collect()]

    def fit(i: int):
        try:
            model = KMeans(
                k=k, seed=seed + i, maxIter=max_iter, tol=0.0, featuresCol="_z",
                weightCol="_w", predictionCol="_mllib_cluster",
            ).fit(points)
            summary = model.summary
        except ArrayIndexOutOfBoundsException:
            # A start that finds fewer than k centres among few distinct points.
            return None
        full = len(summary.clusterSizes) == k and min(summary.clusterSizes) > 0
        return (not full, summary.trainingCost, i), [list(c) for c in model.clusterCenters()]

    # The starts are independent jobs over the same persisted points; the
    # driver submits them concurrently and keeps the lowest cost (ties:
    # the earliest seed), so the choice does not depend on timing.
    with ThreadPoolExecutor(max_workers=min(n_init, 10)) as pool:
        fits = [found for found in pool.map(fit, range(n_init)) if found]
    if fits:
        centers = min(fits, key=lambda f: f[0])[1]
    else:
        centers = [list(r) for r in points.select(*Z_COLUMNS).orderBy(*Z_COLUMNS).limit(k).collect()]
    while len(centers) < k:
        centers.append(list(centers[-1]))
    return _settle(points, centers, k)


def kmeans_clusters(
    standardized: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42, max_iter: int = 300
) -> DataFrame:
    """Assign each row a cluster 0..k-1 by Euclidean k-means on the z columns.

    Rows with equal z values are first merged into one point weighted by their
    count (a track listed in several ranges or by many listeners is one point),
    which leaves the k-means objective, centres and assignments unchanged
    while the fits iterate over distinct points only. Fits ``n_init`` MLlib
    k-means models seeded ``seed, seed+1, ...`` and keeps the lowest
    within-cluster cost, preferring fits with no empty cluster. The fit is then
    settled to a Lloyd fixed point and clusters are numbered by their mean
    points in ascending order. Fails with fewer than k rows.
    """
    points, n_points = _weighted_points(standardized)
    try:
        rows = points.agg(F.sum("_w")).first()[0] or 0
        if rows < k:
            raise ClusteringError(f"{int(rows)} rows cannot form {k} clusters")
        means = _best_means(points, n_points, k, n_init, seed, max_iter)
        return standardized.withColumn("cluster", nearest_center(sorted(means)).cast("int"))
    finally:
        points.unpersist()


def _total_cost(points: DataFrame, means) -> float:
    return points.agg(F.sum(F.least(*[_sq_distance(c) for c in means], F.lit(float("inf"))) * F.col("_w"))).first()[0]


def compare_cluster_counts(
    standardized: DataFrame, counts=range(2, 9), n_init: int = 10, seed: int = 42, max_iter: int = 300
) -> DataFrame:
    """Cluster the same rows with every number of clusters in ``counts``, to choose how many to use.

    ``standardized`` has the five features and their z columns. One row per ``k`` and
    cluster: its mood, its rows (``tracks``), the unscaled feature means, and the sum
    of squared distances of its standardized points to their mean (``cost``).
    A ``k`` above the number of distinct points is left out.

    All fits run on one persisted set of distinct points. Besides its seeded starts,
    each number of clusters also starts from the fit before with one more centre, at the
    point farthest from all others; the better fit is kept, so the total cost never rises with ``k``.
    """
    points, n_points = _weighted_points(standardized)
    fits, previous = {}, None
    try:
        counts = sorted(k for k in set(counts) if k <= n_points)
        with ThreadPoolExecutor(max_workers=3) as pool:
            seeded = list(pool.map(lambda k: _best_means(points, n_points, k, n_init, seed, max_iter), counts))
        for k, means in zip(counts, seeded):
            if previous:
                grown = list(previous)
                while len(grown) < k:
                    grown.append(_farthest(points, grown))
                means = min(means, _settle(points, grown, k), key=lambda m: _total_cost(points, m))
            fits[k] = previous = sorted(means)
    finally:
        points.unpersist()
    if not fits:
        raise ClusteringError(f"{n_points} distinct points cannot be clustered")

    def nearest(means) -> Column:
        return F.array_min(F.array(*[F.struct(_sq_distance(c).alias("cost"), F.lit(j).alias("cluster")) for j, c in enumerate(means)]))

    every_k = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), nearest(means).alias("own")) for k, means in fits.items()]))
    groups = standardized.select(*CLUSTER_FEATURES, every_k.alias("fit")).groupBy("fit.k", "fit.own.cluster")
    found = groups.agg(
        F.count(F.lit(1)).alias("tracks"), *[F.avg(f).alias(f) for f in CLUSTER_FEATURES], F.sum("fit.own.cost").alias("cost")
    )
    mood = mood_fn.mood_rule(*[F.round(F.col(f), mood_fn.MEAN_DECIMALS) for f in LABEL_FEATURES]).alias("mood_label")
    return found.select("k", "cluster", mood, "tracks", *CLUSTER_FEATURES, "cost")


def cluster_label_table(clustered: DataFrame) -> DataFrame:
    """One row per cluster with its mood label from unscaled mean features
    (rounded to 9 decimals before the strict comparisons)."""
    means = clustered.groupBy("cluster").agg(
        *[F.round(F.avg(f), mood_fn.MEAN_DECIMALS).alias(f) for f in LABEL_FEATURES]
    )
    return means.select(
        "cluster",
        mood_fn.mood_rule(
            F.col("energy"), F.col("valence"), F.col("danceability"), F.col("acousticness")
        ).alias("mood_label"),
    )


def label_moods(clustered: DataFrame, k: int | None = None) -> DataFrame:
    """Give every row its cluster's mood label (clusters may share a label).

    The label table has one row per cluster. With the model's ``k`` known its
    size is bounded by k rows and it is broadcast, so the join never shuffles
    the clustered rows by cluster id (each id holds a large share of them).
    Without ``k``, adaptive execution measures it before choosing the join.
    """
    labels = cluster_label_table(clustered)
    if k is not None:
        labels = F.broadcast(labels)
    return clustered.drop("mood_label").join(labels, "cluster", "left")


def cluster_report(clustered: DataFrame, k: int = 4) -> DataFrame:
    """Per cluster id 0..k-1: mood, size and four means to 3 decimals;
    'Unknown', 0 and NULL means for an empty cluster."""
    spark = clustered.sparkSession
    per = clustered.groupBy("cluster").agg(
        F.min("mood_label").alias("mood_label"),
        F.count(F.lit(1)).alias("size"),
        *[F.round(F.avg(f), 3).alias(f) for f in LABEL_FEATURES],
    )
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    return ids.join(per, "cluster", "left").select(
        "cluster",
        F.coalesce("mood_label", F.lit(mood_fn.UNKNOWN)).alias("mood_label"),
        F.coalesce("size", F.lit(0).cast("bigint")).alias("size"),
        *LABEL_FEATURES,
    )


def caption_track(track_name: Column, artist: Column) -> Column:
    return F.concat(F.coalesce(track_name, F.lit("")), F.lit(" by "), F.coalesce(artist, F.lit("")))


def caption_cluster(cluster: Column, mood: Column) -> Column:
    return F.concat(F.lit("Cluster "), cluster.cast("string"), F.lit(": "), mood)


def cluster_examples(clustered: DataFrame, per_cluster: int = 3) -> DataFrame:
    """The first rows of each cluster in source order, with a caption."""
    first = Window.partitionBy("cluster").orderBy(*source_order())
    ranked = clustered.withColumn("example_no", F.row_number().over(first)).where(
        F.col("example_no") <= per_cluster
    )
    return ranked.select(
        "cluster",
        F.col("example_no").cast("int").alias("example_no"),
        "track_name",
        "primary_artist",
        caption_track(F.col("track_name"), F.col("primary_artist")).alias("caption"),
    )


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Unscaled feature means and row count per (cluster, mood)."""
    return clustered.groupBy("cluster", "mood_label").agg(
        *[F.avg(f).alias(f) for f in CLUSTER_FEATURES], F.count(F.lit(1)).alias("count")
    )


def cluster_radar(clustered: DataFrame) -> DataFrame:
    """Per (cluster, mood): four feature means and the mean of tempo min-max
    scaled over the whole input (NULL when all tempos are equal)."""
    lo, hi = clustered.agg(F.min("tempo"), F.max("tempo")).first()
    if lo is None or hi is None or lo == hi:
        scaled = F.lit(None).cast("double")
    else:
        scaled = (F.col("tempo") - F.lit(lo)) / F.lit(hi - lo)
    per = clustered.withColumn("tempo_normalized", scaled).groupBy("cluster", "mood_label").agg(
        *[F.avg(f).alias(f) for f in ("danceability", "energy", "valence", "acousticness")],
        F.avg("tempo_normalized").alias("tempo_normalized"),
    )
    return per.select(
        "cluster",
        "mood_label",
        caption_cluster(F.col("cluster"), F.col("mood_label")).alias("caption"),
        "danceability",
        "energy",
        "valence",
        "acousticness",
        "tempo_normalized",
    )


def mood_shares(clustered: DataFrame, by=()) -> DataFrame:
    """Rows per mood label and their share of all rows (per ``by`` group).

    The share window runs over the grouped counts, at most one row per label.
    """
    counts = clustered.groupBy(*by, "mood_label").agg(F.count(F.lit(1)).alias("tracks"))
    total = F.sum("tracks").over(Window.partitionBy(*by)) if by else F.sum("tracks").over(
        Window.partitionBy()
    )
    return counts.withColumn("share", F.col("tracks") / total)


def genre_mood_mix(clustered: DataFrame, artists: DataFrame) -> DataFrame:
    """Share of each mood among the clustered rows credited to a genre's artists.

    A row counts once for each genre, however many of its artists have it.
    """
    genres = artists.where("artist_id <> ''").select("artist_id", F.explode(genre_pieces(F.col("genres"))).alias("genre")).distinct()
    credits = clustered.select(*KEY, "mood_label", F.explode(F.array_distinct(F.split("artist_ids", ", "))).alias("artist_id"))
    rows = credits.join(genres, "artist_id").select(*KEY, "mood_label", "genre").distinct()
    shares = mood_shares(rows, by=("genre",))
    total = F.sum("tracks").over(Window.partitionBy("genre"))
    return shares.select("genre", "mood_label", "tracks", total.alias("genre_tracks"), "share")


def mood_playlists(clustered: DataFrame) -> DataFrame:
    """One playlist per listener and mood, of the listener's own tracks in list order.

    A track stands once among a listener's playlists, as its earliest list row has it.
    """
    shown = ["mood_label", "track_name", "primary_artist", "external_url"]
    keys = [c.alias(f"_k{i}") for i, c in enumerate(source_order())]
    first = clustered.groupBy("user_id", "track_id").agg(F.min(F.struct(*keys, *shown)).alias("row"))
    tracks = first.select("user_id", "track_id", "row.*")
    in_order = Window.partitionBy("user_id", "mood_label").orderBy(*[f"_k{i}" for i in range(len(keys))])
    position = F.row_number().over(in_order).cast("int").alias("position")
    return tracks.select("user_id", "mood_label", position, "track_id", "track_name", "primary_artist", "external_url")


def mood_distribution(clustered: DataFrame) -> DataFrame:
    """Rows and share per mood label, ranked by rows then label."""
    shares = mood_shares(clustered)
    rank = F.row_number().over(Window.orderBy(F.desc("tracks"), F.asc("mood_label")))
    return shares.select(rank.cast("int").alias("rank"), "mood_label", "tracks", "share")


def mood_options(clustered: DataFrame) -> DataFrame:
    """Distinct mood labels numbered from 1 in ascending order."""
    labels = clustered.select("mood_label").where(F.col("mood_label").isNotNull()).distinct()
    number = F.row_number().over(Window.orderBy("mood_label"))
    return labels.select(number.cast("int").alias("option_no"), "mood_label")


def mood_tracks(clustered: DataFrame, mood: str | None = None, n: int = 20) -> DataFrame:
    """The first n rows of one mood in source order with the mood's total.

    The default mood is the first of the ascending labels.
    """
    if mood is None:
        first = clustered.agg(F.min("mood_label")).first()[0]
        if first is None:
            mood = ""
        else:
            mood = first
    rows = clustered.where(F.col("mood_label") == F.lit(mood))
    total = rows.count()
    order = [c.alias(f"_o{i}") for i, c in enumerate(source_order())]
    keyed = rows.select("*", *order)
    first = top_n(keyed, (), [F.col(f"_o{i}") for i in range(len(order))], n, name="row_no")
    return first.select(
        F.col("row_no").alias("row_no"),
        "track_name",
        "primary_artist",
        "energy",
        "valence",
        "danceability",
        F.lit(total).cast("bigint").alias("total"),
    )


def track_moods(clustered: DataFrame) -> DataFrame:
    """The mood of each (listener, track): its earliest row in list order."""
    order = F.struct(F.col("user_id"), *[c for c in source_order()[1:]])
    return (
        clustered.where(F.col("track_id").isNotNull())
        .groupBy("user_id", "track_id")
        .agg(F.min_by("mood_label", order).alias("mood_label"))
    )


def cluster_tracks(tracks: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42) -> DataFrame:
    """The tracks table's complete rows with ``cluster`` and ``mood_label``.

    Drops incomplete rows, standardizes, fits k-means and labels each cluster from
    its unscaled means. Fails when a feature is missing or no row is complete.
    """
    clustered = kmeans_clusters(standardize(stored_complete_rows(tracks)), k=k, n_init=n_init, seed=seed)
    labelled = label_moods(clustered.drop(*Z_COLUMNS), k=k)
    return labelled.select(*tracks.columns, "cluster", "mood_label")


def played_moods(distinct_plays: DataFrame, clustered: DataFrame, by=("hour",)) -> DataFrame:
    """Distinct plays per mood of their track (NULL when unlisted), per ``by``.

    Plays are first counted per (listener, track, hour), so the join with the
    per-track moods moves one row per combination rather than one per play.
    """
    from tunelake.functions import time as play_time

    clock = play_time.clock_of_valid(F.col("played_at"))
    counted = (
        distinct_plays.select("user_id", "track_id", F.hour(clock).alias("hour"))
        .groupBy("user_id", "track_id", "hour")
        .agg(F.count(F.lit(1)).alias("_plays"))
    )
    joined = counted.join(track_moods(clustered), ["user_id", "track_id"], "left")
    return joined.groupBy(*by, "mood_label").agg(F.sum("_plays").alias("plays"))


def recent_moods(recent: DataFrame, clustered: DataFrame) -> DataFrame:
    """Mood mix of each listener's recent plays, share of the listener's plays."""
    joined = recent.select("user_id", "track_id").join(
        track_moods(clustered), ["user_id", "track_id"], "left"
    )
    counts = joined.groupBy("user_id", "mood_label").agg(F.count(F.lit(1)).alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("user_id"))
    return counts.withColumn("share", F.col("plays") / total)
