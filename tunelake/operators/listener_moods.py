"""Mood clustering of each listener's own tracks.

Each listener's complete rows are one group of ``applyInPandas``; a group is
one listener's current top lists, at most three ranges of a bounded list
length, so the per-group NumPy k-means is small while Spark spreads the
listeners over the cluster. The steps follow the all-listener job: population
z-scores, k-means++ starts seeded from ``seed``, Lloyd steps to a fixed point,
the lowest-cost start, clusters numbered by ascending mean point, and the mood
rules applied to the unscaled cluster means.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tunelake.functions import moods as mood_fn
from tunelake.schemas import CLUSTER_FEATURES

OUTPUT_SCHEMA = (
    "user_id bigint, time_range string, list_rank int, track_id string, "
    "cluster int, mood_label string"
)


def _standardize(x: np.ndarray) -> np.ndarray:
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    z = np.zeros_like(x)
    keep = sd > 0
    z[:, keep] = (x[:, keep] - mean[keep]) / sd[keep]
    return z


def _plus_plus(z: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centers = [z[rng.integers(len(z))]]
    for _ in range(1, k):
        d2 = np.min(((z[:, None, :] - np.array(centers)[None, :, :]) ** 2).sum(-1), axis=1)
        total = d2.sum()
        if total <= 0:
            centers.append(z[rng.integers(len(z))])
        else:
            centers.append(z[rng.choice(len(z), p=d2 / total)])
    return np.array(centers)


def _lloyd(z: np.ndarray, centers: np.ndarray, max_iter: int = 10_000):
    labels = None
    for _ in range(max_iter):
        d2 = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
        new = d2.argmin(axis=1)
        if labels is not None and np.array_equal(new, labels):
            break
        labels = new
        for j in range(len(centers)):
            members = z[new == j]
            if len(members):
                centers[j] = members.mean(axis=0)
            else:
                # An emptied cluster restarts at the point farthest from its centre.
                far = d2[np.arange(len(z)), new].argmax()
                centers[j] = z[far]
                labels = None
    else:
        raise ValueError(f"k-means did not settle in {max_iter} rounds")
    d2 = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    labels = d2.argmin(axis=1)
    cost = float(d2[np.arange(len(z)), labels].sum())
    return labels, cost


def cluster_points(x: np.ndarray, k: int, n_init: int, seed: int) -> np.ndarray | None:
    """Cluster ids 0..k-1 numbered by ascending mean point, or None when the
    rows hold fewer than k distinct points."""
    if len(np.unique(x, axis=0)) < k:
        return None
    z = _standardize(x)
    best = None
    for i in range(n_init):
        rng = np.random.default_rng(seed + i)
        labels, cost = _lloyd(z, _plus_plus(z, k, rng).copy())
        full = len(np.unique(labels)) == k
        score = (not full, cost)
        if best is None or score < best[0]:
            best = (score, labels)
    labels = best[1]
    means = [tuple(z[labels == j].mean(axis=0)) if (labels == j).any() else (np.inf,) * 5 for j in range(k)]
    order = sorted(range(k), key=lambda j: means[j])
    renumber = np.empty(k, dtype=int)
    renumber[order] = np.arange(k)
    return renumber[labels]


def mood_of(energy: float, valence: float, danceability: float, acousticness: float) -> str:
    """The mood rules of tunelake.functions.moods on plain numbers."""
    if energy > 0.7 and valence > 0.6:
        return mood_fn.HYPE
    if energy < 0.4 and valence < 0.4:
        return mood_fn.MELANCHOLY
    if acousticness > 0.5:
        return mood_fn.CHILL
    if danceability > 0.7:
        return mood_fn.DANCE
    return mood_fn.BALANCED


def _cluster_listener(pdf: pd.DataFrame, k: int, n_init: int, seed: int) -> pd.DataFrame:
    x = pdf[list(CLUSTER_FEATURES)].to_numpy(dtype=float)
    labels = cluster_points(x, k, n_init, seed)
    if labels is None:
        return pd.DataFrame(columns=["user_id", "time_range", "list_rank", "track_id", "cluster", "mood_label"])
    out = pdf[["user_id", "time_range", "list_rank", "track_id"]].copy()
    out["cluster"] = labels.astype("int32")
    moods = {}
    for j in np.unique(labels):
        part = pdf[labels == j]
        means = [round(float(part[f].mean()), mood_fn.MEAN_DECIMALS) for f in ("energy", "valence", "danceability", "acousticness")]
        moods[j] = mood_of(*means)
    out["mood_label"] = [moods[j] for j in labels]
    return out


def listener_clusters(tracks: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Per-listener clusters and moods of complete tracks rows."""
    from functools import partial

    from tunelake.operators.moods import complete_rows
    from tunelake.session import ship_package

    spark = tracks.sparkSession
    ship_package(spark)
    rows = complete_rows(tracks).select(
        "user_id", "time_range", "list_rank", "track_id", *CLUSTER_FEATURES
    )
    # The per-listener fits are CPU-bound Python: spread listeners over
    # the session's shuffle partitions with the one hash exchange the grouping
    # needs anyway, instead of letting small inputs coalesce into a single task.
    spread = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")
    return spread.groupBy("user_id").applyInPandas(
        partial(_cluster_listener, k=k, n_init=n_init, seed=seed), OUTPUT_SCHEMA
    )
