"""The most similar other listeners of every listener, found exactly and without comparing all pairs.

A listener's taste in one time range is a point of five features. Space is cut into
cells of about equally many points. Every point first meets the points of its own
cell, which bounds how far its tenth neighbour can be, and then only those cells
whose box lies within that bound. Listeners with equal profiles share one point, so
no crowd of them ends up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import new_run_dir, ship_package

TASTE = ("danceability", "energy", "valence", "acousticness", "tempo_scaled")
DECIMALS = 9
_SLACK = 2 * 10.0**-DECIMALS
_FOUND = "time_range string, point long, user_id long, distance double"


def space_cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut space in halves ``depth`` times, always across the widest feature of the sample's part.

    Returns the feature and the value of every cut, as a binary tree: the parts of cut ``k`` are cut by ``2k + 1`` and ``2k + 2``.
    """
    features, values = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    parts = {0: sample}
    for k in range(len(values)):
        own = parts.pop(k)
        if len(own):
            features[k] = np.ptp(own, axis=0).argmax()
            values[k] = np.median(own[:, features[k]])
        low = own[:, features[k]] <= values[k]
        parts[2 * k + 1], parts[2 * k + 2] = own[low], own[~low]
    return features, values


def cells_of(points: np.ndarray, features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The cell each point lies in, by going down the tree of cuts."""
    at = np.zeros(len(points), np.int64)
    for _ in range(len(values).bit_length()):
        at = 2 * at + 1 + (points[np.arange(len(points)), features[at]] > values[at])
    return at - len(values)


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table.column(f).to_numpy() for f in TASTE]).reshape(-1, len(TASTE))


def _nearest(queries: np.ndarray, points: np.ndarray, users: list[list[int]], n: int, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ``n`` nearest users within its reach and their rounded distances, ties to smaller ids."""
    sizes = np.array([len(own) for own in users])
    everyone, starts = np.concatenate(users), np.cumsum(sizes) - sizes
    for k in range(0, len(queries), 256):
        squares = np.zeros((len(queries[k : k + 256]), len(points)))
        for f in range(len(TASTE)):
            squares += (queries[k : k + 256, f, None] - points[:, f]) ** 2
        distances = np.round(np.sqrt(squares), DECIMALS)
        last = np.partition(distances, n - 1, axis=1)[:, n - 1] if len(points) > n else np.full(len(distances), np.inf)
        for row, bound in zip(distances, np.minimum(last, reach[k : k + 256])):
            near = np.flatnonzero(row <= bound)
            ids = everyone[np.repeat(starts[near] - np.cumsum(sizes[near]) + sizes[near], sizes[near]) + np.arange(sizes[near].sum())]
            own = np.repeat(row[near], sizes[near])
            order = np.lexsort((ids, own))[:n]
            yield ids[order], own[order]


def _found(time_range: str | None, points: np.ndarray, nearest: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    counts = [len(ids) for ids, _ in nearest]
    return {
        "time_range": pa.array([time_range] * sum(counts), pa.string()),
        "point": pa.array(np.repeat(points, counts), pa.int64()),
        "user_id": pa.array(np.concatenate([ids for ids, _ in nearest] or [[]]), pa.int64()),
        "distance": pa.array(np.concatenate([d for _, d in nearest] or [[]]), pa.float64()),
    }


def similar_listeners(
    profiles: DataFrame, n: int = 10, cell_points: int = 2048, max_cells: int = 8192, visitors_per_task: int = 50_000
) -> DataFrame:
    """For each listener and time range, the ``n`` other listeners with the smallest distance.

    ``profiles`` has one row per ``user_id`` and ``time_range`` with the five ``TASTE``
    features; rows with a NULL among these seven are left out. Distances are
    Euclidean, rounded to 9 decimals; ties go to the smaller id. With fewer than ``n``
    others, all are returned.

    Cells are cut by a sample of at most 32 points per cell, which decides how fast
    the search is, not what it finds. Only that sample and the boxes of the cells,
    at most ``max_cells`` for each time range, reach the driver and are broadcast.
    """
    spark = profiles.sparkSession
    ship_package(spark)
    path = new_run_dir(spark, "similar-listeners")
    key = ["time_range", *TASTE]
    whole = profiles.select("user_id", *key).dropna()
    # Written once: a mean that is computed again may differ in its last digit.
    whole.write.parquet(f"{path}/profiles")
    whole = spark.read.parquet(f"{path}/profiles")

    # Of listeners with equal profiles only the smallest ids can be anyone's neighbours.
    first = Window.partitionBy(*key).orderBy("user_id")
    smallest = whole.withColumn("place", F.row_number().over(first)).where(F.col("place") <= n + 1)
    points = smallest.groupBy(*key).agg(F.array_sort(F.collect_list("user_id")).alias("users"))
    points.select(F.get("users", 0).alias("point"), "users", *key).write.parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")

    n_points = points.count()
    depth = max(0, min(max_cells, n_points // cell_points).bit_length() - 1)
    wanted = 32 * 2**depth
    sample = points.select(*TASTE).sample(min(1.0, wanted / max(1, n_points)), seed=1).limit(2 * wanted).toPandas().to_numpy(float)
    features, values = space_cuts(sample, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(cells_of(_matrix(batch), features, values)))

    kinds = "point long, users array<long>, time_range string, " + ", ".join(f"{f} double" for f in TASTE)
    points.mapInArrow(place, f"{kinds}, cell long").write.parquet(f"{path}/cells")
    placed = spark.read.parquet(f"{path}/cells")
    edges = [bound(f).alias(f"{side}_{f}") for side, bound in (("low", F.min), ("high", F.max)) for f in TASTE]
    boxes = placed.groupBy("time_range", "cell").agg(*edges).toPandas()
    boxes = {
        name: (own["cell"].to_numpy(), own[[f"low_{f}" for f in TASTE]].to_numpy(), own[[f"high_{f}" for f in TASTE]].to_numpy())
        for name, own in boxes.groupby("time_range")
    }

    def meet_own_cell(table: pa.Table) -> pa.Table:
        own, ids = _matrix(table), table["point"].to_numpy()
        nearest = list(_nearest(own, own, table["users"].to_pylist(), n + 1, np.full(len(own), np.inf)))
        return pa.table(_found(table["time_range"][0].as_py(), ids, nearest))

    in_cell = placed.groupBy("time_range", "cell").applyInArrow(meet_own_cell, _FOUND)
    in_cell.write.parquet(f"{path}/in-cell")
    in_cell = spark.read.parquet(f"{path}/in-cell")
    reach = in_cell.groupBy("time_range", "point").agg(F.when(F.count(F.lit(1)) > n, F.max("distance")).alias("reach"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every other cell that may hold a neighbour of each point."""
        for batch in batches:
            names, own, cell = np.array(batch.column("time_range").to_pylist(), object), _matrix(batch), batch.column("cell").to_numpy()
            far = batch.column("reach").to_numpy(zero_copy_only=False).astype(float)
            far = np.where(np.isnan(far), np.inf, far + _SLACK)
            for name in set(names):
                cells, low, high = boxes[name]
                rows = np.flatnonzero(names == name)
                for k in range(0, len(rows), 128):
                    some = rows[k : k + 128]
                    gap = np.maximum(low - own[some, None], 0) + np.maximum(own[some, None] - high, 0)
                    near = (np.sqrt((gap**2).sum(axis=2)) <= far[some, None]) & (cells != cell[some, None])
                    row, to = np.nonzero(near)
                    guests = batch.take(pa.array(some[row])).select(["point", "time_range", *TASTE])
                    yield guests.append_column("cell", pa.array(cells[to])).append_column("reach", pa.array(far[some[row]]))

    guests = placed.drop("users").join(reach, ["time_range", "point"])
    shape = "point long, time_range string, " + ", ".join(f"{f} double" for f in TASTE) + ", cell long, reach double"
    guests.select("point", "time_range", *TASTE, "cell", "reach").mapInArrow(visit, shape).write.parquet(f"{path}/visits")
    visits = spark.read.parquet(f"{path}/visits")
    # A cell with many visitors is met in several tasks, each with a copy of its points.
    crowds = F.broadcast(visits.groupBy("time_range", "cell").agg(F.ceil(F.count(F.lit(1)) / visitors_per_task).alias("parts")))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    hosts = placed.join(crowds, ["time_range", "cell"]).select(*placed.columns, every_part)
    guests = visits.join(crowds, ["time_range", "cell"]).select(*visits.columns, F.pmod(F.xxhash64("point"), F.col("parts")).alias("part"))

    def meet_guests(guests: pa.Table, hosts: pa.Table) -> pa.Table:
        if not len(guests) or not len(hosts):
            return pa.table(_found(None, np.zeros(0, np.int64), []))
        nearest = list(_nearest(_matrix(guests), _matrix(hosts), hosts["users"].to_pylist(), n + 1, guests["reach"].to_numpy()))
        return pa.table(_found(guests["time_range"][0].as_py(), guests["point"].to_numpy(), nearest))

    by = ["time_range", "cell", "part"]
    elsewhere = guests.groupBy(*by).cogroup(hosts.groupBy(*by)).applyInArrow(meet_guests, _FOUND)
    best = Window.partitionBy("time_range", "point").orderBy("distance", "user_id")
    found = in_cell.unionByName(elsewhere).withColumn("place", F.row_number().over(best)).where(F.col("place") <= n + 1)
    neighbours = found.groupBy("time_range", "point").agg(F.array_sort(F.collect_list(F.struct("distance", "user_id"))).alias("near"))
    per_point = points.join(neighbours, ["time_range", "point"]).select(*key, "near")
    others = F.slice(F.filter("near", lambda other: other["user_id"] != F.col("me")), 1, n)
    listed = whole.withColumnRenamed("user_id", "me").join(per_point, key)
    return listed.select("me", "time_range", F.posexplode(others).alias("place", "other")).select(
        F.col("me").alias("user_id"),
        "time_range",
        (F.col("place") + 1).alias("rank"),
        F.col("other.user_id").alias("other_user_id"),
        "other.distance",
    )
