"""Exact search for the vectors with the largest inner products.

Candidates are held column by column. Products are added up block of dimensions
by block; after each, a candidate stays only if its product so far, plus the
most that the remaining mass of both vectors allows, can still reach the top.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import ship_package

_LONG = 2**63 - 1


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as (dimension, vector), short ones filled up with 0."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((width, len(column)), np.int64)
    rows = np.repeat(np.arange(len(column)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[places, rows] = column.flatten().to_numpy()
    return out


def top_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, block: int = 16):
    """For each query column the ``k`` best vector columns as (query, id, score), ties to smaller ids.

    Sums stay exact: in 64-bit floats while all fit in 53 bits, else in Python's integers.
    """
    most = max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(vectors).max(initial=0)))
    kind = np.float64 if most * max(1, len(vectors)) < 2**53 else object
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    cuts = [*range(0, len(vectors), block), len(vectors)]
    mass = lambda x: np.stack([np.sqrt((x[c:] * x[c:]).sum(axis=0).astype(np.float64)) for c in cuts])
    rest, query_rest = mass(vectors), mass(queries)
    for column, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        score = np.zeros(len(alive), kind)
        for step, (start, stop) in enumerate(zip(cuts, cuts[1:]), 1):
            score = score + queries[start:stop, column] @ vectors[start:stop, alive]
            if len(alive) > k:
                slack = query_rest[step, column] * rest[step, alive] * (1 + 1e-9) + (1 if step < len(cuts) - 1 else 0)
                least = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                stays = score + slack >= least
                alive, score = alive[stays], score[stays]
        order = np.lexsort((ids[alive], -score))[:k]
        for row in order:
            yield query_id, ids[alive[row]], int(max(-_LONG - 1, min(_LONG, score[row])))


def nearest_by_product(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding", slice_rows: int = 8192, group_rows: int = 4096
) -> DataFrame:
    """For every row that meets ``is_query``, the ``k`` other rows with the highest score.

    Each component becomes ``floor(scale * x)``; the score is the integer inner
    product. Returns ``query_id``, ``rank`` from 1, the found id and ``score``; ties
    go to the smaller id. Rows with a NULL id, or with a vector that is NULL or has
    a NULL or non-finite component, take no part. A shorter vector counts as filled
    up with 0; values beyond 64 bits count as the nearest that fits. Rows that
    share a query's id are not its candidates.

    Candidates are dealt into slices and queries into groups, both of bounded size,
    and each slice meets each group in one task.
    """
    ship_package(vectors.sparkSession)
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), is_query.alias("asks")
    )
    rows, asked, width = whole.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    slices, groups = max(1, -(-rows // slice_rows)), max(1, -(-asked // group_rows))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    candidates = whole.select("id", "vector", own(slices).alias("slice"), every(groups).alias("group"))
    queries = whole.where("asks").select("id", "vector", own(groups).alias("group"), every(slices).alias("slice"))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if len(ours) and len(theirs):
            found = list(
                top_products(
                    _matrix(ours["vector"], width), ours["id"].to_numpy(), _matrix(theirs["vector"], width), theirs["id"].to_numpy(), k
                )
            )
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", id_col, "score"), columns)})

    best = (
        queries.groupBy("slice", "group")
        .cogroup(candidates.groupBy("slice", "group"))
        .applyInArrow(search, f"query_id long, `{id_col}` long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
