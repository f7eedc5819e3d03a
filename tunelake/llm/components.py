"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``) but the smallest of its component: ``node`` and that smallest ``root``.

    Alternates two steps that hang each node's neighbours on the smallest of them,
    until every component is a star around its smallest node. Each round is written
    to the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")

    def written(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{folder}/{step}")
        kept = spark.read.parquet(f"{folder}/{step}")
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    step = 0
    current, state = written(edges, step)
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.where("a > b").distinct()
        lower = hung.groupBy("a").agg(F.min("b").alias("m"))
        joined = hung.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        current, after = written(joined.unionByName(lower.select("a", F.col("m").alias("b"))), step)
        if after == state:
            break
        state = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
