"""Shuffle a corpus into equally long shards with bounded memory.

Two passes: records are scattered into memory-sized buckets by a seeded hash,
then each bucket is shuffled in memory and written. Reading the buckets in turn
gives one random order of the corpus, which is cut into shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import new_run_dir, ship_package


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, id_col: str = "doc_id", seed: int = 11, bucket_bytes: int = 32 << 20, path: str | None = None
) -> DataFrame:
    """Write ``docs`` in random order as ``n_shards`` folders and read them back.

    Returns ``shard``, ``slot`` (place in the shard, from 0), ``size`` (UTF-8 bytes
    of the text plus 16; a NULL text has none) and the whole row as ``record``, so
    columns of any name are safe. Shards differ by one row at most. The order
    depends on the ids, the seed and the bucket size alone. Rows that share an id
    share a bucket, so ids should be distinct or nearly so.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows, total = docs.agg(F.count(F.lit(1)), F.sum(size)).first()
    n_buckets = max(1, -(-(total or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(n_buckets)).alias("bucket")

    counts = docs.select(bucket).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    records = docs.select(
        bucket, size.alias("size"), F.xxhash64(F.col(id_col), F.col("text")).alias("tie"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("record")
    )

    def shuffled(table: pa.Table) -> pa.Table:
        ordered = table.take(pc.sort_indices(table["tie"]))
        bucket_no, start = table["bucket"][0].as_py(), table["start"][0].as_py()
        drawn = ordered.take(pa.array(np.random.default_rng([seed, bucket_no]).permutation(len(table))))
        place = start + np.arange(len(table))
        shard = place * n_shards // rows
        slot = place - -(-shard * rows // n_shards)
        return pa.table({"shard": shard.astype(np.int32), "slot": slot, "size": drawn["size"], "record": drawn["record"]})

    kind = records.schema["record"].dataType.simpleString()
    path = path or new_run_dir(spark, "shards")
    (
        records.join(starts, "bucket")
        .groupBy("bucket")
        .applyInArrow(shuffled, f"shard int, slot long, size long, record {kind}")
        .write.partitionBy("shard")
        .parquet(path)
    )
    schema = f"slot long, size long, record {kind}, shard int"
    return spark.read.schema(schema).parquet(path).select("shard", "slot", "size", "record")
