"""Store a tokenized corpus as grammar-compressed token ids.

Documents are put in the order of their ids and tokenized; their ids form one long
stream. It is cut between documents into shards of about ``shard_tokens`` ids, and
each shard is a row of a Parquet dataset: its documents, the rules of its grammar
with the length each expands to, and the sequence of symbols left. Every shard
decodes on its own, and so does any stretch of the stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm import text_arrays as ta
from tunelake.llm.pair_grammar import Grammar, compress
from tunelake.llm.token_cache import TokenCache, words_with_space
from tunelake.session import ship_package

_ARRAYS = ("symbols", "left", "right", "lengths")


@lru_cache(maxsize=1)
def _tokens(path: str) -> TokenCache:
    return TokenCache(path, words_with_space)


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", shard_tokens: int = 1 << 20
) -> None:
    """Write the ids of every document, followed by ``end_id``, as a new dataset at ``path``.

    The tokenizer must be a byte-level one. A NULL text is empty. Documents with a
    NULL id come last; those that share an id are ordered by their text. Other
    columns are ignored. A document is never split, so a task holds one shard or the
    longest document.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        tokens, names, ids, sizes = _tokens(tokenizer_path), [], [], []

        def shard() -> pa.RecordBatch:
            grammar = compress(np.concatenate(ids))
            counts = np.concatenate(sizes)
            row = {
                "part": pa.array([part], pa.int64()),
                "part_start": pa.array([before], pa.int64()),
                "n_tokens": pa.array([counts.sum()], pa.int64()),
                "doc_ids": _one_list(pa.concat_arrays(names)),
                "doc_tokens": _one_list(pa.array(counts)),
                "n_ids": pa.array([grammar.n_ids], pa.int64()),
            }
            return pa.RecordBatch.from_pydict(row | {name: pa.array([getattr(grammar, name).astype("<u4").tobytes()]) for name in _ARRAYS})

        for batch in ta.slices(batches):
            found, bounds = tokens.encode(*ta.text_bytes(batch.column("text")))
            names.append(batch.column("id"))
            ids.append(np.insert(found, bounds[1:], end_id))
            sizes.append(np.diff(bounds) + 1)
            if sum(map(len, ids)) >= shard_tokens:
                yield shard()
                before += sum(map(len, ids))
                names, ids, sizes = [], [], []
        if ids:
            yield shard()

    # The hash deals out documents that share an id, or have none.
    in_order = docs.select(F.col(id_col).alias("id"), "text").repartitionByRange(F.asc_nulls_last("id"), F.xxhash64("text"))
    shards = in_order.sortWithinPartitions(F.asc_nulls_last("id"), F.xxhash64("text")).mapInArrow(
        encode,
        f"part long, part_start long, n_tokens long, doc_ids array<{kind}>, doc_tokens array<long>, n_ids long, "
        + ", ".join(f"{name} binary" for name in _ARRAYS),
    )
    shards.write.option("compression", "zstd").parquet(path)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start``, the ids before each in the whole stream."""
    shards = spark.read.parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per partition of the writing job, so it is small enough to broadcast.
    starts = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return shards.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("part_start"))


def _grammar(row: dict) -> Grammar:
    return Grammar(row["n_ids"], *[np.frombuffer(row[name], "<u4") for name in _ARRAYS])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the dataset: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` with the end id, and ``ids`` as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    stored = _placed(spark, path).select("start", "doc_ids", "doc_tokens", "n_ids", *_ARRAYS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one = batch.slice(k, 1)
                row = one.select(["start", "n_ids", *_ARRAYS]).to_pylist()[0]
                counts = one.column("doc_tokens").flatten().to_numpy()
                bounds = np.concatenate([[0], np.cumsum(counts)])
                ids = pa.py_buffer(_grammar(row).decode().astype("<u4", copy=False))
                whole = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds * 4), ids])
                columns = [one.column("doc_ids").flatten(), pa.array(row["start"] + bounds[:-1]), pa.array(counts), whole.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids"])

    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    return stored.mapInArrow(decode, f"id {kind}, start long, n_tokens long, ids binary")


def read_stretch(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids of the stream from ``start`` up to ``stop``, one row per shard they lie in.

    Shards outside are not read, and inside only the symbols that cover the stretch are expanded.
    """
    ship_package(spark)
    touched = _placed(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            first = [max(start, row["start"]) for row in rows]
            ids = [_grammar(row).decode(at - row["start"], stop - row["start"]) for at, row in zip(first, rows)]
            yield pa.RecordBatch.from_pydict({"start": pa.array(first, pa.int64()), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return touched.select("start", "n_ids", *_ARRAYS).mapInArrow(decode, "start long, ids array<int>")
