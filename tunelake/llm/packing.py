"""Pack tokenized documents into fixed-length training sequences.

All documents are taken as one long stream of token ids and cut every
``length`` ids. Where each document lies in the stream follows from two passes
of sums: within a partition while tokenizing, then over the partitions' totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm import text_arrays as ta
from tunelake.llm.token_cache import TokenCache, words
from tunelake.session import new_run_dir, ship_package


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> TokenCache:
    return TokenCache(path, words)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id") -> DataFrame:
    """Token ids of every document, followed by ``end_id``, written and read back.

    ``part`` numbers the partitions and ``part_start`` counts the ids before the
    document in its partition: the first pass of the prefix sums. A NULL text is
    empty. ``ids`` holds little-endian 32-bit integers. The tokenizer must be one that
    splits at white space and drops it.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        tokens = _word_tokens(tokenizer_path)
        for batch in ta.slices(batches):
            ids, bounds = tokens.encode(*ta.text_bytes(batch.column("text")))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col),
                    pa.array(np.full(batch.num_rows, part)),
                    pa.array(before + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)]).cast(pa.binary()),
                ],
                ["id", "part", "part_start", "n_tokens", "ids"],
            )
            before += int(bounds[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    path = new_run_dir(spark, "tokens")
    tokens = docs.select(id_col, "text").mapInArrow(encode, f"id {kind}, part long, part_start long, n_tokens long, ids binary")
    tokens.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def cut_windows(tokens: DataFrame, length: int = 4096) -> DataFrame:
    """Cut the stream of all documents into windows of ``length`` ids.

    One row per window with its ``ids`` and ``pieces`` (which ids of which document
    lie where). A window across the edge of two partitions comes as one boundary
    record from each, with ``offset`` telling where its ids start; see ``sequences``.
    """
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per partition of the tokenizing job, so it is small enough to broadcast.
    starts = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("stream_start"))
    placed = tokens.join(F.broadcast(starts), "part").select(
        "id", "n_tokens", "ids", (F.col("stream_start") + F.col("part_start")).alias("start")
    )
    kind = tokens.schema["id"].dataType.simpleString()
    piece = f"struct<id: {kind}, start: long, length: long, offset: long, ids_crc32: long, doc_tokens: long>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, ids, pieces, expected = -1, [], [], -1
        done: list[tuple] = []

        def close() -> None:
            if pieces:
                done.append((window, pieces[0]["offset"], np.concatenate(ids).astype(np.int32), list(pieces)))
                ids.clear()
                pieces.clear()

        def packed() -> pa.RecordBatch:
            columns = [list(column) for column in zip(*done)]
            done.clear()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.list_(pa.int32())),
                    pa.array(columns[3], piece_type),
                ],
                ["sequence_id", "offset", "ids", "pieces"],
            )

        for batch in batches:
            longs = [(name, pa.int64()) for name in ("start", "length", "offset", "ids_crc32", "doc_tokens")]
            piece_type = pa.list_(pa.struct([("id", batch.schema.field("id").type), *longs]))
            columns = (batch.column(name).to_pylist() for name in ("id", "n_tokens", "start"))
            for doc, total, start, raw in zip(*columns, batch.column("ids")):
                own, used = np.frombuffer(raw.as_buffer(), "<u4"), 0
                while used < total:
                    at, offset = divmod(start + used, length)
                    if at != window or start + used != expected:
                        close()
                        window = at
                    part = own[used : used + length - offset]
                    ids.append(part)
                    pieces.append({"id": doc, "start": used, "length": len(part), "offset": offset, "ids_crc32": zlib.crc32(part), "doc_tokens": total})
                    used += len(part)
                    expected = start + used
                if len(done) >= 64:
                    yield packed()
        close()
        if done:
            yield packed()

    return placed.mapInArrow(cut, f"sequence_id long, offset long, ids array<int>, pieces array<{piece}>")


def sequences(windows: DataFrame, length: int = 4096, pad_id: int = 0) -> DataFrame:
    """Whole sequences: boundary records joined, and the last one padded with ``pad_id``.

    Only boundary records are shuffled, at most two per partition edge and document end.
    """
    whole = F.size("ids") == length
    parts = (
        windows.where(~whole)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.flatten("parts.pieces").alias("pieces"))
    )
    padding = F.array_repeat(F.lit(pad_id), F.lit(length) - F.size("ids"))
    return windows.where(whole).select("sequence_id", "ids", "pieces").unionByName(
        parts.withColumn("ids", F.concat("ids", padding))
    )
