"""Streaming feature table: the latest record per track id wins.

Each micro-batch appends the last of its own records of every track id to a log.
Compaction and readers keep the one that ranks last by (fetched_at, fetch_batch,
batch_pos), so arrival order never matters and no state is kept.
Records with a NULL or empty id go to a separate reject sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tunelake.operators import features
from tunelake.operators.upserts import FEATURE_STATE, ordered_records
from tunelake.schemas import FEATURE_DIMENSION, FEATURE_RECORDS
from tunelake.streaming import changelog

REJECTED = T.StructType(
    [
        T.StructField("fetch_batch", T.LongType()),
        T.StructField("batch_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def feature_source(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEATURE_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _latest_records(batch: DataFrame) -> DataFrame:
    """The record of each track id that ranks last in a batch."""
    return features.latest_per_id(ordered_records(batch))


def _log(sink_dir: str) -> changelog.ChangeLog:
    return changelog.ChangeLog(f"{sink_dir}/features", FEATURE_STATE, features.latest_per_id)


def start_feature_upsert(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    table_query = (
        feature_source(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(_log(sink_dir).append(_latest_records))
        .option("checkpointLocation", f"{checkpoint_dir}/features")
        .trigger(**trigger)
        .start()
    )
    reject_query = (
        features.rejected_feature_records(feature_source(spark, landing_dir, files_per_batch))
        .writeStream.format("parquet")
        .option("path", f"{sink_dir}/rejected")
        .option("checkpointLocation", f"{checkpoint_dir}/rejected")
        .trigger(**trigger)
        .start()
    )
    return [table_query, reject_query]


def feature_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current feature record of every track."""
    return _log(sink_dir).read(spark).select(*FEATURE_DIMENSION.names)


def rejected_records(spark: SparkSession, sink_dir: str) -> DataFrame:
    return changelog.read_appended(spark, f"{sink_dir}/rejected", REJECTED)
