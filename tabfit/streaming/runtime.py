"""Shared streaming utilities: sources, sinks, triggers and message deduplication."""

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tabfit.core.settings import default_settings

MESSAGE_ID = "message_id"

# Ordering columns that determine the latest message for a passenger.
MESSAGE_ORDER = ("sent_at", MESSAGE_ID)

# Limit the files per micro-batch so that little work is lost if a job stops during a backlog.
FILES_PER_BATCH = 200

# State grows with the stream, so store it on disk unless the session overrides these settings.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and deduplication settings for a streaming job.

    ``checkpoint`` is a directory on shared storage, unique to the job. With a trigger ``interval``
    such as ``"1 minute"`` the job runs until stopped; without one it processes the available data
    and exits. ``redelivery_horizon``, such as ``"7 days"``, is how long message ids are retained
    for deduplication. Without one, deduplication is exact but state grows without bound.
    """

    checkpoint: str
    interval: str | None = None
    redelivery_horizon: str | None = None


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a streaming DataFrame."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path_to_glob(path))
    )


def path_to_glob(path: str) -> str:
    """Convert ``path`` to an exact-match glob, so a stream accepts a file or a missing path."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def deduplicate_messages(messages: DataFrame, config: StreamConfig) -> DataFrame:
    """Deduplicate messages by id, keeping the first occurrence.

    The redelivery horizon is measured in processing time from when a message is first seen, so no
    message is dropped as late data.
    """
    messages = _deduplicate_within_arrow_batches(messages)
    if config.redelivery_horizon is None:
        return messages.dropDuplicates([MESSAGE_ID])
    timestamped_df = messages.withColumn("_seen_at", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_seen_at", config.redelivery_horizon)
    return watermarked_df.dropDuplicatesWithinWatermark([MESSAGE_ID]).drop("_seen_at")


def append_to_parquet(df: DataFrame, path: str, config: StreamConfig) -> StreamingQuery:
    """Append a stream to a Parquet directory. Spark's file sink log ensures exactly-once output."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(df.sparkSession, writer, config)


def for_each_batch(
    df: DataFrame, write_batch: Callable[[DataFrame], None], config: StreamConfig
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""
    return for_each_batch_with_id(df, lambda batch_df, _: write_batch(batch_df), config)


def for_each_batch_with_id(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None], config: StreamConfig
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but also pass the batch id, which is stable across replays."""
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(df.sparkSession, writer, config)


def _deduplicate_within_arrow_batches(messages: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` does not pre-aggregate, so a heavily redelivered message would
    otherwise cause skew by sending all its duplicates to one task.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[MESSAGE_ID]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return messages.mapInArrow(deduplicate_batches, messages.schema)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, config: StreamConfig
) -> StreamingQuery:
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", config.checkpoint).trigger(**trigger)
    # A query copies the session config on start, so the defaults can be reverted afterwards.
    with _QUERY_START_LOCK, default_settings(spark, _STATE_STORE_DEFAULTS):
        return writer.start()
