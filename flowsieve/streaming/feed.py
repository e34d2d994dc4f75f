"""Helpers for reading and deduplicating the message feed and for starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsieve.functions.times import micros
from flowsieve.operators.tasks import cached
from flowsieve.schema import FEED_SCHEMA
from flowsieve.sources.storage import MAX_BYTES_PER_BATCH

# RocksDB keeps state on disk instead of on the heap, and changelog checkpointing saves only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream messages from the Parquet files that arrive in a directory."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch
    )
    return reader.schema(FEED_SCHEMA).parquet(path)


def event_time(timestamp_column: str) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` column as UTC, since watermarks require a ``TIMESTAMP``."""
    return F.timestamp_micros(micros(timestamp_column))


def deduplicate_stream(feed: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop duplicate deliveries of each message.

    By default every message ID is kept in state, so no message is dropped as late. A ``horizon`` such as ``"7 days"``
    sets a watermark that bounds the state, but drops messages sent more than that long before the latest one seen.
    """
    partially_deduplicated = deduplicate_within_arrow_batches(feed)
    if horizon is None:
        return partially_deduplicated.dropDuplicates(["message_id"])
    watermarked = partially_deduplicated.withColumn(
        "_sent", event_time("sent_at")
    ).withWatermark("_sent", horizon)
    return watermarked.dropDuplicates(["message_id", "_sent"]).drop("_sent")


def deduplicate_within_arrow_batches(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side aggregation, so it would shuffle all copies of a message to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema)


def for_each_stateful_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Apply ``foreachBatch`` after a stateful operator, which commits its state only when a batch is fully computed.

    Each batch is materialized exactly once, whether ``process_batch`` reads it many times or, after a restart,
    not at all.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(materialize_and_process)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start or resume a stream, using the RocksDB state store unless the session configures another provider."""
    with _temporary_conf_defaults(spark, _STATE_DEFAULTS):
        return writer.start(checkpointLocation=checkpoint_path)


def disable_state_row_tracking(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable state row counting for streams started in this context, unless the session sets it explicitly.

    The count only populates ``numRowsTotal`` in progress reports, and costs a RocksDB lookup before every write.
    """
    return _temporary_conf_defaults(
        spark,
        {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"},
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
