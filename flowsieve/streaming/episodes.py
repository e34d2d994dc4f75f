"""A streaming table of attack episodes per target. Episodes are merged when late flows fill the gap between them.

Spark's session windows would need a watermark and emit an episode only once it has closed. Here the stored episodes
serve as the state: each micro-batch merges its flows with the stored episodes within the gap threshold.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowsieve.functions.flows import is_attack
from flowsieve.functions.times import date_of
from flowsieve.operators.episodes import (
    EPISODE_GAP_SECONDS,
    build_partial_episodes,
    merge_partial_episodes,
    with_episode_start,
)
from flowsieve.sources.dated_table import ChangeSet, DatePartitionedTable
from flowsieve.sources.scratch import Workspace
from flowsieve.streaming.feed import for_each_stateful_batch, deduplicate_stream

_SCHEMA = """dst_ip STRING, episode_start TIMESTAMP_NTZ, episode_end TIMESTAMP_NTZ, attack_messages BIGINT,
             attack_packets BIGINT, start_date DATE"""

# Maps table columns to partial episode columns, so a stored episode can be merged like any partial episode.
_PARTIAL_EPISODE_COLUMNS = {
    "episode_end": "last_at",
    "attack_messages": "flows",
    "attack_packets": "packets",
}


def episodes_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, StructType.fromDDL(_SCHEMA), "start_date")


def episodes_stream(
    feed: DataFrame,
    table_path: str,
    gap_seconds: int = EPISODE_GAP_SECONDS,
    horizon: str | None = None,
) -> DataStreamWriter:
    """Incrementally maintain the episodes of all attack messages received so far, including open episodes."""
    attacks = feed.where(is_attack()).select(
        "message_id", "sent_at", "label", "dst_ip", "started_at", "fwd_pkts"
    )

    def merge_batch(messages: DataFrame, batch_id: int) -> None:
        table = episodes_table(messages.sparkSession, table_path)
        table.apply(batch_id, partial(_build_episode_changes, messages, gap_seconds))

    return for_each_stateful_batch(deduplicate_stream(attacks, horizon), merge_batch)


def _build_episode_changes(
    messages: DataFrame, gap_seconds: int, stored: DataFrame, work: Workspace
) -> ChangeSet:
    new_partials = build_partial_episodes(messages, gap_seconds).drop("period")
    gap = timedelta(seconds=gap_seconds)
    time_bounds = new_partials.groupBy("dst_ip").agg(
        (F.min("first_at") - gap).alias("since"), (F.max("last_at") + gap).alias("to")
    )
    overlaps_bounds = (F.col("episode_end") >= F.col("since")) & (
        F.col("episode_start") <= F.col("to")
    )
    overlapping = work.store(
        stored.join(time_bounds, "dst_ip").where(overlaps_bounds), "nearby"
    )

    stored_partials = overlapping.withColumnsRenamed(
        {"episode_start": "first_at", **_PARTIAL_EPISODE_COLUMNS}
    ).select(new_partials.columns)
    episodes = merge_partial_episodes(
        with_episode_start(new_partials.union(stored_partials), gap_seconds),
        ["dst_ip", "episode_start"],
    )
    metric_columns = (
        F.col(partial_name).alias(name)
        for name, partial_name in _PARTIAL_EPISODE_COLUMNS.items()
    )
    merged = episodes.select(
        "dst_ip",
        "episode_start",
        *metric_columns,
        date_of("episode_start").alias("start_date")
    )
    return ChangeSet(
        insert=work.store(merged, "merged"),
        delete=overlapping.select("start_date", "dst_ip", "episode_start"),
    )
