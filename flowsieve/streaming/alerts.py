"""Flood alerts: detect spikes in messages to a destination IP, regardless of label, with a cooldown between alerts.

The ``moment`` column is the event time (``sent_at``) in microseconds.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowsieve.functions.columns import all_not_null
from flowsieve.functions.times import SECOND, date_of, floor_to, from_micros, micros
from flowsieve.operators.skew import salted_join
from flowsieve.operators.versions import deduplicate_messages
from flowsieve.sources.batch_log import BatchLog
from flowsieve.sources.dated_table import ChangeSet, DatePartitionedTable
from flowsieve.sources.scratch import Workspace
from flowsieve.sources.storage import require_disjoint_paths

_SCHEMA = "dst_ip STRING, alert_at TIMESTAMP_NTZ, recent_messages BIGINT, recent_sources BIGINT, alert_date DATE"


@dataclass(frozen=True)
class FloodRule:
    """Alert on ``min_messages`` within ``window_seconds``, with a per-destination cooldown of ``quiet_seconds``."""

    min_messages: int = 5
    window_seconds: int = 300
    quiet_seconds: int = 1800

    def __post_init__(self) -> None:
        if min(self.min_messages, self.window_seconds, self.quiet_seconds) < 1:
            raise ValueError("all parts of a flood rule must be positive")

    @property
    def window(self) -> int:
        return self.window_seconds * SECOND

    @property
    def quiet(self) -> int:
        return self.quiet_seconds * SECOND


DEFAULT_RULE = FloodRule()


def alerts_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, StructType.fromDDL(_SCHEMA), "alert_date")


def alerts_stream(
    feed: DataFrame, log_path: str, table_path: str, rule: FloodRule = DEFAULT_RULE
) -> DataStreamWriter:
    """Return a writer that appends alerts as the feed advances in event time (``sent_at``).

    Messages are logged in order, and each micro-batch is evaluated with one window of lookback from its earliest
    message. If it overlaps event times already processed, as when a second is split across two batches, alerts from
    that time onward are recomputed. The result is therefore independent of batch boundaries and batch order.
    """
    require_disjoint_paths(feed.sparkSession, log_path, table_path)
    event_time = micros("sent_at").alias("moment")
    deliveries = feed.where(all_not_null("dst_ip")).select(
        "message_id", "dst_ip", "src_ip", event_time
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        log = BatchLog(spark, log_path, batch_df.schema, ["moment"])
        log.append(batch_df, batch_id)
        (since,) = batch_df.agg(F.min("moment")).first()
        if since is not None:
            recent_df = log.read().where(F.col("moment") > since - rule.window)
            alerts_table(spark, table_path).apply(
                batch_id, partial(_recompute_alerts_since, since, recent_df, rule)
            )

    return deliveries.writeStream.foreachBatch(process_batch)


def _recompute_alerts_since(
    since: int,
    deliveries: DataFrame,
    rule: FloodRule,
    stored: DataFrame,
    work: Workspace,
) -> ChangeSet:
    """Build a change set that replaces alerts from ``since`` onward. Cooldowns from earlier alerts still apply."""
    messages = work.store(
        deduplicate_messages(deliveries, "dst_ip", "src_ip", "moment"), "messages"
    )
    in_range = F.col("moment") >= since
    recent_alerts = (
        stored.where(
            F.col("alert_date") >= date_of(from_micros(F.lit(since - rule.quiet)))
        )
        .withColumn("moment", micros("alert_at"))
        .where(F.col("moment") > since - rule.quiet)
    )
    prior_alerts = recent_alerts.where(~in_range).select("dst_ip", "moment")
    buckets = work.store(
        group_by_second(
            prior_alerts.union(
                find_candidate_alert_times(messages, rule).where(in_range)
            )
        ),
        "seconds",
    )
    new_alerts = _find_reachable_times(
        filter_reachable_seconds(buckets, rule), [rule.quiet]
    ).where(in_range)
    return ChangeSet(
        insert=work.store(
            _with_window_counts(new_alerts.toDF("dst_ip", "alert"), messages, rule),
            "raised",
        ),
        delete=recent_alerts.where(in_range).select("alert_date", "dst_ip", "alert_at"),
    )


def find_candidate_alert_times(messages: DataFrame, rule: FloodRule) -> DataFrame:
    """Return the event times at which a destination has at least ``min_messages`` messages in the sliding window.

    With N = ``min_messages``, every message from the Nth onward in a tumbling window of the same length qualifies.
    Only the first N need checking, together with the last N of the previous tumbling window. Each task selects its
    local first and last N before the shuffle, so a hot key's messages never all end up in one task.
    """
    event_time = F.col("moment")
    threshold = rule.min_messages
    keys = ["dst_ip", "period"]
    bucketed = messages.select(
        "dst_ip",
        "message_id",
        event_time,
        floor_to(event_time, rule.window).alias("period"),
    )

    def select_top_n(sort_order: Callable[[str], Column], is_first: bool) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*keys).orderBy(
                sort_order("moment"), sort_order("message_id")
            )
        )
        top_n = bucketed.withColumn("place", row_num).where(F.col("place") <= threshold)
        return top_n.select(
            "dst_ip",
            "message_id",
            event_time,
            "period",
            F.lit(is_first).alias("is_first"),
        )

    lookback = select_top_n(F.desc, False).withColumn(
        "period", F.col("period") + rule.window
    )
    oldest_time = F.lag(event_time, threshold - 1).over(
        Window.partitionBy(*keys).orderBy(event_time)
    )
    boundary = (
        select_top_n(F.asc, True)
        .union(lookback)
        .withColumn("crowded", oldest_time > event_time - rule.window)
    )
    breach_counts = (
        boundary.where("is_first")
        .groupBy("dst_ip", "moment")
        .agg(F.count_if("crowded").alias("crowded"))
    )
    below_threshold = breach_counts.where(F.col("crowded") == 0)
    return (
        messages.select("dst_ip", "moment")
        .distinct()
        .join(below_threshold, ["dst_ip", "moment"], "left_anti")
    )


def filter_reachable_seconds(buckets: DataFrame, rule: FloodRule) -> DataFrame:
    """Keep the buckets from :func:`group_by_second` that could contain an alert, without reading their event times.

    The second in which a cooldown starts determines the second in which it ends, so the next alert falls in that
    bucket or the next non-empty one. For a day-long flood, this keeps about one bucket in seventy.
    """
    reachable = _find_reachable_times(
        buckets.withColumn("moments", F.array("second")),
        [rule.quiet, rule.quiet + SECOND],
    )
    return buckets.join(
        reachable.toDF("dst_ip", "second"), ["dst_ip", "second"], "left_semi"
    )


def group_by_second(event_times: DataFrame) -> DataFrame:
    """Collect event times into a sorted ``moments`` array per destination and ``second``."""
    grouped = event_times.groupBy("dst_ip", floor_to("moment", SECOND).alias("second"))
    return grouped.agg(F.sort_array(F.collect_list("moment")).alias("moments"))


def _find_reachable_times(buckets: DataFrame, offsets: list[int]) -> DataFrame:
    """Return each destination's first event time and all event times reachable from it.

    A step adds one of ``offsets`` and advances to the first event time at or after the result. Each step depends on
    the previous one, which no window function can express, so each destination is scanned sequentially in one task.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_ip, lower_bounds = None, deque()
        for batch in batches:
            runs = pc.run_end_encode(batch["dst_ip"])
            reachable = []
            start = 0
            for dst_ip, stop in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
            ):
                event_times = batch["moments"][start:stop].flatten().to_numpy()
                start = stop
                if dst_ip != current_ip:
                    current_ip = dst_ip
                    lower_bounds = deque(event_times[:1])
                while lower_bounds and lower_bounds[0] <= event_times[-1]:
                    event_time = event_times[
                        np.searchsorted(event_times, lower_bounds[0])
                    ]
                    reachable.append({"dst_ip": dst_ip, "moment": event_time})
                    lower_bounds.extend(event_time + offset for offset in offsets)
                    while lower_bounds[0] <= event_time:
                        lower_bounds.popleft()
            if reachable:
                yield pa.RecordBatch.from_pylist(reachable)

    sorted_buckets = buckets.repartition("dst_ip").sortWithinPartitions(
        "dst_ip", "second"
    )
    return sorted_buckets.mapInArrow(scan_partition, "dst_ip STRING, moment BIGINT")


def _with_window_counts(
    alerts: DataFrame, messages: DataFrame, rule: FloodRule
) -> DataFrame:
    """Return alerts in the table schema, with message and distinct source counts for each alert's window."""
    # An alert's sliding window overlaps two tumbling windows of the same length, so join on both.
    period = floor_to("alert", rule.window)
    windows = alerts.withColumn(
        "period", F.explode(F.array(period, period - rule.window))
    )
    return (
        salted_join(
            messages.withColumn("period", floor_to("moment", rule.window)),
            windows,
            ["dst_ip", "period"],
        )
        .where((F.col("alert") - F.col("moment")).between(0, rule.window - 1))
        .groupBy("dst_ip", from_micros("alert").alias("alert_at"))
        .agg(
            F.count("*").alias("recent_messages"),
            F.count_distinct("src_ip").alias("recent_sources"),
        )
        .withColumn("alert_date", date_of("alert_at"))
    )
