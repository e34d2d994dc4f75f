"""Measure how much late data a stream would drop at each allowed lateness, to help choose a watermark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_not_null
from flowsieve.functions.flows import is_attack
from flowsieve.functions.numbers import total
from flowsieve.functions.times import SECOND, micros
from flowsieve.operators.ordered import PrecedingMax, OrderedGroups
from flowsieve.operators.versions import deduplicate_messages

ALLOWED_SECONDS = (60, 600, 3600, 86400)


def late_flow_audit(
    feed: DataFrame, allowed_seconds: Sequence[int] = ALLOWED_SECONDS
) -> DataFrame:
    """Count messages whose start time lags the maximum among earlier-sent messages by more than each threshold."""
    messages = deduplicate_messages(
        feed.where(all_not_null("started_at")),
        "sent_at",
        micros("started_at").alias("start"),
        is_attack().alias("attack"),
    )
    counts = messages.groupBy("sent_at", "start").agg(
        F.count("*").alias("messages"), F.count_if("attack").alias("attacks")
    )
    # Break sent_at ties by start time so that messages sent together cannot make each other appear late.
    with_max_event_time = (
        OrderedGroups.of(counts, [], ["sent_at", "start"])
        .with_windows(front=PrecedingMax("start"))
        .rows
    )

    def build_audit_struct(seconds: int) -> Column:
        is_late = F.col("front") - F.col("start") > seconds * SECOND
        return F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            total("messages").alias("total_messages"),
            total("messages", where=is_late).alias("late_messages"),
            total("attacks", where=is_late).alias("late_attack_messages"),
        )

    return with_max_event_time.agg(
        F.array(*map(build_audit_struct, allowed_seconds)).alias("audits")
    ).select(F.inline("audits"))
