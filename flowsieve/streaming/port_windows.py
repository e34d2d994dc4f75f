"""Attack rate per destination port over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowsieve.functions.columns import all_not_null
from flowsieve.functions.flows import is_attack
from flowsieve.functions.times import date_of, from_micros
from flowsieve.operators.reports import RATE_DECIMALS
from flowsieve.operators.tasks import session_setting
from flowsieve.sources.dated_table import ChangeSet, DatePartitionedTable
from flowsieve.streaming.feed import (
    deduplicate_within_arrow_batches,
    event_time,
    for_each_stateful_batch,
)

_SCHEMA = """window_start TIMESTAMP_NTZ, dst_port INT, total_messages BIGINT, attack_messages BIGINT,
             attack_rate DOUBLE, window_date DATE"""

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def port_windows_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, StructType.fromDDL(_SCHEMA), "window_date")


def port_windows_stream(
    feed: DataFrame,
    table_path: str,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
    allowed_lateness: str | None = None,
) -> DataStreamWriter:
    """Count each message once in every window containing its flow's start time, and upsert the changed windows.

    By default no window ever closes. ``allowed_lateness`` sets a watermark that bounds the state;
    :func:`flowsieve.quality.lateness.late_flow_audit` shows how many messages a given threshold would drop.
    """
    deliveries = feed.where(all_not_null("started_at")).select(
        "message_id", "started_at", "dst_port", "label"
    )
    messages = deduplicate_within_arrow_batches(deliveries).withColumn(
        "started", event_time("started_at")
    )
    if allowed_lateness:
        messages = messages.withWatermark("started", allowed_lateness)
    windows = (
        messages.dropDuplicates(["message_id", "started"])
        .groupBy(F.window("started", window_duration, slide_duration), "dst_port")
        .agg(
            F.count("*").alias("total_messages"),
            F.count_if(is_attack()).alias("attack_messages"),
        )
        .withColumn(
            "attack_rate",
            F.round(F.col("attack_messages") / F.col("total_messages"), RATE_DECIMALS),
        )
        .withColumn("window_start", from_micros(F.unix_micros("window.start")))
        .withColumn("window_date", date_of("window_start"))
        .drop("window")
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        change_set = ChangeSet(
            insert=updates,
            delete=updates.select("window_date", "window_start", "dst_port"),
        )
        # Stateful streams disable adaptive query execution. The write needs it, or every task writes a file per date.
        with session_setting(
            updates.sparkSession,
            _ADAPTIVE_SETTING,
            feed.sparkSession.conf.get(_ADAPTIVE_SETTING),
        ):
            port_windows_table(updates.sparkSession, table_path).apply(
                batch_id, lambda stored, workspace: change_set
            )

    return for_each_stateful_batch(windows, upsert_batch).outputMode("update")
