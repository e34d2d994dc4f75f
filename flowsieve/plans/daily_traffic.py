"""A report table of flow and packet totals per day and label, with backfill for late-arriving flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.flows import flow_date
from flowsieve.functions.times import Dates, on_dates
from flowsieve.operators.versions import MESSAGE_ORDER, latest_per_flow
from flowsieve.sources.dated_table import DatePartitionedTable, distinct_dates
from flowsieve.sources.scratch import checkpoint

_SCHEMA = """flow_date DATE, label STRING, total_flows BIGINT, total_fwd_packets BIGINT, total_bwd_packets BIGINT,
             rewritten BOOLEAN"""
_TOTAL_COLUMNS = ("total_flows", "total_fwd_packets", "total_bwd_packets")


def daily_traffic_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, StructType.fromDDL(_SCHEMA), "flow_date")


def publish_daily_traffic(flows: DataFrame, table: DatePartitionedTable) -> None:
    """Overwrite the report with the daily totals of an export."""
    table.create(_daily_totals(flows).withColumn("rewritten", F.lit(False)))


def backfill_daily_traffic(
    flows: DataFrame, feed: DataFrame, table: DatePartitionedTable
) -> Dates:
    """Backfill flows that are in the feed but missing from the export, and return the rewritten dates.

    Affected partitions are recomputed from the export rather than incremented, so the backfill is idempotent.
    """
    messages = feed.select(
        "flow_id", *MESSAGE_ORDER, "started_at", "label", "fwd_pkts", "bwd_pkts"
    )
    late_flows = latest_per_flow(messages).join(
        flows.select("flow_id").distinct(), "flow_id", "left_anti"
    )
    late_totals = checkpoint(_daily_totals(late_flows))
    dates = distinct_dates(late_totals, "flow_date")
    if dates:
        combined = _daily_totals(flows.where(on_dates(flow_date(), dates))).unionByName(
            late_totals
        )
        totals = combined.groupBy("flow_date", "label").agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )
        table.replace_dates(totals.withColumn("rewritten", F.lit(True)))
    return dates


def _daily_totals(flows: DataFrame) -> DataFrame:
    return flows.groupBy(flow_date(), "label").agg(
        F.count("*").alias("total_flows"),
        F.sum("fwd_pkts").alias("total_fwd_packets"),
        F.sum("bwd_pkts").alias("total_bwd_packets"),
    )
