"""A date-partitioned archive of flows from multiple origins that retains totals after old rows expire."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from flowsieve.functions.flows import flow_date
from flowsieve.functions.times import Dates, on_dates
from flowsieve.schema import BRONZE_SCHEMA, FLOW_COLUMNS
from flowsieve.sources.dated_table import (
    ChangeSet,
    DatePartitionedTable,
    distinct_dates,
)
from flowsieve.sources.scratch import Workspace

_ROWS_SCHEMA = StructType(
    [
        StructField("origin", StringType()),
        *BRONZE_SCHEMA,
        StructField("flow_date", DateType()),
    ]
)
_TOTALS_SCHEMA = """origin STRING, flow_date DATE, label STRING, total_flows BIGINT, total_fwd_packets BIGINT,
             total_bwd_packets BIGINT"""


class FlowArchive:
    """The ``rows`` and ``totals`` tables under ``root``, both partitioned by date.

    Every operation goes through its table's journal, so retrying after a failure neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.rows = DatePartitionedTable(
            spark, f"{root}/rows", _ROWS_SCHEMA, "flow_date"
        )
        self.totals = DatePartitionedTable(
            spark, f"{root}/totals", StructType.fromDDL(_TOTALS_SCHEMA), "flow_date"
        )

    def load(self, origin: str, flows: DataFrame) -> None:
        """Append raw flows tagged with their origin. An origin that has already been loaded is skipped."""
        if not origin.isidentifier():
            raise ValueError(f"not the name of an origin: {origin!r}")
        df = flows.select(F.lit(origin).alias("origin"), *FLOW_COLUMNS, flow_date())
        self.rows.apply(
            f"load-{origin}",
            lambda stored, workspace: ChangeSet(
                workspace.store(df, "loaded"), stored.limit(0)
            ),
        )

    def expire(self, cutoff: date) -> None:
        """Save the totals for dates before ``cutoff``, then delete their rows. Rows with a null date never expire."""

        def plan_expiration(stored: DataFrame, workspace: Workspace) -> ChangeSet:
            totals = workspace.store(
                _aggregate_totals(stored.where(F.col("flow_date") < cutoff)), "expiring"
            )
            self.totals.apply(
                uuid4().hex,
                lambda *_: ChangeSet(totals, totals.select("origin", "flow_date")),
            )
            return ChangeSet(stored.limit(0), totals.select("flow_date").distinct())

        self.rows.apply(uuid4().hex, plan_expiration)

    def compact(self, min_file_bytes: int = 16 << 20) -> Dates:
        """Compact partitions that have multiple files smaller than ``min_file_bytes``, and return their dates."""

        def plan_compaction(stored: DataFrame, workspace: Workspace) -> ChangeSet:
            small_files = stored.select("flow_date", "_metadata.file_path").where(
                F.col("_metadata.file_size") < min_file_bytes
            )
            fragmented_partitions = (
                small_files.distinct()
                .groupBy("flow_date")
                .count()
                .where(F.col("count") > 1)
            )
            dates = workspace.store(
                fragmented_partitions.select("flow_date"), "scattered"
            )
            return ChangeSet(
                stored.where(
                    on_dates(F.col("flow_date"), distinct_dates(dates, "flow_date"))
                ),
                dates,
            )

        return self.rows.apply(uuid4().hex, plan_compaction).dates

    def summary(self) -> DataFrame:
        """Return all-time flow and packet totals per origin, date and label. ``stored_flows`` counts unexpired rows."""
        retained = _aggregate_totals(self.rows.read()).withColumn(
            "stored_flows", F.col("total_flows")
        )
        expired = self.totals.read().join(
            retained, ["origin", "flow_date"], "left_anti"
        )
        return retained.unionByName(expired.withColumn("stored_flows", F.lit(0)))


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("origin", "flow_date", "label").agg(
        F.count("*").alias("total_flows"),
        F.sum("fwd_pkts").alias("total_fwd_packets"),
        F.sum("bwd_pkts").alias("total_bwd_packets"),
    )
