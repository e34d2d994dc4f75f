"""Incremental gold reports over the latest version of every flow, maintained from each batch's changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import null_safe_join_condition
from flowsieve.operators.reports import FlowTally
from flowsieve.operators.versions import MESSAGE_ORDER, latest_per_flow
from flowsieve.plans.current_flows import LatestMessages
from flowsieve.plans.gold import publish_reports
from flowsieve.schema import TABLE_ROLES
from flowsieve.sources.batch_log import BatchLog
from flowsieve.sources.scratch import Workspace


class IncrementalGold:
    """Maintains flow versions, a log of aggregate deltas, and min/max durations per label in ``state_path``.

    Each batch adds its new versions to the aggregates and retracts the versions they supersede. Min and max cannot be
    retracted, so the flows at each extreme are counted. Current flows are rescanned only when a count drops to zero.
    """

    def __init__(self, spark: SparkSession, state_path: str, gold_path: str):
        self._spark = spark
        self._state_path = state_path
        self._gold_path = gold_path
        self._flows = LatestMessages(spark, f"{state_path}/flows", TABLE_ROLES.columns)
        self._work = Workspace(state_path)

    def update(self, messages: DataFrame, batch_id: int) -> None:
        """Apply a batch of messages. Batch IDs start at 0. Flow versions are written last, so retries are safe."""
        if batch_id < len(self._flows.log):
            return
        changes = self._work.store(self._changes(messages), "changes")
        upserts = changes.where(F.col("sign") > 0).drop("sign")
        extremes = self._extremes(changes, upserts, batch_id)

        delta = (
            FlowTally.of(changes, weight=F.col("sign"))
            .without_extremes()
            .combined()
            .rows
        )
        tally_log = BatchLog(
            self._spark,
            f"{self._state_path}/tally",
            delta.schema,
            ["key"],
            _compact_aggregates,
        )
        tally_log.append(delta, batch_id)
        min_max_tally = FlowTally.of(
            extremes.unionByName(upserts.limit(0), allowMissingColumns=True),
            weight=F.lit(0),
        )
        publish_reports(
            FlowTally(tally_log.read().unionByName(min_max_tally.by_key().rows)),
            self._gold_path,
        )
        self._flows.merge(upserts, batch_id)

    def _changes(self, messages: DataFrame) -> DataFrame:
        """Return the new current versions with ``sign`` 1 and the versions they supersede with ``sign`` -1."""
        incoming = latest_per_flow(messages.select(*self._flows.columns))
        new = incoming.select(
            "flow_id", F.struct("*", F.lit(1).alias("sign")).alias("new")
        )
        existing = self._flows.read(among=incoming)
        old = existing.select(
            "flow_id", F.struct("*", F.lit(-1).alias("sign")).alias("old")
        )
        new_order, old_order = (
            F.struct(*(f"{side}.{name}" for name in MESSAGE_ORDER))
            for side in ("new", "old")
        )
        changed = new.join(old, "flow_id", "left").where(
            F.isnull("old") | (new_order > old_order)
        )
        return changed.select(F.inline(F.array_compact(F.array("new", "old"))))

    def _extremes(
        self, changes: DataFrame, upserts: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the min and max ``flow_duration`` per label, with the flow count for each in ``holders``."""
        durations = changes.select(
            "label", "flow_duration", F.col("sign").cast("long").alias("holders")
        )
        if batch_id:
            previous = self._spark.read.schema(durations.schema).parquet(
                f"{self._state_path}/extremes-{1 - batch_id % 2}"
            )
            durations = _count_durations(durations.union(previous))
            same_duration = null_safe_join_condition(
                "before", "now", ["label", "flow_duration"]
            )
            if (
                not previous.alias("before")
                .join(durations.alias("now"), same_duration, "left_anti")
                .isEmpty()
            ):
                current = latest_per_flow(self._flows.read().union(upserts))
                durations = current.select(
                    "label", "flow_duration", F.lit(1).alias("holders")
                )
        record = F.struct("flow_duration", "holders")
        min_max = (
            _count_durations(durations)
            .groupBy("label")
            .agg(F.array(F.min(record), F.max(record)).alias("ends"))
        )
        return self._work.store(
            min_max.select("label", F.inline(F.array_distinct("ends"))),
            f"extremes-{batch_id % 2}",
        )


def _count_durations(durations: DataFrame) -> DataFrame:
    counts = durations.groupBy("label", "flow_duration").agg(
        F.sum("holders").alias("holders")
    )
    return counts.where(F.isnotnull("flow_duration") & (F.col("holders") > 0))


def _compact_aggregates(rows: DataFrame) -> DataFrame:
    return FlowTally(rows).combined().rows
