"""Tables holding the current record of every flow, upserted from the message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowsieve.operators.bloom import is_selective, split_by_keys
from flowsieve.operators.versions import latest_per_flow
from flowsieve.schema import FLOW_COLUMNS, FLOW_SCHEMA, MESSAGE_FIELDS
from flowsieve.sources.batch_log import BatchLog, semi_join_on_hash
from flowsieve.sources.layers import read_layer, write_layer
from flowsieve.sources.scratch import Workspace


class LatestMessages:
    """The latest message per ``flow_id``, with its ``message_id``, ``sent_at`` and the selected flow columns.

    The table is merge-on-read: an upsert appends the batch's latest versions without reading existing rows. Older
    versions are filtered out on read and dropped when the log compacts its segments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        flow_columns: tuple[str, ...] = FLOW_COLUMNS,
    ):
        fields = [
            FLOW_SCHEMA["flow_id"],
            *MESSAGE_FIELDS,
            *(FLOW_SCHEMA[name] for name in flow_columns),
        ]
        self.columns = [field.name for field in fields]
        schema = StructType([*fields, StructField("_hash", LongType())])
        self.log = BatchLog(spark, path, schema, ["_hash"], latest_per_flow)

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert messages by ``flow_id``. This is idempotent and independent of message order."""
        self.log.append(
            _with_flow_id_hash(latest_per_flow(messages.select(*self.columns))),
            batch_id,
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current version of each flow, optionally limited to the ``flow_id`` values in ``among``."""
        segments = self.log.segments()
        versions = self.log.read(segments)
        if among is not None and segments:
            versions = semi_join_on_hash(versions, _with_flow_id_hash(among)).join(
                among, "flow_id", "left_semi"
            )
        versions = versions.select(*self.columns)
        # Each segment is already deduplicated by flow_id.
        return latest_per_flow(versions) if len(segments) > 1 else versions


class CurrentFlows:
    """A merge-on-read view of an export and the latest messages, stored in ``path/export`` and ``path/messages``.

    Corrections span all dates in the export, so updating it in place would mean a full rewrite for every batch.
    Messages always take precedence, so superseded export rows stay in storage and are filtered out on read.
    Only export rows that may have another version are shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._export_path = f"{path}/export"
        self._messages = LatestMessages(spark, f"{path}/messages")

    def start_from(self, flows: DataFrame) -> None:
        """Overwrite the export, keeping the row with the highest ``row_idx`` for each ``flow_id``."""
        duplicate_ids = flows.groupBy("flow_id").count().where(F.col("count") > 1)
        possible_duplicates, unique_flows = split_by_keys(
            flows, duplicate_ids, "flow_id"
        )
        latest = unique_flows.union(latest_per_flow(possible_duplicates, ["row_idx"]))
        write_layer(
            latest.select("flow_id", *FLOW_COLUMNS), self._export_path, "parquet"
        )

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert messages by ``flow_id``. Batch IDs start at 0, and batches are safe to replay."""
        self._messages.merge(messages, batch_id)

    def read(self, workspace: Workspace | None = None) -> DataFrame:
        """Return one row per flow. ``message_id`` and ``sent_at`` are null for records that come from the export.

        Pass a workspace if the result is scanned more than once, to avoid matching the export to the messages again.
        """
        feed_ids = self._messages.log.read().select("flow_id")
        candidates, unmatched = split_by_keys(
            read_layer(self._spark, self._export_path), feed_ids, "flow_id", workspace
        )
        false_positives = candidates.join(feed_ids, "flow_id", "left_anti")
        # A saturated Bloom filter passes most of the export, which costs more to materialize than to recompute.
        if workspace and is_selective(feed_ids.count()):
            false_positives = workspace.store(false_positives, "cleared")
        return self._messages.read().unionByName(
            unmatched.union(false_positives), allowMissingColumns=True
        )


def _with_flow_id_hash(flows: DataFrame) -> DataFrame:
    return flows.withColumn("_hash", F.xxhash64("flow_id"))
