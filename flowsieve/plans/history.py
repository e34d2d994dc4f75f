"""SCD Type 2 history of flow labels, used to explain earlier reports after flows are relabelled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.ordered import Lead, OrderedGroups, Lag, RunningSum
from flowsieve.operators.versions import (
    MESSAGE_ORDER,
    deduplicate_messages,
    latest_per_flow,
)
from flowsieve.sources.scratch import checkpoint


def label_history(flows: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each flow's label intervals as ``version_no``, ``label``, ``valid_from`` and ``valid_to``.

    Consecutive versions with the same label form one interval. A flow's first version is its last row in the export,
    with a null ``valid_from``; later versions come from its messages. The current interval has a null ``valid_to``.
    Most flows have no messages, so they have a single interval and need no sorting.
    """
    feed_ids = feed.select("flow_id", F.lit(True).alias("has_message")).distinct()
    latest_rows = latest_per_flow(
        flows.select("flow_id", "row_idx", "label"), ["row_idx"]
    ).drop("row_idx")
    exported = checkpoint(latest_rows.join(feed_ids, "flow_id", "left"))
    export_only = exported.where(F.isnull("has_message")).select(
        "flow_id", F.lit(1).alias("version_no"), "label"
    )
    versions = deduplicate_messages(feed, "flow_id", "sent_at", "label").unionByName(
        exported.where("has_message").drop("has_message"), allowMissingColumns=True
    )
    return _label_runs(versions).unionByName(export_only, allowMissingColumns=True)


def _label_runs(versions: DataFrame) -> DataFrame:
    runs = (
        OrderedGroups.of(versions, ["flow_id"], list(MESSAGE_ORDER))
        .with_windows(before=Lag(F.struct("label")))
        .where(~F.equal_null("before", F.struct("label")))
        .with_windows(run=RunningSum(F.lit(1)), valid_to=Lead("sent_at"))
    )
    return runs.rows.select(
        "flow_id",
        F.col("run").cast("int").alias("version_no"),
        "label",
        F.col("sent_at").alias("valid_from"),
        "valid_to",
    )
