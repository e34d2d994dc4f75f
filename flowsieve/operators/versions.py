"""Deduplication of flow versions and feed messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import ColumnOrName, quote_all

MESSAGE_ORDER = ("sent_at", "message_id")


def latest_per_flow(
    versions: DataFrame, order: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Return the latest record for each ``flow_id``, ranked by the ``order`` columns.

    Uses an aggregate instead of a window, so each task shuffles only its latest row per flow, not every version.
    """
    record = F.struct(quote_all(name for name in versions.columns if name != "flow_id"))
    latest = versions.groupBy("flow_id").agg(
        F.max_by(record, F.struct(*order)).alias("winner")
    )
    return latest.select("flow_id", "winner.*").select(quote_all(versions.columns))


def deduplicate_messages(feed: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``message_id`` and the given columns once per message. Redelivered messages are exact duplicates."""
    return feed.select("message_id", *columns).distinct()
