"""Screen streaming flows using the known attackers and trained detector derived from the latest export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.functions.columns import all_not_null
from flowsieve.functions.flows import is_attack
from flowsieve.models.detector import AttackDetector
from flowsieve.operators.skew import salted_join
from flowsieve.sources import storage
from flowsieve.sources.layers import append_to_layer
from flowsieve.streaming.feed import for_each_stateful_batch, deduplicate_stream

_MESSAGE_COLUMNS = ("message_id", "flow_id", "src_ip", "dst_ip", "label")
_MATCH_SCHEMA = """message_id BIGINT, flow_id STRING, src_ip STRING, dst_ip STRING, label STRING,
                   past_attack_flows BIGINT, last_attack_at TIMESTAMP_NTZ"""


def known_attackers(flows: DataFrame) -> DataFrame:
    """Return ``past_attack_flows`` and ``last_attack_at`` for each source with at least one attack flow."""
    attacks_by_source = flows.where(is_attack() & all_not_null("src_ip")).groupBy(
        "src_ip"
    )
    return attacks_by_source.agg(
        F.count("*").alias("past_attack_flows"),
        F.max("started_at").alias("last_attack_at"),
    )


def known_attackers_stream(
    feed: DataFrame, attackers: DataFrame, table_path: str, horizon: str | None = None
) -> DataStreamWriter:
    """Append each message whose source is in ``attackers``, which should be a persisted :func:`known_attackers` table.

    The join runs per micro-batch, so it can salt whichever source IPs are hot keys in that batch.
    """
    messages = feed.where(all_not_null("src_ip")).select("sent_at", *_MESSAGE_COLUMNS)

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        matches = salted_join(batch_df.select(*_MESSAGE_COLUMNS), attackers, ["src_ip"])
        matches.write.parquet(f"{table_path}/batch={batch_id}", mode="overwrite")

    return for_each_stateful_batch(
        deduplicate_stream(messages, horizon), append_matches
    )


def read_matches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the matches that :func:`known_attackers_stream` has written so far."""
    storage.make_folder(spark, table_path)
    return spark.read.schema(_MATCH_SCHEMA).parquet(table_path).drop("batch")


def scoring_stream(
    feed: DataFrame,
    detector: AttackDetector,
    table_path: str,
    horizon: str | None = None,
) -> DataStreamWriter:
    """Append every message's ``attack_score`` to a Parquet layer.

    Scoring runs before deduplication, so the feature columns are not shuffled.
    """
    scores = detector.score(feed).select(
        "message_id", "sent_at", "flow_id", "label", "attack_score"
    )
    return append_to_layer(
        deduplicate_stream(scores, horizon).drop("sent_at"), table_path, "parquet"
    )
