"""Streaming updates to the bronze, silver and gold layers, as an alternative to a nightly refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.operators.cleaning import Means, drop_columns, fill_missing_values
from flowsieve.plans.growing_silver import IncrementalSilver
from flowsieve.plans.live_gold import IncrementalGold
from flowsieve.schema import FLOW_COLUMNS, ID_HEADERS
from flowsieve.sources.layers import append_to_layer
from flowsieve.sources.storage import require_disjoint_paths


def bronze_stream(
    exports: DataFrame, bronze_path: str, file_format: str = "json"
) -> DataStreamWriter:
    """Append a stream of parsed CSV exports to bronze, without the identifier columns."""
    return append_to_layer(drop_columns(exports, ID_HEADERS), bronze_path, file_format)


def silver_stream(feed: DataFrame, means: Means, silver_path: str) -> DataStreamWriter:
    """Impute missing values with precomputed means and append the rows that are not already in silver.

    Rows are deduplicated against the silver table itself, so the stream is stateless and catches duplicates however
    late they arrive.
    """
    cleaned = fill_missing_values(feed.select(*FLOW_COLUMNS), means)
    return cleaned.writeStream.foreachBatch(
        lambda batch_df, batch_id: IncrementalSilver(
            batch_df.sparkSession, silver_path
        ).append_unseen(batch_df, batch_id)
    )


def gold_stream(feed: DataFrame, state_path: str, gold_path: str) -> DataStreamWriter:
    """Incrementally update the four gold tables to reflect the latest version of every flow."""
    require_disjoint_paths(feed.sparkSession, state_path, gold_path)
    return feed.writeStream.foreachBatch(
        lambda messages, batch_id: IncrementalGold(
            messages.sparkSession, state_path, gold_path
        ).update(messages, batch_id)
    )
