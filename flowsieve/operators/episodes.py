"""Sessionise flows into episodes: runs of flows to one target whose consecutive starts are at most a given gap apart.

Flows are first pre-aggregated by target and tumbling window of the gap's length. An episode cannot be split within
a window, so each window forms one partial episode, and only partial episodes are sorted. Regardless of traffic
volume, a target has at most 288 partial episodes a day with the default gap.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import ColumnOrName, is_true, all_not_null
from flowsieve.functions.flows import is_attack
from flowsieve.functions.numbers import total
from flowsieve.functions.times import SECOND, period_start
from flowsieve.operators.skew import salted_join
from flowsieve.sources.scratch import checkpoint

EPISODE_GAP_SECONDS = 300


def build_partial_episodes(
    flows: DataFrame, gap_seconds: int, *dimensions: ColumnOrName
) -> DataFrame:
    """Aggregate attacks by ``dst_ip``, ``period`` and dimensions: ``first_at``, ``last_at``, ``flows``, ``packets``."""
    attacks = flows.where(is_attack() & all_not_null("dst_ip", "started_at"))
    return attacks.groupBy(
        "dst_ip",
        period_start("started_at", gap_seconds * SECOND).alias("period"),
        *dimensions,
    ).agg(
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
        F.count("*").alias("flows"),
        total("fwd_pkts").alias("packets"),
    )


def merge_partial_episodes(
    partial_episodes: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial episodes into one row per group, including any extra aggregates."""
    return partial_episodes.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("flows").alias("flows"),
        F.sum("packets").alias("packets"),
        *extra_aggs,
    )


def with_episode_start(partial_episodes: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``episode_start`` to partial episodes, which may overlap or be nested."""
    target_window = Window.partitionBy("dst_ip").orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        target_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = is_true(
        F.col("first_at") <= previous_max_end + timedelta(seconds=gap_seconds)
    )
    marked_df = partial_episodes.withColumn(
        "episode_start", F.when(~is_continuation, F.col("first_at"))
    )
    return marked_df.withColumn(
        "episode_start", F.max("episode_start").over(target_window)
    )


def assign_episodes(
    flows: DataFrame, gap_seconds: int, *dimensions: ColumnOrName
) -> DataFrame:
    """Return partial attack episodes, split by ``dimensions``, each with the ``episode_start`` of its episode."""
    keys = ["dst_ip", "period"]
    partial_episodes = checkpoint(
        build_partial_episodes(flows, gap_seconds, *dimensions)
    )
    periods = with_episode_start(
        merge_partial_episodes(partial_episodes, keys), gap_seconds
    )
    return salted_join(partial_episodes, periods.select(*keys, "episode_start"), keys)
