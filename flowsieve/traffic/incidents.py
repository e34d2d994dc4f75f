"""Incident analysis: attack episodes, volume spikes, detection delay and impact on benign traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import is_true, all_not_null
from flowsieve.functions.flows import is_attack, is_benign, is_unanswered
from flowsieve.functions.times import (
    SECOND,
    floor_to,
    from_micros,
    micros,
    period_start,
)
from flowsieve.operators.episodes import (
    EPISODE_GAP_SECONDS,
    build_partial_episodes,
    merge_partial_episodes,
    assign_episodes,
    with_episode_start,
)
from flowsieve.operators.skew import salted_join
from flowsieve.sources.scratch import checkpoint

_EPISODE_KEYS = ["dst_ip", "episode_start"]
_HOST_PERIOD_KEYS = ["dst_ip", "period"]


def attack_episodes(
    flows: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize attack flows per target and return each episode's time range and volume.

    A gap longer than ``gap_seconds`` starts a new episode.
    """
    partial_episodes = assign_episodes(flows, gap_seconds, "src_ip")
    return merge_partial_episodes(
        partial_episodes,
        _EPISODE_KEYS,
        F.count_distinct("src_ip").alias("attack_sources"),
    ).select(
        *_EPISODE_KEYS,
        F.col("last_at").alias("episode_end"),
        F.col("flows").alias("attack_flows"),
        "attack_sources",
        F.col("packets").alias("attack_packets"),
    )


def volume_spikes(
    flows: DataFrame,
    window_seconds: int = 300,
    baseline_windows: int = 12,
    factor: float = 5,
    min_flows: int = 10,
) -> DataFrame:
    """Find tumbling windows in which a host receives more than ``factor`` times its baseline flow count.

    The baseline is the mean over the preceding ``baseline_windows`` windows, including empty ones.
    """
    window_micros = window_seconds * SECOND
    baseline_spec = (
        Window.partitionBy("dst_ip")
        .orderBy("period")
        .rangeBetween(-baseline_windows * window_micros, -1)
    )
    current_count = F.col("total_flows")
    preceding_count = F.col("earlier_flows")
    return (
        flows.where(all_not_null("dst_ip", "started_at"))
        .groupBy("dst_ip", period_start("started_at", window_micros).alias("period"))
        .agg(
            F.count("*").alias("total_flows"),
            F.count_if(is_attack()).alias("attack_flows"),
        )
        .withColumn(
            "earlier_flows",
            F.coalesce(F.sum(current_count).over(baseline_spec), F.lit(0)),
        )
        .where(
            (current_count >= min_flows)
            & (current_count * baseline_windows > preceding_count * factor)
        )
        .select(
            "dst_ip",
            from_micros("period").alias("window_start"),
            "total_flows",
            (preceding_count / baseline_windows).alias("baseline_flows"),
            "attack_flows",
        )
    )


def detection_delay(
    flows: DataFrame, window_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Compute when :func:`volume_spikes` would have detected each attack episode without using labels.

    An episode is detected by the first spike window that contains one of its flows and in which at least half of all
    flows are attacks; spikes of mostly non-attack traffic do not count. ``detected_at`` is the end of that window,
    ``delay_seconds`` is the time from the episode's start until then, and ``surge_attack_flows`` and ``surge_flows``
    count the window's flows. All are null for an undetected episode. The episode gap threshold is one window.
    """
    partial_episodes = with_episode_start(
        build_partial_episodes(flows, window_seconds), window_seconds
    )
    spikes = volume_spikes(flows, window_seconds).where(
        2 * F.col("attack_flows") >= F.col("total_flows")
    )
    period = micros("window_start")
    alarm = F.struct(
        (period + window_seconds * SECOND).alias("at"), "attack_flows", "total_flows"
    )
    alarms = spikes.select("dst_ip", period.alias("period"), alarm.alias("alarm"))
    episodes = merge_partial_episodes(
        partial_episodes.join(alarms, _HOST_PERIOD_KEYS, "left"),
        _EPISODE_KEYS,
        F.min("alarm").alias("alarm"),
    )
    return episodes.select(
        *_EPISODE_KEYS,
        F.col("flows").alias("attack_flows"),
        from_micros("alarm.at").alias("detected_at"),
        ((F.col("alarm.at") - micros("episode_start")) / SECOND).alias("delay_seconds"),
        F.col("alarm.attack_flows").alias("surge_attack_flows"),
        F.col("alarm.total_flows").alias("surge_flows"),
    )


def benign_flows_under_attack(flows: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Count each attacked host's total and unanswered benign flows, split by whether it was under attack at the time.

    To avoid a range join, attacks are aggregated to their first and last start time per tumbling window of
    ``within_seconds``. A flow is under attack if it starts at or after the first attack in its own window, or at most
    ``within_seconds`` after the last attack in the previous window.
    """
    window_micros = within_seconds * SECOND
    start = F.col("start")
    lag = F.col("lag")
    windowed_flows = (
        flows.where(all_not_null("dst_ip", "started_at"))
        .select(
            "row_idx",
            "label",
            "src_ip",
            "dst_ip",
            "bwd_pkts",
            micros("started_at").alias("start"),
        )
        .withColumn("period", floor_to(start, window_micros))
    )
    attack_bounds = checkpoint(
        windowed_flows.where(is_attack())
        .withColumn("lag", F.explode(F.lit([0, window_micros])))
        .groupBy("dst_ip", (F.col("period") + lag).alias("period"))
        .agg(
            F.min(F.when(lag == 0, start)).alias("first_here"),
            F.max(F.when(lag > 0, start)).alias("last_before"),
        )
    )
    under_attack = is_true(
        (F.col("first_here") <= start) | (F.col("last_before") >= start - window_micros)
    )
    benign_stats = (
        salted_join(
            windowed_flows.where(is_benign()).drop("label"),
            attack_bounds,
            _HOST_PERIOD_KEYS,
            "left",
        )
        .groupBy("dst_ip", under_attack.alias("under_attack"))
        .agg(
            F.count("*").alias("benign_flows"),
            F.count_if(is_unanswered()).alias("unanswered_flows"),
            F.count_distinct("src_ip").alias("benign_sources"),
        )
    )
    return benign_stats.join(
        attack_bounds.select("dst_ip").distinct(), "dst_ip", "left_semi"
    )
