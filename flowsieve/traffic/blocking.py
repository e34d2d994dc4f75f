"""Blocking policy analysis: attacker retention and backtests of blocklists, allowlists and rate limits.

Flows are pre-aggregated to one row per source and date, so no window partition has more rows than there are dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_not_null
from flowsieve.functions.flows import flow_date, is_attack, is_benign
from flowsieve.functions.numbers import total
from flowsieve.functions.times import MINUTE, period_start
from flowsieve.operators.reports import TOP_ROWS
from flowsieve.sources.scratch import checkpoint

RATE_LIMITS = (1, 2, 5, 10, 30, 100)


def attacker_retention(flows: DataFrame) -> DataFrame:
    """Count the sources that first attacked on ``first_date`` and attacked again ``days_later`` days later."""
    return (
        flows.where(is_attack() & all_not_null("src_ip", "started_at"))
        .select("src_ip", flow_date())
        .distinct()
        .withColumn("first_date", F.min("flow_date").over(Window.partitionBy("src_ip")))
        .groupBy(
            "first_date", F.datediff("flow_date", "first_date").alias("days_later")
        )
        .agg(F.count("*").alias("active_sources"))
        .withColumn(
            "cohort_sources",
            F.max("active_sources").over(Window.partitionBy("first_date")),
        )
    )


def blocklist_backtest(flows: DataFrame, list_size: int = TOP_ROWS) -> DataFrame:
    """Count the attack and benign flows per date that a blocklist of all earlier dates' top attackers would block."""
    daily_counts = checkpoint(_count_daily_flows_by_source(flows))
    blocked_counts = (
        _build_daily_blocklists(daily_counts, list_size)
        .join(daily_counts, ["flow_date", "src_ip"], "left")
        .groupBy("flow_date")
        .agg(
            F.count("*").cast("int").alias("listed_sources"),
            F.sum("attacks").alias("blocked_attack_flows"),
            F.sum("benign").alias("blocked_benign_flows"),
        )
    )
    return (
        daily_counts.groupBy("flow_date")
        .agg(
            F.sum("attacks").alias("attack_flows"),
            F.sum("benign").alias("benign_flows"),
        )
        .join(blocked_counts, "flow_date", "left")
        .select(
            "flow_date",
            "listed_sources",
            "attack_flows",
            "blocked_attack_flows",
            "benign_flows",
            "blocked_benign_flows",
        )
        .fillna(0)
    )


def allowlist_backtest(flows: DataFrame) -> DataFrame:
    """Count the flows per date that an allowlist of previously benign sources would admit.

    A source is allowlisted if it sent benign flows and no attack flows on earlier dates. Unlike a blocklist, this is
    effective against spoofed addresses, but it also rejects new legitimate sources.
    """
    history_window = (
        Window.partitionBy("src_ip")
        .orderBy("flow_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_allowlisted = (
        all_not_null("src_ip")
        & (F.sum("benign").over(history_window) > 0)
        & (F.sum("attacks").over(history_window) == 0)
    )
    admitted = F.col("admitted")
    return (
        _count_daily_flows_by_source(flows)
        .withColumn("admitted", is_allowlisted)
        .groupBy("flow_date")
        .agg(
            total("attacks").alias("attack_flows"),
            total("attacks", where=admitted).alias("admitted_attack_flows"),
            total("benign").alias("benign_flows"),
            total("benign", where=admitted).alias("admitted_benign_flows"),
        )
    )


def rate_limit_backtest(
    flows: DataFrame, limits: Sequence[int] = RATE_LIMITS
) -> DataFrame:
    """Estimate the attack and benign flows dropped by each per-source limit over one-minute tumbling windows.

    A rate limiter cannot see labels, so each minute's excess flows are split proportionally between the labels.
    """
    minute_counts = (
        flows.where(all_not_null("src_ip", "started_at"))
        .groupBy("src_ip", period_start("started_at", MINUTE))
        .agg(F.count("*").alias("flows"), *_label_count_columns())
    )

    def build_limit_metrics(limit: int) -> Column:
        dropped_share = F.greatest(1 - limit / F.col("flows"), F.lit(0))
        return F.struct(
            F.lit(limit).alias("flows_per_minute"),
            total("attacks").alias("attack_flows"),
            total(F.col("attacks") * dropped_share).alias("dropped_attack_flows"),
            total("benign").alias("benign_flows"),
            total(F.col("benign") * dropped_share).alias("dropped_benign_flows"),
        )

    return minute_counts.agg(
        F.array(*map(build_limit_metrics, limits)).alias("outcomes")
    ).select(F.inline("outcomes"))


def _label_count_columns() -> list[Column]:
    return [
        F.count_if(is_attack()).alias("attacks"),
        F.count_if(is_benign()).alias("benign"),
    ]


def _count_daily_flows_by_source(flows: DataFrame) -> DataFrame:
    return (
        flows.where(all_not_null("started_at"))
        .groupBy(flow_date(), "src_ip")
        .agg(*_label_count_columns())
    )


def _build_daily_blocklists(daily_counts: DataFrame, list_size: int) -> DataFrame:
    """Return the blocklisted ``src_ip`` values for each ``flow_date``.

    Running totals never decrease, so a blocklisted source also ranked in the top ``list_size`` of the sources active
    on its own last active day. Only those top sources need to be carried forward to later dates.
    """
    running_total = F.sum("attacks").over(
        Window.partitionBy("src_ip").orderBy("flow_date")
    )
    totals = daily_counts.where(
        (F.col("attacks") > 0) & all_not_null("src_ip")
    ).withColumn("so_far", running_total)
    later_dates = F.filter("calendar", lambda day: day > F.col("flow_date"))
    candidates = (
        _select_top_sources(totals, list_size)
        .withColumn("calendar", daily_counts.agg(F.collect_set("flow_date")).scalar())
        .select(F.explode(later_dates).alias("flow_date"), "src_ip", "so_far")
        .groupBy("flow_date", "src_ip")
        .agg(F.max("so_far").alias("so_far"))
    )
    return _select_top_sources(candidates, list_size).select("flow_date", "src_ip")


def _select_top_sources(totals: DataFrame, list_size: int) -> DataFrame:
    """Select the top ``list_size`` sources per date by cumulative attack count.

    Spark applies the limit within each task before the shuffle, so no single task receives all of a date's sources.
    """
    rank = F.row_number().over(
        Window.partitionBy("flow_date").orderBy(F.desc("so_far"), "src_ip")
    )
    return totals.withColumn("place", rank).where(F.col("place") <= list_size)
