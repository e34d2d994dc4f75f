"""Extensions of the gold reports: daily rankings, sample-size-adjusted rankings, subtotals and percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_not_null, null_safe_join_condition
from flowsieve.functions.flows import attack_vector, flow_date, is_attack
from flowsieve.functions.numbers import total
from flowsieve.operators.ordered import exact_percentiles, rank_within_groups
from flowsieve.operators.reports import TOP_ROWS
from flowsieve.sources.scratch import checkpoint


def daily_top_sources(silver: DataFrame, top_n: int = TOP_ROWS) -> DataFrame:
    """Return the top attack sources per day, with their previous day's rank even if it was outside ``top_n``."""
    attacks = silver.where(is_attack() & all_not_null("started_at"))
    counts = attacks.groupBy(flow_date(), "src_ip").agg(
        F.count("*").alias("attack_count")
    )
    ranks = checkpoint(
        rank_within_groups(counts, ["flow_date"], "attack_count", "src_ip", "place")
    )
    current = ranks.where(F.col("place") <= top_n).alias("today")
    previous = ranks.select(
        F.date_add("flow_date", 1).alias("flow_date"), "src_ip", "place"
    ).alias("before")
    return current.join(
        previous,
        null_safe_join_condition("today", "before", ["flow_date", "src_ip"]),
        "left",
    ).select(
        "today.flow_date",
        F.col("today.place").cast("int").alias("source_rank"),
        "today.src_ip",
        "attack_count",
        F.col("before.place").cast("int").alias("previous_rank"),
    )


def port_risk_ranking(silver: DataFrame, z: float = 1.96) -> DataFrame:
    """Rank attacked ports by the Wilson lower bound of their attack rate, so 999 of 1,000 ranks above 1 of 1."""
    n = F.col("total_flows").cast("double")
    p = F.col("attack_flows") / n
    margin = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    bounds = (
        silver.groupBy("dst_port")
        .agg(
            F.count("*").alias("total_flows"),
            F.count_if(is_attack()).alias("attack_flows"),
        )
        .where(F.col("attack_flows") > 0)
        .withColumn(
            "rate_lower_bound", (p + z * z / (2 * n) - margin) / (1 + z * z / n)
        )
    )
    ranks = rank_within_groups(bounds, [], "rate_lower_bound", "dst_port", "port_rank")
    return ranks.withColumn("port_rank", F.col("port_rank").cast("int"))


def traffic_cube(flows: DataFrame) -> DataFrame:
    """Cube traffic by date, protocol and label. ``rolled_up`` is the grouping ID (date=4, protocol=2, label=1)."""
    # Pre-aggregate per source so the cube's eightfold expansion does not apply to the raw rows.
    per_source = flows.groupBy(flow_date(), "protocol", "label", "src_ip").agg(
        F.count("*").alias("flows"),
        F.sum("fwd_pkts").alias("fwd_packets"),
        F.sum("bwd_pkts").alias("bwd_packets"),
    )
    cube = per_source.cube("flow_date", "protocol", "label").agg(
        F.sum("flows").alias("total_flows"),
        F.count_distinct("src_ip").alias("distinct_sources"),
        F.sum("fwd_packets").alias("total_fwd_packets"),
        F.sum("bwd_packets").alias("total_bwd_packets"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def duration_percentiles(silver: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles of flow duration per label."""
    counts = silver.groupBy("label", F.col("flow_duration").alias("value")).agg(
        F.count("*").alias("occurrences")
    )
    percentiles = exact_percentiles(
        counts, ["label"], p50_duration=50, p90_duration=90, p99_duration=99
    )
    return percentiles.withColumnRenamed("value_count", "duration_count")


def attack_vector_mix(flows: DataFrame) -> DataFrame:
    """Aggregate attack flows and bytes by day and attack vector, with each vector's share of the day's attack flows."""
    return (
        flows.where(is_attack())
        .groupBy(flow_date(), attack_vector())
        .agg(
            F.count("*").alias("attack_flows"), total("fwd_bytes").alias("attack_bytes")
        )
        .withColumn(
            "flow_share",
            F.col("attack_flows")
            / F.sum("attack_flows").over(Window.partitionBy("flow_date")),
        )
    )
