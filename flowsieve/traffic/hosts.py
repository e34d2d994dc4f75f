"""Traffic metrics for individual source and target hosts.

Flows are always pre-aggregated by host and a second key, which spreads a high-volume host across tasks to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import any_of, all_not_null
from flowsieve.functions.flows import (
    attack_vector,
    is_attack,
    is_half_open,
    is_unanswered,
)
from flowsieve.functions.numbers import total
from flowsieve.functions.times import HOUR, from_micros, micros, period_start
from flowsieve.operators.ordered import OrderedGroups, Lag, exact_percentiles
from flowsieve.operators.skew import salted_join


def source_profiles(flows: DataFrame) -> DataFrame:
    """Return each source's flow counts, distinct targets and ports, active period and exact median inter-flow gap."""
    source_flows = flows.where(all_not_null("src_ip"))
    endpoint_stats = source_flows.groupBy("src_ip", "dst_ip", "dst_port").agg(
        F.count("*").alias("flows"),
        F.count_if(is_attack()).alias("attacks"),
        F.count_if(is_unanswered()).alias("unanswered"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    )
    profiles = endpoint_stats.groupBy("src_ip").agg(
        F.sum("flows").alias("total_flows"),
        F.sum("attacks").alias("attack_flows"),
        F.count_distinct("dst_ip").alias("distinct_targets"),
        F.count_distinct("dst_port").alias("distinct_ports"),
        F.sum("unanswered").alias("unanswered_flows"),
        F.min("first_at").alias("first_seen"),
        F.max("last_at").alias("last_seen"),
    )
    return profiles.join(_compute_median_gaps(source_flows), "src_ip", "left")


def target_profiles(flows: DataFrame) -> DataFrame:
    """Return each attacked host's attack volume, number of attackers, top attacker and top port."""
    attacks = flows.where(is_attack() & all_not_null("dst_ip"))
    counts = _count_by_source_and_port(
        attacks, ["dst_ip"], total("fwd_bytes").alias("bytes")
    )

    def most_frequent(column_name: str) -> Column:
        return F.min(
            F.when(
                all_not_null(column_name),
                F.struct(F.negative("flows").alias("descent"), column_name),
            )
        )

    by_source = F.col("by_source")
    top_source = most_frequent("src_ip")
    return counts.groupBy("dst_ip").agg(
        total("flows", where=by_source).alias("attack_flows"),
        total("bytes", where=by_source).alias("attack_bytes"),
        F.count("src_ip").alias("attack_sources"),
        top_source["src_ip"].alias("top_source"),
        F.coalesce(-top_source["descent"], F.lit(0)).alias("top_source_flows"),
        most_frequent("dst_port")["dst_port"].alias("top_port"),
    )


def source_entropy(flows: DataFrame) -> DataFrame:
    """Compute the Shannon entropy, in bits, of source IPs and of destination ports per target host and hour."""
    keys = ["dst_ip", "hour_start"]
    counts = _count_by_source_and_port(
        flows.where(all_not_null("dst_ip", "started_at")).select("*", _hour_start()),
        keys,
    )
    by_source = F.col("by_source")
    total_flows = total("flows", where=by_source)

    def entropy(condition: Column) -> Column:
        # -sum(p log p) equals log N - sum(n log n) / N, which avoids joining the counts with their total.
        bits = (
            F.log2(total_flows)
            - total(F.col("flows") * F.log2("flows"), where=condition) / total_flows
        )
        return F.when(F.count_if(condition) > 1, bits).otherwise(0.0)

    return counts.groupBy(*keys).agg(
        total_flows.alias("total_flows"),
        entropy(by_source).alias("source_entropy"),
        entropy(~by_source).alias("port_entropy"),
    )


def scanning_sources(flows: DataFrame, min_endpoints: int = 10) -> DataFrame:
    """Find sources with half-open connections to at least ``min_endpoints`` (host, port) pairs in a clock hour."""
    probes = flows.where(
        is_half_open() & all_not_null("src_ip", "dst_ip", "dst_port", "started_at")
    )
    endpoint_counts = probes.groupBy(
        "src_ip", _hour_start(), "dst_ip", "dst_port"
    ).count()
    scan_stats = endpoint_counts.groupBy("src_ip", "hour_start").agg(
        F.sum("count").alias("probe_count"),
        F.count_distinct("dst_ip").alias("distinct_targets"),
        F.count_distinct("dst_port").alias("distinct_ports"),
        F.count("*").alias("distinct_endpoints"),
    )
    return scan_stats.where(F.col("distinct_endpoints") >= min_endpoints)


def spoofing_estimate(flows: DataFrame) -> DataFrame:
    """Compute the share of attack flows whose source appears in no other flow, per target and attack vector.

    Real source addresses recur, while spoofed ones do not. Where the share is high, blocking by IP is ineffective.
    A flow may be exported many times, so a source counts as having a single flow if all its rows share either the
    same ``flow_id`` or the same ports, target, protocol and start time.
    """
    connection_hash = F.xxhash64(
        F.to_json(
            F.struct("src_port", "dst_ip", "dst_port", "protocol", micros("started_at"))
        )
    )
    has_one_flow = any_of(
        F.min(flow_hash) == F.max(flow_hash)
        for flow_hash in (F.xxhash64("flow_id"), connection_hash)
    )
    sources = (
        flows.where(all_not_null("src_ip"))
        .groupBy("src_ip")
        .agg(has_one_flow.alias("is_one_off"))
    )
    attacks = flows.where(is_attack() & all_not_null("dst_ip")).select(
        "row_idx", "src_ip", "dst_ip", attack_vector()
    )
    return (
        salted_join(attacks, sources.where("is_one_off"), ["src_ip"], "left")
        .groupBy("dst_ip", "attack_vector")
        .agg(
            F.count("*").alias("attack_flows"),
            F.count("is_one_off").alias("one_off_flows"),
        )
        .withColumn("one_off_share", F.col("one_off_flows") / F.col("attack_flows"))
    )


def _hour_start() -> Column:
    return from_micros(period_start("started_at", HOUR)).alias("hour_start")


def _count_by_source_and_port(
    flows: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Count flows by ``keys`` and ``src_ip`` (flagged ``by_source``) and by ``keys`` and ``dst_port`` in one pass."""
    grouped = flows.groupingSets(
        [[*keys, "src_ip"], [*keys, "dst_port"]], *keys, "src_ip", "dst_port"
    )
    return grouped.agg(
        (F.grouping("src_ip") == 0).alias("by_source"),
        F.count("*").alias("flows"),
        *extra_aggs
    )


def _compute_median_gaps(flows: DataFrame) -> DataFrame:
    start_counts = (
        flows.where(all_not_null("started_at"))
        .groupBy("src_ip", micros("started_at").alias("start"))
        .count()
    )
    ordered_starts = OrderedGroups.of(start_counts, ["src_ip"], ["start"]).with_windows(
        before=Lag("start")
    )
    # A timestamp with n flows contributes one gap from the previous timestamp and n - 1 zero-length gaps.
    gaps = F.array(
        F.struct(
            (F.col("start") - F.col("before")).alias("value"), F.lit(1).alias("gaps")
        ),
        F.struct(F.lit(0).alias("value"), (F.col("count") - 1).alias("gaps")),
    )
    gap_counts = (
        ordered_starts.rows.select("src_ip", F.inline(gaps))
        .where(all_not_null("value") & (F.col("gaps") > 0))
        .groupBy("src_ip", "value")
        .agg(F.sum("gaps").alias("occurrences"))
    )
    return exact_percentiles(gap_counts, ["src_ip"], median_gap_us=50).drop(
        "value_count"
    )
