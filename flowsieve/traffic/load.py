"""Host concurrency and link bandwidth over the lifetime of flows.

A flow is active during the half-open interval [start, end). Durations over a day are treated as flow meter errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import is_true, all_not_null
from flowsieve.functions.flows import is_attack
from flowsieve.functions.numbers import total
from flowsieve.functions.times import DAY, MINUTE, floor_to, from_micros, micros
from flowsieve.operators.ordered import OrderedGroups, RunningSum


def peak_concurrent_flows(flows: DataFrame) -> DataFrame:
    """Return each host's peak concurrent flow count, when it first occurred, and the attack flow count at that time."""
    start = F.col("start")
    duration = F.col("flow_duration")
    step = F.col("step")
    deltas = (
        flows.where(all_not_null("dst_ip", "started_at") & duration.between(1, DAY))
        .withColumn("start", micros("started_at"))
        .withColumn("step", F.explode(F.lit([1, -1])))
        .groupBy(
            "dst_ip",
            F.when(step == 1, start).otherwise(start + duration).alias("instant"),
        )
        .agg(
            F.count_if(step == 1).alias("opened"),
            total(step).alias("change"),
            total(step, where=is_attack()).alias("attack_change"),
        )
    )
    concurrency = OrderedGroups.of(deltas, ["dst_ip"], ["instant"]).with_windows(
        open_flows=RunningSum("change"), open_attacks=RunningSum("attack_change")
    )
    peak = F.max(
        F.struct("open_flows", F.negative("instant").alias("earliness"), "open_attacks")
    )
    return concurrency.rows.groupBy("dst_ip").agg(
        F.sum("opened").alias("total_flows"),
        peak["open_flows"].alias("peak_flows"),
        from_micros(-peak["earliness"]).alias("peak_at"),
        peak["open_attacks"].alias("attack_flows_at_peak"),
    )


def bandwidth_timeline(flows: DataFrame) -> DataFrame:
    """Return active flows, total bytes and attack bytes per clock minute, prorating bytes over each flow's duration.

    Each flow contributes one amount to its first minute, one to its last, and a constant amount to each in between.
    These amounts are pre-aggregated by first and last minute before the explode to limit fan-out from long flows.
    """
    zero = F.lit(0.0)
    valid_flows = flows.where(
        all_not_null("started_at") & F.col("flow_duration").between(0, DAY)
    ).select(
        is_true(is_attack()).alias("is_attack"),
        micros("started_at").alias("start"),
        F.greatest("flow_duration", F.lit(1)).alias("span"),
        (F.greatest("fwd_bytes", zero) + F.greatest("bwd_bytes", zero)).alias("bytes"),
    )
    start, span, first, last, minute = map(
        F.col, ("start", "span", "first_minute", "last_minute", "minute")
    )

    def sum_prorated_bytes(overlap_us: Column | int) -> Column:
        return F.sum(F.col("bytes") * (overlap_us / span))

    interval_totals = (
        valid_flows.withColumns(
            {
                "first_minute": floor_to(start, MINUTE),
                "last_minute": floor_to(start + span - 1, MINUTE),
            }
        )
        .groupBy(first, last, "is_attack")
        .agg(
            F.count("*").alias("flows"),
            sum_prorated_bytes(F.least(span, first + MINUTE - start)).alias("in_first"),
            sum_prorated_bytes(MINUTE).alias("in_between"),
            sum_prorated_bytes(start + span - last).alias("in_last"),
        )
    )
    minute_bytes = (
        F.when(minute == first, F.col("in_first"))
        .when(minute == last, F.col("in_last"))
        .otherwise(F.col("in_between"))
    )
    return (
        interval_totals.withColumn(
            "minute", F.explode(F.sequence(first, last, F.lit(MINUTE)))
        )
        .groupBy(from_micros(minute).alias("minute_start"))
        .agg(
            F.sum("flows").alias("active_flows"),
            total(minute_bytes).alias("total_bytes"),
            total(minute_bytes, where=F.col("is_attack")).alias("attack_bytes"),
        )
    )
