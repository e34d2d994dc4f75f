"""Bounded-memory sketch aggregations for high-cardinality data, such as spoofed source addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_of, all_not_null
from flowsieve.functions.flows import flow_date, is_attack, is_labelled
from flowsieve.functions.numbers import is_finite, integer_divide
from flowsieve.operators.measures import resolve_column_names, unpivot_values
from flowsieve.schema import MEASURES

# 2^14 HyperLogLog registers: 0.8% standard error in at most 16 KiB. Low-cardinality hosts need far less space.
SOURCE_SKETCH_BITS = 14

# KLL sketches of this size have a normalized rank error under 0.05%.
QUANTILE_SKETCH_SIZE = 8192
_TASKS_PER_MERGE = 256

_COUNT_MIN_DEPTH = 3
_COUNTERS_PER_HEAVY_SOURCE = 16


def daily_source_sketches(flows: DataFrame) -> DataFrame:
    """Return ``total_flows`` and a mergeable HyperLogLog ``sketch`` of distinct sources per host and date."""
    # Hash the address first, because the sketch would otherwise skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("src_ip"), SOURCE_SKETCH_BITS)
    by_host_date = flows.where(all_not_null("src_ip", "dst_ip", "started_at")).groupBy(
        "dst_ip", flow_date()
    )
    return by_host_date.agg(F.count("*").alias("total_flows"), sketch.alias("sketch"))


def rolling_sources(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate each host's distinct sources per day and over the trailing ``window_days`` from daily sketches."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy("dst_ip", F.date_add("flow_date", "age").alias("flow_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("total_flows"))).alias("total_flows"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_sources"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_sources"),
        )
        .where(all_not_null("total_flows"))
    )


def measure_quantiles(
    flows: DataFrame,
    percentiles: Sequence[int] = (1, 50, 90, 99),
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Estimate percentiles of each column's finite values, separately for attack and benign flows.

    Sketches are built per partition and merged in two stages to limit the fan-in to any single task.
    """
    sketches = (
        unpivot_values(flows.where(is_labelled()), columns, "label")
        .where(is_finite("value"))
        .withColumn(
            "merge_group", integer_divide(F.spark_partition_id(), _TASKS_PER_MERGE)
        )
        .groupBy("label", "column_no", "merge_group")
        .agg(F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("label", "column_no")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = (
        F.struct(
            F.lit(percentile).alias("pct"),
            F.kll_sketch_get_n_double("sketch").alias("value_count"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
                "estimate"
            ),
        )
        for percentile in percentiles
    )
    return resolve_column_names(
        sketches.select("label", "column_no", F.inline(F.array(*estimates))), columns
    )


def heavy_sources(flows: DataFrame, k: int = 1000) -> DataFrame:
    """Find heavy hitters, the sources that send at least ``1 / k`` of attack flows, without a counter per address.

    The first pass builds a fixed-size count-min sketch. All of a heavy hitter's counters reach the threshold, and
    each sketch row has at most ``k`` such counters. The second pass counts only addresses whose counters reach it
    in every row, a filter with a false positive rate of at most 1 in 4,096. The reported counts are therefore exact.
    """
    sources = flows.where(is_attack() & all_not_null("src_ip")).select("src_ip")
    width = F.lit(k * _COUNTERS_PER_HEAVY_SOURCE)
    slots = [
        F.pmod(F.xxhash64(F.lit(row), "src_ip"), width)
        for row in range(_COUNT_MIN_DEPTH)
    ]
    heavy_counters = (
        sources.select(F.posexplode(F.array(slots)).alias("row", "slot"))
        .groupBy("row", "slot")
        .count()
        .withColumn("all_flows", F.sum("count").over(Window.partitionBy("row")))
        .where(F.col("count") * k >= F.col("all_flows"))
        .collect()
    )
    total_attack_flows = heavy_counters[0].all_flows if heavy_counters else 0
    is_candidate = all_of(
        slot.isin([counter.slot for counter in heavy_counters if counter.row == row])
        for row, slot in enumerate(slots)
    )
    return (
        sources.where(is_candidate)
        .groupBy("src_ip")
        .agg(F.count("*").alias("estimated_count"))
        .where(F.col("estimated_count") * k >= total_attack_flows)
        .withColumn("total_attack_flows", F.lit(total_attack_flows).cast("bigint"))
    )
