"""Distribution statistics for flow measures: column profiles and attack/benign class separation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_attack, is_labelled
from flowsieve.functions.numbers import (
    finite,
    is_finite,
    is_infinite,
    aggregate_without_overflow,
)
from flowsieve.operators.measures import complete_column_statistics, unpivot_values
from flowsieve.operators.ordered import OrderedGroups, RunningSum
from flowsieve.schema import MEASURES


def column_profile(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Profile each column: null, NaN and infinity counts, plus counts, min, max, mean and stddev of finite values."""
    values = unpivot_values(df, columns).withColumn("number", finite("value"))
    count_aggs = {
        "null_count": F.count_if(F.isnull("value")),
        "nan_count": F.count_if(F.isnan("value")),
        "infinite_count": F.count_if(is_infinite("value")),
        "finite_count": F.count("number"),
    }
    summary_aggs = {
        "min_value": F.min("number"),
        "max_value": F.max("number"),
        "mean_value": aggregate_without_overflow(F.avg, "number"),
        "stddev_value": aggregate_without_overflow(F.stddev_pop, "number"),
    }
    stats = values.groupBy("column_no").agg(
        *(expr.alias(name) for name, expr in (count_aggs | summary_aggs).items())
    )
    # Count distinct values separately to avoid shuffling every other aggregate's buffer with each value.
    distinct_counts = values.groupBy("column_no").agg(
        F.count_distinct("number").alias("distinct_count")
    )
    profile = stats.join(distinct_counts, "column_no").select(
        "column_no", *count_aggs, "distinct_count", *summary_aggs
    )
    return complete_column_statistics(profile, columns, [*count_aggs, "distinct_count"])


def feature_separation(
    flows: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute ``auc`` per column: the probability that an attack value exceeds a benign one, counting ties as half.

    The result is exact. Counts are pre-aggregated by value before the shuffle, and distinct values sorted across tasks.
    """
    counts = (
        unpivot_values(
            flows.where(is_labelled()).withColumn("_is_attack", is_attack()),
            columns,
            "_is_attack",
        )
        .where(is_finite("value"))
        .groupBy("column_no", "value")
        .agg(
            F.count_if("_is_attack").alias("attacks"),
            F.count_if(~F.col("_is_attack")).alias("benign"),
        )
    )
    ordered_counts = OrderedGroups.of(counts, ["column_no"], ["value"])
    cumulative = ordered_counts.with_windows(benign_so_far=RunningSum("benign")).rows
    attack_count = F.sum("attacks")
    benign_count = F.sum("benign")
    u_statistic = F.sum(
        F.col("attacks") * (F.col("benign_so_far") - F.col("benign") / 2)
    )
    separation = cumulative.groupBy("column_no").agg(
        attack_count.alias("attack_values"),
        benign_count.alias("benign_values"),
        F.try_divide(u_statistic, attack_count.cast("double") * benign_count).alias(
            "auc"
        ),
    )
    return complete_column_statistics(
        separation, columns, ["attack_values", "benign_values"]
    )
