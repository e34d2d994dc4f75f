"""Distribution drift between the export and the feed, measured by the exact Kolmogorov-Smirnov (KS) distance.

Sorting every value of every measure would shuffle many times the table's row count. Instead, a first pass builds a
fine-grained histogram, which gives the distance at the end of each bucket and an upper bound within it. Only the few
buckets whose bound exceeds the maximum distance at any bucket end are then sorted by individual value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import quote_all
from flowsieve.functions.numbers import is_finite
from flowsieve.operators.measures import complete_column_statistics, unpivot_values
from flowsieve.operators.ordered import GroupSum, OrderedGroups, RunningSum
from flowsieve.operators.skew import lookup_join
from flowsieve.operators.versions import deduplicate_messages
from flowsieve.schema import MEASURES
from flowsieve.sources.scratch import checkpoint

# Doubles span about 2,100 powers of two on either side of zero, so a column has at most 270,000 buckets.
_BUCKETS_PER_DOUBLING = 64
_LOWEST_EXPONENT = -1075

_BUCKET_KEYS = ["column_no", "range"]
_BYTES_PER_BUCKET = 32


def feature_drift(
    flows: DataFrame, feed: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each column's finite value counts in the export (old) and the feed (new), and their ``ks_distance``."""
    baseline = flows.select(quote_all(columns))
    combined = deduplicate_messages(feed, *quote_all(columns)).unionByName(
        baseline, allowMissingColumns=True
    )
    values = unpivot_values(
        combined, columns, F.isnull("message_id").alias("is_old")
    ).where(is_finite("value"))
    cumulative = OrderedGroups.of(
        _steps(values), ["column_no"], ["value"]
    ).with_windows(
        old_so_far=RunningSum("old"),
        new_so_far=RunningSum("new"),
        old_total=GroupSum("old"),
        new_total=GroupSum("new"),
    )
    distance = F.abs(
        F.try_divide("old_so_far", "old_total")
        - F.try_divide("new_so_far", "new_total")
    )
    drift = cumulative.rows.groupBy("column_no").agg(
        F.sum("old").alias("old_count"),
        F.sum("new").alias("new_count"),
        F.max(distance).alias("ks_distance"),
    )
    return complete_column_statistics(drift, columns, ["old_count", "new_count"])


def _steps(values: DataFrame) -> DataFrame:
    """Count ``old`` and ``new`` rows per column and ``value``, collapsing each non-candidate bucket to its maximum."""
    value = F.col("value")
    index = F.floor((F.log2(F.abs(value)) - _LOWEST_EXPONENT) * _BUCKETS_PER_DOUBLING)
    bucketed = values.withColumn(
        "range", F.coalesce(F.when(value > 0, index).when(value < 0, -index), F.lit(0))
    )
    count_aggs = [
        F.count_if("is_old").alias("old"),
        F.count_if(~F.col("is_old")).alias("new"),
    ]
    histogram = bucketed.groupBy(_BUCKET_KEYS).agg(
        F.min(value).alias("lowest"), F.max(value).alias("value"), *count_aggs
    )
    buckets = checkpoint(_flag_candidate_buckets(histogram))

    candidates = buckets.where("matters").select(_BUCKET_KEYS)
    candidate_values = lookup_join(
        bucketed,
        candidates,
        _BUCKET_KEYS,
        candidates.count() * _BYTES_PER_BUCKET,
        "left_semi",
    )
    value_counts = candidate_values.groupBy("column_no", value).agg(*count_aggs)
    return value_counts.union(
        buckets.where(~F.col("matters")).select(value_counts.columns)
    )


def _flag_candidate_buckets(histogram: DataFrame) -> DataFrame:
    """Add a ``matters`` flag marking buckets within which the distance could exceed the maximum at any bucket end."""
    column_window = Window.partitionBy("column_no")
    old_share, new_share, cdf_diff = map(F.col, ("old_share", "new_share", "lead"))
    # The CDF difference (old - new) is highest if all old values sort first in the bucket, and lowest if they sort last.
    upper_bound = F.greatest(cdf_diff + new_share, old_share - cdf_diff)
    shares = {
        f"{side}_share": F.try_divide(side, F.sum(side).over(column_window))
        for side in ("old", "new")
    }
    return (
        histogram.withColumns(shares)
        .withColumn(
            "lead", F.sum(old_share - new_share).over(column_window.orderBy("range"))
        )
        .withColumn(
            "matters",
            (F.col("lowest") < F.col("value"))
            & (upper_bound > F.max(F.abs(cdf_diff)).over(column_window)),
        )
        .fillna({"matters": False})
    )
