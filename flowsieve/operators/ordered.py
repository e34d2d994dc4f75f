"""Skew-resistant window functions over groups of any size.

A Spark window processes each group in one task. Here the rows are range-partitioned into evenly sized slices, the
window runs within each slice, and a group that spans slice boundaries is corrected using one summary row per slice.
There are at most two such rows per slice, so the correction table is bounded by the number of shuffle partitions.
"""

from abc import ABC, abstractmethod
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowsieve.functions.columns import ColumnOrName, null_safe_join_condition
from flowsieve.sources.scratch import checkpoint

_GROUP_COLUMN = "_group"
_SLICE_COLUMN = "_slice"


class GroupWindow(ABC):
    """A window function over ``value`` that can be computed per slice and merged across a group's slices."""

    def __init__(self, value: ColumnOrName):
        self.value = value

    @abstractmethod
    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        """Apply the function over a standard Spark window."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a slice that the group's other slices need."""

    def carry(self, summary: ColumnOrName, cross_slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of the group's slices."""
        return self.over(summary, cross_slice_window)

    def combine(self, local_result: Column, carry: Column) -> Column:
        """Merge the slice-local result with ``carry``, which is null if the group fits within one slice."""
        return F.coalesce(local_result, carry)


class RunningSum(GroupWindow):
    """Cumulative sum of a non-null value within the group, including the current row."""

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: ColumnOrName, cross_slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_result: Column, carry: Column) -> Column:
        return F.coalesce(local_result + carry, local_result)


class GroupSum(GroupWindow):
    """Sum over the whole group."""

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, local_result: Column, carry: Column) -> Column:
        return F.coalesce(carry, local_result)


class GroupList(GroupWindow):
    """The group's non-null values as an array. The caller must ensure that the array stays small."""

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return F.collect_list(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.collect_list(self.value)

    def carry(self, summary: ColumnOrName, cross_slice_window: WindowSpec) -> Column:
        return F.flatten(self.over(summary, cross_slice_window))

    def combine(self, local_result: Column, carry: Column) -> Column:
        return F.coalesce(carry, local_result)


class PrecedingMax(GroupWindow):
    """Maximum value over the group's preceding rows."""

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def combine(self, local_result: Column, carry: Column) -> Column:
        return F.greatest(local_result, carry)


class Lag(GroupWindow):
    """Value from the group's previous row. The value must be non-null, so wrap nullable values in a struct."""

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return F.lag(value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)


class Lead(GroupWindow):
    """Value from the group's next row. The value must be non-null, so wrap nullable values in a struct."""

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return F.lead(value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    The sort key must be unique within a group: pre-aggregate duplicates into counts, which also removes hot keys.
    """

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    slices: int
    cut_groups: list[int]

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order_by: list[str]) -> "OrderedGroups":
        """Range-partition ``df`` into slices. Boundaries are sampled, so a checkpoint keeps them stable across reads."""
        partitioned_df = df.withColumn(
            _GROUP_COLUMN, F.xxhash64(F.lit(0), *keys)
        ).repartitionByRange(_GROUP_COLUMN, *keys, *order_by)
        sliced_df = checkpoint(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        slice_bounds = (
            sliced_df.groupBy(_SLICE_COLUMN)
            .agg(F.min(_GROUP_COLUMN), F.max(_GROUP_COLUMN))
            .collect()
        )
        boundary_counts = Counter(
            group for _, first, last in slice_bounds for group in {first, last}
        )
        spanning_groups = sorted(
            group for group, slice_count in boundary_counts.items() if slice_count > 1
        )
        return cls(
            sliced_df,
            keys,
            order_by,
            1 + max((row[_SLICE_COLUMN] for row in slice_bounds), default=0),
            spanning_groups,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_GROUP_COLUMN, _SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_windows(self, **windows: GroupWindow) -> "OrderedGroups":
        """Add one column per window function, named after its keyword argument."""
        partition_keys = [_GROUP_COLUMN, _SLICE_COLUMN, *self.keys]
        local_window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        local_results = self.sliced.repartitionById(
            self.slices, _SLICE_COLUMN
        ).withColumns(
            {
                name: window.over(window.value, local_window)
                for name, window in windows.items()
            }
        )
        if not self.cut_groups:
            return replace(self, sliced=local_results)
        carry_df = F.broadcast(self._carries(windows).alias("carry"))
        joined_df = local_results.alias("inside").join(
            carry_df,
            null_safe_join_condition("inside", "carry", partition_keys),
            "left",
        )
        passthrough_columns = (f"inside.{name}" for name in self.sliced.columns)
        window_columns = (
            window.combine(F.col(f"inside.{name}"), F.col(f"carry.{name}")).alias(name)
            for name, window in windows.items()
        )
        return replace(
            self, sliced=joined_df.select(*passthrough_columns, *window_columns)
        )

    def _carries(self, windows: dict[str, GroupWindow]) -> DataFrame:
        """Compute each window function's carry-over value per slice, for groups that span multiple slices."""
        sort_key = (
            F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        )
        cross_slice_window = Window.partitionBy(_GROUP_COLUMN, *self.keys).orderBy(
            _SLICE_COLUMN
        )
        return (
            self.sliced.where(F.col(_GROUP_COLUMN).isin(self.cut_groups))
            .groupBy(_GROUP_COLUMN, _SLICE_COLUMN, *self.keys)
            .agg(
                *(
                    window.summary(sort_key).alias(name)
                    for name, window in windows.items()
                )
            )
            .withColumns(
                {
                    name: window.carry(name, cross_slice_window)
                    for name, window in windows.items()
                }
            )
        )


def rank_within_groups(
    df: DataFrame, keys: list[str], score: str, tie_breaker: str, rank_column: str
) -> DataFrame:
    """Rank each group's rows from 1, by ``score`` descending and then ``tie_breaker`` ascending with nulls last."""
    sort_columns = {"_descent": F.negative(score), "_is_null": F.isnull(tie_breaker)}
    groups = OrderedGroups.of(
        df.withColumns(sort_columns), keys, [*sort_columns, tie_breaker]
    )
    return groups.with_windows(**{rank_column: RunningSum(F.lit(1))}).rows.drop(
        *sort_columns
    )


def exact_percentiles(
    value_counts: DataFrame, keys: list[str], **percentiles: int
) -> DataFrame:
    """Return each group's ``value_count`` and one exact nearest-rank percentile per keyword argument.

    ``value_counts`` has one row per group and ``value``, with its number of ``occurrences``. Null values are
    not counted, but their group still appears in the result.
    """
    non_null_count = F.when(F.isnull("value"), 0).otherwise(F.col("occurrences"))
    groups = OrderedGroups.of(value_counts, keys, ["value"])
    cumulative_counts = groups.with_windows(
        so_far=RunningSum(non_null_count), total=GroupSum(non_null_count)
    ).rows
    percentile_aggs = (
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percentile, F.col("value"))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("total").alias("value_count"), *percentile_aggs
    )
