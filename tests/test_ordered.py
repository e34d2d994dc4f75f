from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowsieve.operators.ordered import (
    PrecedingMax,
    Lead,
    GroupList,
    GroupSum,
    OrderedGroups,
    Lag,
    RunningSum,
    exact_percentiles,
    rank_within_groups,
)
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed_rows(spark):
    rng = Random(0)
    keys = ["hot"] * 600 + [None] * 300 + [f"key {i % 40}" for i in range(100)]
    rows = [
        (key, position, rng.randrange(-50, 50)) for position, key in enumerate(keys)
    ]
    return make_df(spark, "key STRING, place INT, value INT", rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_window_functions(skewed_rows, keys):
    groups = OrderedGroups.of(skewed_rows, keys, ["place"])
    assert groups.cut_groups
    zero_position = F.when(F.col("value") == 0, F.col("place"))
    windowed = groups.with_windows(
        so_far=RunningSum("value"),
        total=GroupSum("value"),
        record=PrecedingMax("value"),
        before=Lag("value"),
        after=Lead("value"),
        zeros=GroupList(zero_position),
    )
    window_spec = Window.partitionBy(*keys).orderBy("place")
    expected_df = skewed_rows.select(
        "*",
        F.sum("value").over(window_spec),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.max("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag("value").over(window_spec),
        F.lead("value").over(window_spec),
        F.sort_array(F.collect_list(zero_position).over(Window.partitionBy(*keys))),
    )
    assert_same_rows(
        windowed.rows.withColumn("zeros", F.sort_array("zeros")), expected_df
    )


def test_hot_key_is_split_across_partitions(skewed_rows):
    running_sum_df = (
        OrderedGroups.of(skewed_rows, ["key"], ["place"])
        .with_windows(so_far=RunningSum("value"))
        .rows
    )
    partition_sizes = (
        running_sum_df.groupBy(F.spark_partition_id()).agg(F.count("so_far")).collect()
    )
    assert max(size for _, size in partition_sizes) < 350


def test_rank_breaks_ties_with_nulls_last(spark):
    df = make_df(
        spark,
        "name STRING, score INT",
        [(None, 5), ("b", 5), ("a", 5), ("z", 9), ("c", 1)],
    )
    expected = [("z", 9, 1), ("a", 5, 2), ("b", 5, 3), (None, 5, 4), ("c", 1, 5)]
    assert_same_rows(rank_within_groups(df, [], "score", "name", "place"), expected)


def test_exact_percentiles_do_not_interpolate(spark):
    counts = [
        ("a", -1, 50),
        ("a", 7, 40),
        ("a", 9, 10),
        ("a", None, 500),
        ("b", None, 3),
    ]
    df = make_df(spark, "key STRING, value INT, occurrences BIGINT", counts)
    percentiles_df = exact_percentiles(df, ["key"], p50=50, p51=51, p90=90, p91=91)
    assert_same_rows(
        percentiles_df, [("a", 100, -1, 7, 7, 9), ("b", 0, None, None, None, None)]
    )
