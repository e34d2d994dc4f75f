import pytest
from pyspark.sql import functions as F

from flowsieve.operators.skew import (
    MAX_BROADCAST_SETTING,
    ROWS_PER_SALT_SETTING,
    SALT_COLUMN,
    HotKeys,
    lookup_join,
    salted_join,
)
from tests.support import assert_same_rows, get_query_plan, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    keys = ["hot"] * 60 + [None] * 20 + ["unmatched"] * 20 + ["rare", "other"]
    return make_df(spark, "id INT, key STRING", enumerate(keys))


@pytest.fixture
def partners(spark):
    return make_df(
        spark,
        "key STRING, value INT",
        [("hot", 1), ("hot", 2), ("rare", 3), (None, 4), ("absent", 5)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, partners, how):
    assert_same_rows(
        salted_join(rows, partners, ["key"], how), rows.join(partners, "key", how)
    )


def test_salted_join_matches_int_and_bigint_keys(spark):
    left_df = make_df(spark, "id INT, key INT", [(i, 7) for i in range(50)])
    right_df = make_df(spark, "key BIGINT", [(7,), (2**40,)])
    assert salted_join(left_df, right_df, ["key"]).count() == 50


def test_hot_key_is_detected_and_salted(spark, configure):
    configure({ROWS_PER_SALT_SETTING: 2000})
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") < 30_000, -1).otherwise(F.col("id"))
    )
    hot_keys = HotKeys.find(skewed_df, ["key"])
    (max_group_size,) = (
        hot_keys.scatter(skewed_df, ["key"])
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert len(hot_keys.salts) == 1
    assert max_group_size < 2500


@pytest.mark.parametrize(("table_bytes", "is_broadcast"), [(100, True), (101, False)])
def test_lookup_table_is_broadcast_only_within_size_threshold(
    rows, partners, configure, table_bytes, is_broadcast
):
    configure({MAX_BROADCAST_SETTING: 100})
    joined_df = lookup_join(rows, partners, ["key"], table_bytes)
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, rows.join(partners, "key"))
