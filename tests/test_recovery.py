"""Tests that query results can be read again after executor loss."""

import pytest

from flowsieve.graph import queries as graph
from flowsieve.traffic import queries as traffic
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [traffic.source_profiles, graph.attack_core])
def test_sliced_and_iterative_queries_recover_from_executor_loss(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
