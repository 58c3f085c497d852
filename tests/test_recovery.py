"""Results that depend on generated values or sampled range boundaries must be stable after executor loss."""

import pytest

from flowmart.queries import discover_queries
from tests.support import assert_same_rows, sorted_rows


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()


@pytest.mark.parametrize(
    "name",
    [
        "keyed_order_requests",
        "review_queue",
        "customer_value_ranking",
        "peak_concurrent_flows",
        "attack_pivots",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, many_blocks, name):
    result = discover_queries()[name](spark, awkward_dir)
    before = sorted_rows(result)
    simulate_executor_loss(spark)
    assert_same_rows(sorted_rows(result), before)
    assert_same_rows(sorted_rows(result.select("*")), before)
