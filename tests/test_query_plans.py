"""Regression tests for the physical plan properties that queries need in order to scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from flowmart.network import lookups
from flowmart.network import queries as network
from flowmart.operators.relational import lookup_join, tiled_join
from flowmart.plans.intrusion_analysis import REPORT_LAYOUTS
from flowmart.shop import queries as shop
from tests.support import session_settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", REPORT_LAYOUTS)
def test_report_scans_flows_once(spark, data_dir, plan, name):
    assert plan(getattr(network, name)(spark, data_dir)).count("ReadSchema") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan):
    plan_text = plan(network.small_payload_attacks(spark, data_dir))
    assert "EqualTo(label,1), LessThan(sbytes,100)" in plan_text
    assert "ReadSchema: struct<srcip:string,sbytes:int,label:int>" in plan_text


def test_top_k_queries_apply_limit_before_shuffle(spark, data_dir, plan):
    assert "TakeOrderedAndProject" in plan(network.suspicious_sources(spark, data_dir))
    assert "row_number(), 5, Partial" in plan(
        network.top_ports_per_attack_type(spark, data_dir)
    )


def test_downstream_filters_do_not_repeat_csv_parsing(spark, data_dir, plan):
    parsed = lookups.archived_measures(spark, data_dir)
    assert plan(parsed.filter("sbytes > 1 AND label = 1")).count("from_csv(") == 1


@pytest.mark.parametrize(
    "query", [shop.order_details, shop.product_scorecard, shop.check_foreign_keys]
)
def test_unbounded_tables_have_no_broadcast_hint(spark, data_dir, plan, query):
    with session_settings(spark, LARGE_DATA_CONF):
        assert "Broadcast" not in plan(query(spark, data_dir))


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark, plan):
    events = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    key_counts = events.groupBy("key").count()

    def uses_skew_join(joined):
        summary = joined.groupBy("key").agg(F.max("text"), F.max("count"))
        with session_settings(spark, LARGE_DATA_CONF):
            summary.collect()
        return "skew=true" in plan(summary)

    assert uses_skew_join(lookup_join(events, key_counts, ["key"]))
    assert not uses_skew_join(events.join(key_counts, "key"))


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    left, right = (
        spark.range(300).selectExpr("1 AS key", f"id AS {name}").coalesce(1)
        for name in "ab"
    )
    pairs = tiled_join(left, right, ["key"], ("a", "b"), tile_rows=50)
    partition_sizes = [
        count
        for _, count in pairs.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert pairs.distinct().count() == sum(partition_sizes) == 300 * 300
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_category_aggregation_and_orders_join_share_a_shuffle(spark, empty_dir, plan):
    with session_settings(spark, LARGE_DATA_CONF):
        plan_text = plan(shop.category_revenue(spark, empty_dir))
    # Expected shuffles: items and products by product, items and orders by order, and totals by category.
    assert plan_text.count("Arguments: hashpartitioning") == 5
