"""Tests that compare sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from flowmart.network import queries, sketches
from flowmart.shop.queries import approx_rolling_buyers
from tests.support import make_flow, make_flow_table, rows, sorted_rows, sql_rows


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.2 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_approx_unique_sources_within_tolerance(spark, folder):
    sql = "SELECT dstip, count(*), count(DISTINCT srcip) FROM network_traffic WHERE dstip IS NOT NULL GROUP BY ALL"
    estimates = {
        row[:2]: row[2] for row in rows(queries.approx_unique_sources(spark, folder))
    }
    assert_close_counts(estimates, {row[:2]: row[2] for row in sql_rows(folder, sql)})


def test_approx_rolling_buyers_within_tolerance(spark, folder):
    sql = """
        WITH bought AS (
            SELECT DISTINCT category, CAST(order_date AS DATE) AS day, customer_id
            FROM order_items
            JOIN shop_orders ON shop_orders.id = order_id
            JOIN product_catalog ON product_catalog.id = product_id
            WHERE customer_id IS NOT NULL
        )
        SELECT days.category, days.day, count(DISTINCT customer_id)
        FROM (SELECT DISTINCT category, day FROM bought) AS days
        JOIN bought ON bought.category = days.category AND days.day - bought.day BETWEEN 0 AND 29
        GROUP BY ALL
    """
    estimates = {row[:2]: row[2] for row in rows(approx_rolling_buyers(spark, folder))}
    assert_close_counts(estimates, {row[:2]: row[2] for row in sql_rows(folder, sql)})


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    sql = """
        SELECT proto, measure, list(value ORDER BY value)
        FROM (SELECT proto, CAST(COLUMNS(['dur', 'sbytes', 'dbytes']) AS DOUBLE) FROM network_traffic)
        UNPIVOT (value FOR measure IN (dur, sbytes, dbytes))
        GROUP BY ALL
    """
    values_by_group = {
        (proto, measure): values for proto, measure, values in sql_rows(folder, sql)
    }
    estimates = rows(queries.approx_flow_quantiles(spark, folder))
    assert len(estimates) == len(values_by_group)
    for proto, measure, count, *quantiles in estimates:
        values, tolerance = values_by_group[proto, measure], 0.005 * count + 1
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_quantiles_treat_nan_duration_as_largest(spark):
    durations = {
        "all": [math.nan],
        "few": [1.0] * 95 + [math.nan] * 5,
        "infinite": [math.inf, math.nan],
    }
    df = make_flow_table(
        spark,
        [
            make_flow(proto=proto, dur=dur)
            for proto, values in durations.items()
            for dur in values
        ],
    )
    estimates = sorted_rows(
        sketches.approx_flow_quantiles(df), "proto", "value_count", "p50", "p95", "p99"
    )
    assert (
        str(estimates)
        == "[('all', 1, nan, nan, nan), ('few', 100, 1.0, 1.0, nan), ('infinite', 2, inf, nan, nan)]"
    )


def assert_heavy_pairs(estimated_rows, exact_rows):
    estimates = {row[:2]: row[2] for row in estimated_rows}
    exact_counts = {row[:2]: row[2] for row in exact_rows}
    total_flows = sum(exact_counts.values())
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.001 * total_flows
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert (
            exact_counts[pair] >= 0.0005 * total_flows
            and abs(estimate - exact_counts[pair]) <= 0.0005 * total_flows
        )


def test_heavy_hitters_within_tolerance(spark, folder):
    sql = "SELECT srcip, dstip, count(*) FROM network_traffic WHERE srcip || dstip IS NOT NULL GROUP BY ALL"
    assert_heavy_pairs(
        rows(queries.heavy_host_pairs(spark, folder)), sql_rows(folder, sql)
    )


def test_detects_heavy_hitters_at_threshold_in_long_tailed_data(spark):
    # Of 400,000 flows, 100 pairs have exactly 400 each, 100 have just under 200 each, and the rest have one each.
    source = (
        when(col("id") % 10 == 0, col("id") % 1000)
        .when((col("id") % 20 == 1) & (col("id") > 2000), col("id") % 2000)
        .otherwise(-col("id"))
    )
    pair_columns = source.cast("string").alias("srcip"), lit("1 d").alias("dstip")
    flows_df = spark.range(400_000, numPartitions=13).select(*pair_columns)
    estimated_rows = rows(sketches.heavy_host_pairs(flows_df))
    assert len(estimated_rows) == 100
    assert_heavy_pairs(estimated_rows, rows(flows_df.groupBy("srcip", "dstip").count()))
