"""Boundary tests for each rule, with hand-calculated expected results. All data is synthetic."""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from flowmart.network import blocklists, lookups
from flowmart.network import queries as network
from flowmart.plans.flow_export import export_flows, read_export
from flowmart.shop import queries as shop
from flowmart.sources.tables import FLOW_COLUMNS, SCHEMAS
from tests.support import (
    make_flow,
    make_flow_table,
    in_order,
    rows,
    sorted_rows,
    write_tables,
)

A, B, C = (f"{letter * 8}-0000-0000-0000-000000000000" for letter in "abc")
LAST = datetime(2024, 5, 1)
ONE = Decimal(1)


@pytest.fixture
def with_flows(tmp_path):
    return lambda records: write_tables(tmp_path, {"network_traffic": records})


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    tables = {
        "product_catalog": [
            (1, "mug", "", "mug", ONE, 10),
            (2, "unsold", "", "mug", ONE, 0),
        ],
        "customer_accounts": [
            (1, "", "a@shop.test", "", None, True),
            (2, "", "b@shop.test", "", None, None),
        ],
        "product_reviews": [(1, 1, 1, "", 5), (2, 1, 1, "", 4), (3, 1, 2, "", 3)],
        "shop_orders": [
            (A, 1, LAST - timedelta(days=90), ONE),
            (B, 1, LAST, None),
            (C, 2, datetime(2024, 2, 29, 23, 59), ONE),
        ],
        "order_items": [(A, 1, 100, ONE), (B, 1, 4, ONE)],
        "new_products": [
            (1, "é" * 100, "", "mug", Decimal("99999999.99"), 0),
            (2, "x" * 101, None, "Mug", Decimal(0), 2**31),
        ],
        "new_accounts": [
            (1, "", "a@shop.test", ""),
            (1, "", "a@shop.test", ""),
            (2, None, "A@shop.test", ""),
        ],
        "new_orders": [
            (1, None, B.upper(), 1, None),
            (2, None, f" {C}", 9, Decimal(-(10**8))),
        ],
        "new_order_items": [(1, 1, 1, 1, None), (2, 3, None, 0, None)],
        "change_requests": [
            (1, None, "add_review", 1, 1, None, "", 6),
            (2, None, "other", 9, None, None, None, 6),
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("shop"), {name: [] for name in SCHEMAS} | tables
    )


def test_scan_detection_requires_ten_targets_in_one_window(spark, with_flows):
    def make_port_probes(source, timestamps):
        return [
            make_flow(srcip=source, dstip="h", dsport=str(port), stime=ts, label=port)
            for port, ts in enumerate(timestamps)
        ]

    host_sweep = [
        make_flow(srcip="sweep", dstip=str(host), dsport="22", stime=600.0)
        for host in range(10)
    ]
    data_dir = with_flows(
        make_port_probes("ports", [0.0] * 9 + [599.9])
        + make_port_probes("too slow", [0.0] * 9 + [600.0])
        + host_sweep
        + host_sweep
    )
    assert sorted_rows(network.scan_detection(spark, data_dir)) == [
        ("hosts", "sweep", "22", datetime(1970, 1, 1, 0, 10), 10, 20, 0),
        ("ports", "ports", "h", datetime(1970, 1, 1), 10, 10, 1),
    ]


def test_beacon_detection_requires_eight_connections_at_regular_intervals(
    spark, with_flows
):
    # Shifting one connection by 17 or 18 seconds gives the intervals a standard deviation of 9.8 or 10.4.
    shifted_timestamps = {"steady": 117, "unsteady": 118, "too few": 0}
    timestamps = {
        source: [0, shifted_ts, *range(200, 800, 100)]
        for source, shifted_ts in shifted_timestamps.items()
    }
    data_dir = with_flows(
        [
            make_flow(srcip=source, dstip="h", dsport="1", stime=float(ts))
            for source in timestamps
            for ts in timestamps[source]
        ]
    )
    assert rows(network.beacon_detection(spark, data_dir)) == [
        ("steady", "h", "1", 8, 100.0, 0.0, 700.0, False)
    ]


def test_rollup_distinguishes_null_keys_from_subtotals(spark, with_flows):
    data_dir = with_flows(
        [
            make_flow(srcip="a", stime=86399.5, proto="tcp", sbytes=3, label=1),
            make_flow(srcip="a", stime=0.0, dbytes=4),
        ]
    )
    day = date(1970, 1, 1)
    assert sorted_rows(
        network.traffic_rollup(spark, data_dir).filter("depth <= 2")
    ) == [
        (0, None, None, None, None, 2, 1, 3, 4, 1),
        (1, day, None, None, None, 2, 1, 3, 4, 1),
        (2, day, "tcp", None, None, 1, 1, 3, 0, 1),
        (2, day, None, None, None, 1, 0, 0, 4, 1),
    ]


def test_correlations_use_only_labels_0_and_1(spark, with_flows):
    labeled_sizes = [(0, 0), (0, 6), (1, 8), (1, 14), (2, 1000), (1, None)]
    correlations_df = network.feature_correlations(
        spark,
        with_flows(
            [
                make_flow(label=label, sbytes=size, sttl=5)
                for label, size in labeled_sizes
            ]
        ),
    )
    assert sorted_rows(correlations_df.filter("flows > 0")) == [
        ("sbytes", 4, 3, 11, pytest.approx(0.8)),
        ("sttl", 5, 5, 5, None),
    ]


def test_out_of_range_timestamp_is_null(spark, with_flows):
    log_df = lookups.attack_log(
        spark, with_flows([make_flow(label=1, stime=1.5, ltime=1e300)])
    )
    assert rows(log_df, "started_at", "ended_at") == [
        (datetime(1970, 1, 1, 0, 0, 1, 500_000), None)
    ]


def test_blocklist_retains_attack_history_across_centuries(spark):
    daily_sources = [
        (date(1, 1, 1), "bb"),
        (date(1970, 1, 1), "ab"),
        (date(1970, 1, 2), "aa"),
        (date(9999, 12, 31), "abb"),
    ]
    flows = [
        make_flow(srcip=source, label=1, stime=(day - date(1970, 1, 1)).total_seconds())
        for day, sources in daily_sources
        for source in sources
    ]
    backtest_df = blocklists.blocklist_backtest(
        make_flow_table(spark, [*flows, make_flow(stime=1e12)]), size=1
    )
    assert sorted_rows(backtest_df, "day", "listed_sources", "blocked_attacks") == [
        (day, *counts)
        for (day, _), counts in zip(daily_sources, [(0, 0), (1, 1), (1, 0), (1, 1)])
    ]


def test_csv_export_round_trips_text_and_overwrites_on_rerun(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " NA ",
        "#a",
        'a,"b"',
        '"',
        "back\\slash\\",
        "é😀",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\0",
    ]
    records = [
        make_flow(
            srcip=text, attack_cat=text, dur=0.5, sload=1 / 3, dload=float("-inf")
        )
        for text in texts
    ] + [make_flow()]
    export_flows(make_flow_table(spark, records[:2]), str(tmp_path))
    (csv_path,) = Path(
        export_flows(make_flow_table(spark, records).coalesce(1), str(tmp_path))
    ).glob("*.csv")
    assert sorted_rows(read_export(spark, str(tmp_path))) == in_order(records)
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *csv_rows = csv.reader(csv_file)
    assert header == list(FLOW_COLUMNS) and [row[0] for row in csv_rows] == [
        text or "" for text in [*texts, None]
    ]


def test_cohorts_are_grouped_by_utc_month(spark, small_shop):
    february = date(2024, 2, 1)
    assert sorted_rows(shop.cohort_retention(spark, small_shop)) == [
        (february, 0, 2, 2, 1, 2),
        (february, 3, 2, 1, 0.5, 0),
    ]


def test_stock_cover_excludes_orders_exactly_ninety_days_old(spark, small_shop):
    assert sorted_rows(shop.stock_cover(spark, small_shop)) == [
        (1, 10, 4, 225, LAST),
        (2, 0, 0, None, None),
    ]


def test_repeat_purchases_do_not_double_count_verified_reviews(spark, small_shop):
    expected = [(1, "mug", 3, 4, 2, 4.5, 104), (2, "unsold", 0, None, 0, None, 0)]
    assert sorted_rows(shop.product_scorecard(spark, small_shop)) == expected


EXPECTED_VIOLATIONS = {
    shop.check_not_null: [
        ("new_accounts", "name", 2),
        ("new_order_items", "product_id", 2),
        ("new_products", "description", 2),
    ],
    shop.check_predicates: [
        ("change_requests", "rank", 1),
        ("new_order_items", "quantity", 2),
        ("new_products", "category", 2),
        ("new_products", "price", 2),
    ],
    shop.check_type_bounds: [
        ("new_orders", "order_id", 2, "not_uuid"),
        ("new_orders", "total_amount", 2, "overflow"),
        ("new_products", "name", 2, "too_long"),
        ("new_products", "stock_quantity", 2, "overflow"),
    ],
    shop.check_unique: [
        ("account_email", "a@shop.test", 1, 1),
        ("order_id", B, 1, 1),
        ("order_item", f"{B}/1", 1, 1),
    ],
    shop.check_foreign_keys: [
        ("change_requests", "product_id", "2", "9"),
        ("new_order_items", "request_id", "2", "3"),
        ("new_orders", "customer_id", "2", "9"),
    ],
}


@pytest.mark.parametrize("check", EXPECTED_VIOLATIONS)
def test_each_check_reports_only_its_own_violations(spark, small_shop, check):
    assert sorted_rows(check(spark, small_shop)) == EXPECTED_VIOLATIONS[check]
