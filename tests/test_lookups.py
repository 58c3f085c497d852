"""Tests that compare the lookup queries with hand-computed results. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from flowmart.network import lookups as network
from flowmart.network.queries import targeted_hosts
from flowmart.shop import lookups as shop
from tests.support import (
    assert_same_rows,
    make_flow,
    in_order,
    rows,
    sorted_rows,
    write_tables,
)

A, B, C, D = (f"{letter * 8}-0000-0000-0000-000000000000" for letter in "abcd")
MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)

FLOW_FIELDS = "srcip dstip dsport proto service state dur sbytes dbytes sttl stime ltime attack_cat label".split()
FLOWS = [
    (
        "a",
        "x",
        "22",
        "tcp",
        "ssh",
        "FIN",
        599.0,
        100_000,
        99_999,
        64,
        0.0,
        599.0,
        "Probe",
        1,
    ),
    (
        "a",
        "x",
        "22",
        "tcp",
        "ssh",
        "FIN",
        600.0,
        100_001,
        0,
        64,
        3599.0,
        4199.0,
        "Probe",
        1,
    ),
    (
        "b",
        "x",
        "53",
        "udp",
        "SSH",
        "INT",
        601.0,
        1,
        None,
        64,
        86_399.0,
        None,
        "Probe",
        0,
    ),
    (
        "b",
        "y",
        None,
        "tcp",
        "-",
        None,
        1.0,
        200_000,
        0,
        None,
        86_400.0,
        86_401.0,
        None,
        2,
    ),
    (None, "y", None, None, None, None, None, None, None, None, None, None, None, None),
]
EXPECTED_FLOW_ROWS = {
    network.fast_uploads: [("a", "x", "ssh", 599.0, 100_000, 99_999)],
    network.remote_logins: [("a", "x", "ssh", 0.0, 1), ("a", "x", "ssh", 3599.0, 1)],
    network.flows_per_state: [("FIN", 2), ("INT", 1), (None, 2)],
    network.flows_per_service: [
        ("ssh", "tcp", 2),
        ("SSH", "udp", 1),
        ("-", "tcp", 1),
        (None, None, 1),
    ],
    network.flows_per_day: [(FIRST_DAY, 3), (SECOND_DAY, 1), (None, 1)],
    network.bytes_by_hour: [(0, 400_001, 99_999), (23, 1, None)],
    network.daily_attack_rates: [(FIRST_DAY, 66.0), (SECOND_DAY, 0.0)],
    network.attacks_per_ttl: [(64, 3, 2), (None, 2, 0)],
    network.protocol_shares: [("tcp", 3, 60.0), ("udp", 1, 20.0), (None, 1, 20.0)],
    network.ports_per_host: [("x", 2), ("y", 0)],
    network.protocols_per_host: [("x", "tcp, udp"), ("y", "tcp")],
    network.sources_last_seen: [
        ("a", 4199.0, 600.0),
        ("b", 86_401.0, 601.0),
        (None, None, None),
    ],
    network.service_means: [
        ("ssh", 599.5, 100_001),
        ("SSH", 601.0, 1),
        ("-", 1.0, 200_000),
        (None, None, None),
    ],
    network.category_duration_spread: [("Probe", 1.0), ("Normal", None)],
    network.state_durations: [
        ("FIN", Decimal("599.5"), Decimal(600)),
        ("INT", Decimal(601), Decimal(601)),
        (None, Decimal(1), Decimal(1)),
    ],
}

SHOP_TABLES = {
    "product_catalog": [
        (1, "mug", "", "mug", Decimal(5), 10),
        (2, "mug", "", "mug", Decimal(7), 9),
        (3, "beans", "", "coffee", Decimal(1), 0),
    ],
    "customer_accounts": [
        (1, "Ada", "a@shop.test ", "", MAY, False),
        (2, "Bo", "b@shop.test", "", JUNE, False),
        (3, "Cy", "c@shop.test", "", None, True),
    ],
    "product_reviews": [
        (1, 1, 1, "fine", 5),
        (2, 1, 2, "good", 5),
        (3, 1, 2, "meh", 3),
        (4, 2, None, "bad", 2),
    ],
    "shop_orders": [
        (A, 1, MAY, Decimal("2.49")),
        (B, 1, JUNE, Decimal("2.50")),
        (C, None, JUNE, Decimal("2.50")),
        (D, None, JUNE, None),
    ],
    "order_items": [(A, 1, 2, Decimal(4)), (A, 2, 1, Decimal(8)), (B, 1, 3, None)],
}
EXPECTED_SHOP_ROWS = {
    shop.account_directory: [(1, "Ada"), (2, "Bo"), (3, "Cy")],
    shop.untidy_accounts: [(1, "a@shop.test ", MAY)],
    # The mean is 2.495, so double rounding would give 3.
    shop.mean_order_values: [(1, Decimal("2.50"), 2)],
    shop.guest_orders: [(C, JUNE, Decimal("2.50"))],
    shop.orders_with_customers: [
        (A, MAY, Decimal("2.49"), "Ada", "a@shop.test "),
        (B, JUNE, Decimal("2.50"), "Ada", "a@shop.test "),
    ],
    shop.order_item_totals: [(A, 3, Decimal(16)), (B, 3, None)],
    shop.item_discounts: [
        (A, 1, Decimal(8), Decimal(2)),
        (A, 2, Decimal(8), Decimal(-1)),
        (B, 1, None, None),
    ],
    shop.item_completeness: [(1, 2, 2, 1), (2, 1, 1, 1)],
    shop.stock_status: [(1, 10, "in_stock"), (2, 9, "low"), (3, 0, "sold_out")],
    shop.product_revenue: [
        (1, "mug", "mug", Decimal(8)),
        (2, "mug", "mug", Decimal(8)),
    ],
    shop.unreviewed_products: [(3, "beans")],
    shop.products_with_ranks: [
        (1, "mug", 3, 1),
        (1, "mug", 5, 2),
        (2, "mug", 2, 1),
        (3, "beans", None, None),
    ],
    shop.review_details: [
        (1, "mug", "Ada", 5, "fine"),
        (2, "mug", "Bo", 5, "good"),
        (3, "mug", "Bo", 3, "meh"),
    ],
    shop.critical_reviews: [(4, 2, None, "bad", 2)],
    shop.five_star_shares: [(1, 66.67), (2, 0.0)],
    shop.rank_histogram: [
        (1, "poor", 0),
        (2, "weak", 1),
        (3, "fair", 1),
        (4, "good", 0),
        (5, "excellent", 2),
    ],
}
EXPECTED_ID_ORDER = {
    shop.newest_accounts: [2, 1, 3],
    shop.largest_orders: [B, C, A],
    shop.price_list: [3, 2, 1],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    flows = [make_flow(**dict(zip(FLOW_FIELDS, values))) for values in FLOWS]
    return write_tables(
        tmp_path_factory.mktemp("lookups"), {"network_traffic": flows, **SHOP_TABLES}
    )


@pytest.mark.parametrize("lookup", [*EXPECTED_FLOW_ROWS, *EXPECTED_SHOP_ROWS])
def test_lookup_returns_expected_rows(spark, small_dir, lookup):
    assert_same_rows(
        sorted_rows(lookup(spark, small_dir)),
        in_order((EXPECTED_FLOW_ROWS | EXPECTED_SHOP_ROWS)[lookup]),
    )


@pytest.mark.parametrize("lookup", EXPECTED_ID_ORDER)
def test_lookup_sort_order_handles_ties_and_nulls(spark, small_dir, lookup):
    assert [
        key for (key,) in rows(lookup(spark, small_dir), "id")
    ] == EXPECTED_ID_ORDER[lookup]


def test_repeat_customers_threshold_is_exclusive(spark, small_dir):
    assert rows(shop.repeat_customers(spark, small_dir, orders_over=1)) == [(1, 2)]
    assert rows(shop.repeat_customers(spark, small_dir, orders_over=2)) == []


def test_targeted_hosts_counts_flows_and_distinct_non_null_sources(spark, tmp_path):
    records = [
        ("a", "Probe", 1),
        ("a", "Worm", 1),
        (None, "Probe", 1),
        ("b", None, 0),
    ] * 2
    flows = [
        make_flow(srcip=src, dstip="x", attack_cat=category, label=label)
        for src, category, label in records
    ]
    report_df = targeted_hosts(
        spark, write_tables(tmp_path, {"network_traffic": flows})
    )
    assert rows(report_df) == [("x", 8, 6, 75.0, "Normal, Probe, Worm", 2)]
