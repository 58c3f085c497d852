"""End-to-end tests for the shop write jobs."""

import uuid
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import lit

from flowmart.operators.constraints import ConstraintError
from flowmart.plans import queries, shop_load, upkeep
from flowmart.plans.shop_changes import (
    REJECTED_REQUESTS,
    apply_batch,
    read_current_state,
)
from flowmart.plans.shop_load import load_shop
from flowmart.plans.shop_reports import CONTROL_COLUMNS, write_shop_reports
from flowmart.shop import orders, writes
from flowmart.shop import queries as shop_queries
from flowmart.shop.checks import order_total_mismatches
from flowmart.shop.incoming import read_incoming
from flowmart.shop.orders import place_orders
from flowmart.shop.schema import (
    ACCOUNTS,
    CATALOG,
    ITEMS,
    ORDERS,
    REVIEWS,
    TABLE_SPECS,
    read_shop,
)
from flowmart.sources.store import open_store
from flowmart.sources.tables import SCHEMAS
from flowmart.sources.workspace import make_unique_name
from tests.sequential_shop import GENERATED_ID_PREFIX, NOW, SequentialShop
from tests.support import (
    SimulatedCrash,
    in_order,
    recorded_plans,
    rows,
    session_settings,
    sorted_rows,
    sql_rows,
    stop_before_publishing,
    table,
    write_tables,
)


@pytest.fixture
def run_stages(spark, awkward_dir, tmp_path):
    def run(*stages, batch_time=NOW, audit=False):
        stored = read_shop(spark, awkward_dir)
        incoming = read_incoming(spark, awkward_dir)
        return apply_batch(
            spark, stored, incoming, batch_time, str(tmp_path), stages, audit
        )

    return run


def assert_same_state(state, expected):
    for spec, table in (
        (CATALOG, expected.catalog),
        (ACCOUNTS, expected.accounts),
        (REVIEWS, expected.reviews),
    ):
        assert sorted_rows(state[spec.name]) == [
            (key, *rest) for key, rest in table.items()
        ]

    def canonicalize_orders(orders, items):
        known_ids = {
            order_id
            for order_id in expected.orders
            if not order_id.startswith(GENERATED_ID_PREFIX)
        }
        lines = {order_id: [] for order_id, *_ in [*orders, *items]}
        for order_id, *line in items:
            lines[order_id].append(line)
        assert len({order[0] for order in orders}) == len(orders)
        return in_order(
            (
                key if key in known_ids else GENERATED_ID_PREFIX,
                *rest,
                str(sorted(lines[key])),
            )
            for key, *rest in orders
        )

    assert state[ITEMS.name].count() == len(expected.items)
    assert canonicalize_orders(
        rows(state[ORDERS.name]), rows(state[ITEMS.name])
    ) == canonicalize_orders(
        [(key, *rest) for key, rest in expected.orders.items()],
        [(*key, *rest) for key, rest in expected.items.items()],
    )


def test_place_orders_matches_sequential_reference(spark, folder, tmp_path):
    expected = SequentialShop(folder)
    outcomes = expected.place_orders()
    assert {status for _, status, _, _ in outcomes} == {
        "placed",
        "invalid",
        "duplicate",
        "no_stock",
    }
    assert sorted_rows(queries.place_orders(spark, folder, str(tmp_path))) == outcomes
    assert_same_state(
        read_current_state(open_store(spark, str(tmp_path)), read_shop(spark, folder)),
        expected,
    )


def test_full_batch_matches_sequential_reference(spark, folder, tmp_path):
    before = SequentialShop(folder)
    after = SequentialShop(folder)
    after.apply_batch()
    totals = sorted_rows(queries.shop_changes_run(spark, folder, str(tmp_path)))

    def get_control_totals(spec, name, column_index):
        table = getattr(after, name)
        return (
            spec.name,
            len(getattr(before, name)),
            len(table),
            sum(row[column_index] or 0 for row in table.values()),
        )

    assert totals == [
        get_control_totals(ACCOUNTS, "accounts", -1),
        get_control_totals(ITEMS, "items", 0),
        get_control_totals(CATALOG, "catalog", -1),
        get_control_totals(REVIEWS, "reviews", -1),
        get_control_totals(ORDERS, "orders", -1),
    ]
    store = open_store(spark, str(tmp_path))
    assert store.version == 1
    assert_same_state(read_current_state(store, {}), after)
    rejected = rows(store.read(REJECTED_REQUESTS), "stage", "row_id", "reason")
    assert all(reason for _, _, reason in rejected) and len(set(rejected)) == len(
        rejected
    )


def test_batch_is_atomic_and_idempotent(spark, run_stages, tmp_path):
    with stop_before_publishing(), pytest.raises(SimulatedCrash):
        run_stages(place_orders)
    assert not open_store(spark, str(tmp_path)).tables

    store = run_stages(place_orders)
    assert {CATALOG.name, ORDERS.name, ITEMS.name} <= set(store.tables)
    assert run_stages(place_orders) == store


def test_two_stages_cannot_consume_same_requests(run_stages):
    with pytest.raises(ValueError, match="twice"):
        run_stages(place_orders, writes.insert_orders_returning)
    run_stages(writes.adjust_stock)
    assert (
        run_stages(writes.stock_changes_in_order)
        .read("stock_changes_in_order")
        .isEmpty()
    )


def test_incremental_batch_appends_only_new_requests_without_rewriting_data(
    spark, awkward_dir, run_stages, tmp_path
):
    stages = writes.insert_products, writes.insert_accounts, writes.insert_order_items
    stored = read_shop(spark, awkward_dir)
    incoming = dict(read_incoming(spark, awkward_dir))
    incoming["new_products"] = incoming["new_products"].filter("request_id % 2 = 0")
    first = apply_batch(spark, stored, incoming, NOW, str(tmp_path), stages)
    row_counts = {
        spec.name: first.read(spec.name).count() for spec in (CATALOG, ACCOUNTS, ITEMS)
    }
    second = run_stages(*stages, batch_time=NOW + timedelta(days=1))

    expected = SequentialShop(awkward_dir)
    expected.insert_products()
    assert row_counts[CATALOG.name] < len(expected.catalog)
    assert sorted_rows(second.read(CATALOG.name), "id") == [
        (key,) for key in expected.catalog
    ]
    assert all(
        second.read(name).count() == row_counts[name]
        for name in (ACCOUNTS.name, ITEMS.name)
    )
    assert {name: first.read(name).count() for name in row_counts} == row_counts
    assert second.folders(CATALOG.name)[:2] == first.folders(CATALOG.name)
    assert second.base(CATALOG.name).endswith(f"{awkward_dir}/{CATALOG.name}.parquet")
    assert run_stages(*stages, batch_time=NOW + timedelta(days=2)) == second


def test_replayed_requests_are_skipped_and_new_requests_are_applied(spark, tmp_path):
    folder = write_tables(tmp_path / "data", {name: [] for name in SCHEMAS})
    target = str(tmp_path / "shop")

    def run_batch(**records):
        write_tables(tmp_path / "data", records)
        queries.adjust_stock(spark, folder, target)
        queries.place_orders(spark, folder, target)
        store = open_store(spark, target)
        return (
            store.read(CATALOG.name).first().stock_quantity,
            store.read(ORDERS.name).count(),
        )

    requests = {
        "change_requests": [(7, None, "adjust_stock", 1, None, 5, None, None)],
        "new_orders": [(7, None, None, None, None)],
        "new_order_items": [(1, 7, 1, 3, None)],
    }
    assert run_batch(
        product_catalog=[(1, "mug", "", "mug", Decimal(9), 10)], **requests
    ) == (12, 1)
    assert run_batch(**requests) == (12, 1)
    assert run_batch(
        change_requests=[(2, None, "adjust_stock", 1, None, -2, None, None)]
    ) == (10, 1)
    assert rows(
        queries.adjust_stock(spark, folder, target), "old_stock", "net_delta"
    ) == [(12, -2)]


def test_stock_allocation_handles_hot_product_and_independent_order_chains(
    spark, tmp_path, monkeypatch
):
    baskets = [
        {10 * chain + offset: 1, 10 * chain + offset + 1: 1}
        for offset in range(6)
        for chain in range(1, 30)
    ]
    baskets += [{1: 1 + number % 4} for number in range(200)]
    lines = [
        (request, product, units, None)
        for request, basket in enumerate(baskets)
        for product, units in basket.items()
    ]
    records = {
        "product_catalog": [
            (key, "mug", "", "mug", Decimal(9), 301 if key == 1 else 1)
            for key in range(300)
        ],
        "new_orders": [
            (request, None, None, None, None) for request in range(len(baskets))
        ],
        "new_order_items": [(number, *line) for number, line in enumerate(lines)],
    }
    folder = write_tables(tmp_path, {name: [] for name in SCHEMAS} | records)
    monkeypatch.setattr(
        orders, "refused_requests", partial(orders.refused_requests, block_claims=120)
    )
    assert (
        sorted_rows(queries.place_orders(spark, folder))
        == SequentialShop(folder).place_orders()
    )


def test_table_names_are_stable_across_load_change_and_report(
    spark, data_dir, tmp_path
):
    before = SequentialShop(data_dir)
    after = SequentialShop(data_dir)
    prefix = make_unique_name("test") + "_"
    after.apply_batch()
    # Crash the job after it commits the settings, the rejected rows and the completed load.
    with stop_before_publishing(after=3), pytest.raises(SimulatedCrash):
        queries.shop_lifecycle_run(spark, data_dir, str(tmp_path))
    totals = rows(
        queries.shop_lifecycle_run(spark, data_dir, str(tmp_path), prefix=prefix)
    )

    assert_same_state(
        {spec.name: spark.table(prefix + spec.qualified_name) for spec in TABLE_SPECS},
        after,
    )
    for phase, shop in (("loaded", before), ("changed", after)):
        units = sum(quantity or 0 for quantity, _ in shop.items.values())
        assert (phase, "sales.order_items", len(shop.items), units) in totals
    assert ("reported", "product_popularity", len(after.catalog), units) in totals
    with pytest.raises(ValueError, match="changed since"):
        load_shop(spark, read_shop(spark, data_dir), str(tmp_path), prefix)


def test_account_merge_reassigns_child_rows_idempotently(spark, data_dir, tmp_path):
    stored, states = read_shop(spark, data_dir), []
    for _ in range(2):
        survivors = dict(
            rows(
                queries.merge_duplicate_accounts(spark, data_dir, str(tmp_path)),
                "id",
                "survivor_id",
            )
        )
        states.append(
            [
                sorted_rows(open_store(spark, str(tmp_path)).read(spec.name))
                for spec in (ACCOUNTS, ORDERS, REVIEWS)
            ]
        )
    assert survivors and states[0] == states[1]
    assert states[0] == [
        [
            (*row[:-1], survivors.get(row[0], row[0]) != row[0] or row[-1])
            for row in sorted_rows(stored[ACCOUNTS.name])
        ],
        [
            (key, survivors.get(customer, customer), *rest)
            for key, customer, *rest in sorted_rows(stored[ORDERS.name])
        ],
        [
            (*row[:2], survivors.get(row[2], row[2]), *row[3:])
            for row in sorted_rows(stored[REVIEWS.name])
        ],
    ]


def test_review_with_reused_id_is_archived(spark, tmp_path):
    unchanged = (1, 1, 1, "kept", 5)
    deleted = (2, 2, 1, "deleted", 1)
    replacement = (2, 1, 2, "successor", 4)
    for name, reviews in (
        ("earlier", [unchanged, deleted]),
        ("later", [unchanged, replacement]),
    ):
        archive = upkeep.archive_reviews(
            spark,
            write_tables(tmp_path / name, {REVIEWS.name: reviews}),
            str(tmp_path / "archive"),
        )
    assert sorted_rows(archive) == [unchanged, replacement, deleted]


def test_failed_audit_prevents_publishing(spark, run_stages, tmp_path):
    def drop_all_products(shop, incoming, batch_time):
        empty_df = spark.range(0).withColumn("reason", lit(""))
        return writes.Change(
            empty_df, empty_df, replaced={CATALOG.name: shop[CATALOG.name].limit(0)}
        )

    with pytest.raises(ConstraintError, match="no_parent"):
        run_stages(drop_all_products, audit=True)
    assert open_store(spark, str(tmp_path)).version == 0


def test_stock_jobs_persist_reported_stock_levels(spark, awkward_dir, tmp_path):
    stored = read_shop(spark, awkward_dir)[CATALOG.name]
    net_target = str(tmp_path / "net")
    sequential_target = str(tmp_path / "single")
    net_stock = dict(
        rows(
            queries.adjust_stock(spark, awkward_dir, net_target), "id", "stock_quantity"
        )
    )
    ledger = sorted_rows(
        queries.stock_changes_in_order(spark, awkward_dir, sequential_target)
    )
    closing_stock = dict(rows(stored, "id", "stock_quantity")) | {
        row[1]: row[4] for row in ledger if row[3] != "no_product"
    }

    for target, expected in (
        (net_target, net_stock),
        (sequential_target, closing_stock),
    ):
        store = open_store(spark, target)
        assert dict(rows(store.read(CATALOG.name), "id", "stock_quantity")) == expected
        assert sorted_rows(
            store.read(CATALOG.name), *stored.columns[:-1]
        ) == sorted_rows(stored, *stored.columns[:-1])
        assert set(rows(store.read(REJECTED_REQUESTS), "reason")) == {
            ("no_product",),
            ("no_delta",),
            ("out_of_range",),
        }


def test_returned_order_ids_match_written_ids(spark, folder, tmp_path):
    returned = queries.insert_orders_returning(spark, folder, str(tmp_path))
    sql = """
        SELECT DISTINCT request_id, customer_id, TIMESTAMP '2025-01-08', total_amount
        FROM new_orders
        WHERE order_id IS NULL AND abs(coalesce(total_amount, 0)) < 100000000
          AND (customer_id IS NULL OR customer_id IN (SELECT id FROM customer_accounts))
        ORDER BY request_id
    """
    assert sorted_rows(returned.drop("order_id")) == sql_rows(folder, sql)

    written = open_store(spark, str(tmp_path)).read(ORDERS.name)
    assert sorted_rows(written) == sorted_rows(
        read_shop(spark, folder)[ORDERS.name].union(returned.drop("request_id"))
    )
    ids = [order_id for (order_id,) in rows(written, "id")]
    assert len(set(ids)) == len(ids) and all(
        str(uuid.UUID(order_id)) == order_id for order_id in ids
    )


def test_order_requests_keep_supplied_id_or_get_stable_uuid(spark, awkward_dir):
    supplied_ids = dict(
        sql_rows(awkward_dir, "SELECT request_id, order_id FROM new_orders")
    )
    keyed = upkeep.keyed_order_requests(spark, awkward_dir)
    ids = dict(rows(keyed, "request_id", "id"))
    generated_ids = [
        ids[request] for request, order_id in supplied_ids.items() if order_id is None
    ]
    assert all(
        ids[request] == order_id
        for request, order_id in supplied_ids.items()
        if order_id is not None
    )
    assert (
        len({uuid.UUID(order_id) for order_id in generated_ids})
        == len(generated_ids)
        > 0
    )
    assert dict(rows(keyed.repartition(3), "request_id", "id")) == ids


def test_resumed_load_completes_tables_and_quarantines_rejected_rows(
    spark, awkward_dir, tmp_path
):
    source = dict(read_shop(spark, awkward_dir))
    prefix = make_unique_name("test") + "_"
    accounts = source[ACCOUNTS.name]
    source[ACCOUNTS.name] = accounts.union(accounts).union(
        accounts.filter("id = 3").withColumn("id", lit(500))
    )
    load_shop(
        spark,
        source | {ITEMS.name: source[ITEMS.name].limit(50)},
        str(tmp_path),
        prefix,
    )
    load = load_shop(spark, source, str(tmp_path), prefix)

    assert spark.table(prefix + ACCOUNTS.qualified_name).count() == accounts.count()
    assert rows(load.rejects.read(ACCOUNTS.name), "id", "reason") == [
        (500, "email: repeated")
    ]
    rejected = load.rejects.read(ITEMS.name)
    assert sorted_rows(
        load.tables[ITEMS.name].union(rejected.drop("reason"))
    ) == sorted_rows(source[ITEMS.name])
    assert {("order_id: no_parent",), ("product_id: no_parent",)} <= set(
        rows(rejected, "reason")
    )


def test_bucketed_orders_and_items_join_without_a_shuffle(
    spark, data_dir, tmp_path, capsys
):
    prefix = make_unique_name("test") + "_"
    for _ in range(2):
        loaded = load_shop(
            spark, read_shop(spark, data_dir), str(tmp_path), prefix, buckets=4
        ).tables
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mismatches = order_total_mismatches(loaded[ORDERS.name], loaded[ITEMS.name])
        mismatches.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted_rows(mismatches) == sorted_rows(
        shop_queries.order_total_mismatches(spark, data_dir)
    )
    with pytest.raises(ValueError, match="use a new target"):
        load_shop(
            spark,
            read_shop(spark, data_dir),
            str(tmp_path),
            make_unique_name("test"),
            buckets=8,
        )


def test_change_feed_matches_snapshot_diff(spark, folder, tmp_path):
    feed = sorted_rows(queries.change_request_feed(spark, folder, str(tmp_path)))
    expected = []
    for spec in (CATALOG, ACCOUNTS, REVIEWS):
        old = {row[0]: row for row in rows(read_shop(spark, folder)[spec.name])}
        new = {
            row[0]: row
            for row in rows(open_store(spark, str(tmp_path)).read(spec.name))
        }
        expected += [
            (spec.name, str(key), "inserted", None) for key in new.keys() - old.keys()
        ]
        expected += [
            (spec.name, str(key), "deleted", None) for key in old.keys() - new.keys()
        ]
        for key in old.keys() & new.keys():
            if changed := [
                name
                for name, before, after in zip(spec.columns, old[key], new[key])
                if before != after
            ]:
                expected.append((spec.name, str(key), "updated", ", ".join(changed)))
    assert feed == sorted(expected)
    assert {change for _, _, change, _ in feed} == {"inserted", "updated", "deleted"}


def test_shop_reports_overwrite_previous_output(
    spark, awkward_dir, empty_dir, tmp_path
):
    write_shop_reports(spark, read_shop(spark, empty_dir), str(tmp_path))
    written = write_shop_reports(spark, read_shop(spark, awkward_dir), str(tmp_path))
    for report in CONTROL_COLUMNS:
        assert sorted_rows(written.read(report)) == sorted_rows(
            getattr(shop_queries, report)(spark, awkward_dir)
        )


ORDER_ID = "abcdef00-0000-0000-0000-000000000001"

# The account and its password hash are synthetic test data.
SMALL_SHOP = {
    CATALOG.name: [(key, "mug", "", "mug", Decimal(9), 10) for key in (1, 2)],
    ACCOUNTS.name: [(1, "name", "1@shop.test", "hash", None, False)],
    REVIEWS.name: [(1, 1, 1, "fine", 5)],
    ORDERS.name: [(ORDER_ID, 1, None, None)],
    ITEMS.name: [(ORDER_ID, 1, 1, None)],
}


@pytest.fixture
def small_dir(tmp_path):
    return write_tables(tmp_path / "data", {name: [] for name in SCHEMAS} | SMALL_SHOP)


def test_batch_without_parent_deletes_skips_child_table_joins(
    spark, small_dir, tmp_path
):
    write_tables(
        tmp_path / "data",
        {"change_requests": [(1, None, "adjust_stock", 1, None, 5, None, None)]},
    )
    stored = read_shop(spark, small_dir)
    incoming = read_incoming(spark, small_dir)
    with recorded_plans() as plans:
        store = apply_batch(
            spark, stored, incoming, NOW, str(tmp_path / "shop"), [writes.adjust_stock]
        )
    assert sorted_rows(store.read(CATALOG.name), "id", "stock_quantity") == [
        (1, 15),
        (2, 10),
    ]
    assert not [plan for plan in plans if "order_id" in plan]


def test_batch_computes_new_row_ids_once(spark, small_dir, tmp_path):
    write_tables(
        tmp_path / "data",
        {"change_requests": [(1, None, "add_review", 1, 1, None, "good", 4)]},
    )
    stored = read_shop(spark, small_dir)
    incoming = read_incoming(spark, small_dir)
    with recorded_plans() as plans:
        store = apply_batch(
            spark,
            stored,
            incoming,
            NOW,
            str(tmp_path / "shop"),
            [writes.insert_reviews],
        )
    assert sorted_rows(store.read(REVIEWS.name), "id", "review") == [
        (1, "fine"),
        (2, "good"),
    ]
    assert sum("Window" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "name, record, problem",
    [
        (ITEMS.name, (ORDER_ID, 1, 2, None), "repeated"),
        (ITEMS.name, (ORDER_ID, 2, 0, None), "check_failed"),
        (ITEMS.name, ("lost", 2, 1, None), "no_parent"),
        (ACCOUNTS.name, (2, *SMALL_SHOP[ACCOUNTS.name][0][1:]), "repeated"),
    ],
)
def test_constraint_violation_in_appended_row_fails_batch(
    spark, small_dir, tmp_path, name, record, problem
):
    def append_unchecked(shop, incoming, batch_time):
        return writes.Change(spark.range(0), added={name: table(spark, name, [record])})

    with pytest.raises(ConstraintError, match=problem):
        apply_batch(
            spark,
            read_shop(spark, small_dir),
            {},
            NOW,
            str(tmp_path / "shop"),
            [append_unchecked],
        )


def test_load_shuffles_accepted_rows_only_to_deduplicate(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    write_tables(
        tmp_path / "data",
        {ITEMS.name: [*SMALL_SHOP[ITEMS.name], (ORDER_ID, 2, 3, None)]},
    )
    shuffled_tables = []
    append_rows = shop_load.append_rows
    prefix = make_unique_name("test") + "_"

    def record_and_append(name, accepted):
        accepted.explain()
        if "Exchange hashpartitioning" in capsys.readouterr().out:
            shuffled_tables.append(name)
        append_rows(name, accepted)

    monkeypatch.setattr(shop_load, "append_rows", record_and_append)
    loaded = load_shop(
        spark, read_shop(spark, small_dir), str(tmp_path / "shop"), prefix
    ).tables
    assert shuffled_tables == [prefix + ITEMS.qualified_name]
    assert {
        name: sorted_rows(stored) for name, stored in loaded.items()
    } == SMALL_SHOP | {ITEMS.name: [(ORDER_ID, 1, 1, None), (ORDER_ID, 2, 3, None)]}
