"""Tests for table constraints and DML operators. All names, emails and hashes are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from flowmart.operators.changes import (
    delete,
    insert,
    skip_conflicts,
    update,
    update_from,
)
from flowmart.operators.constraints import (
    ConstraintError,
    audit,
    require_no_new_violations,
)
from flowmart.shop.schema import ACCOUNTS, CATALOG, ITEMS, ORDERS, REVIEWS, TABLE_SPECS
from flowmart.sources.tables import literal_table
from tests.support import rows, sorted_rows, table

NOW = datetime(2025, 2, 3, 4, 5)
ORDER_ID = "abcdef00-0000-0000-0000-000000000001"


@pytest.fixture
def shop(spark):
    records = {
        CATALOG.name: [
            (row_id, "tin", "", "coffee", Decimal(5), 3) for row_id in (1, 2, 7)
        ],
        ACCOUNTS.name: [
            (row_id, "name", f"{row_id}@shop.test", "hash", None, False)
            for row_id in (1, 2)
        ],
        REVIEWS.name: [
            (1, 1, 1, "", 5),
            (2, 2, 1, "", 5),
            (3, 2, 2, "", 5),
            (4, 7, 2, "", 5),
        ],
        ORDERS.name: [(ORDER_ID, 1, None, None)],
        ITEMS.name: [(ORDER_ID, 1, None, None)],
    }
    return {name: table(spark, name, data) for name, data in records.items()}


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, shop):
    schema = "step int, name string, email string, passwd_hash string, deleted boolean"
    account_df = literal_table(
        spark, [(1, "name", "new@shop.test", "hash", None)], schema
    )
    for input_df, expected_deleted in (
        (account_df, None),
        (account_df.drop("deleted"), False),
    ):
        inserted_df = insert(shop, ACCOUNTS, input_df, "step", NOW).added
        assert rows(inserted_df, "id", "created_at", "deleted") == [
            (3, NOW, expected_deleted)
        ]
    inserted_df, rejected_df = insert(
        shop, ACCOUNTS, account_df.drop("name"), "step", NOW
    )
    assert (rows(inserted_df), rows(rejected_df)) == ([], [(1, "name: null")])


def test_rejected_row_lists_all_constraint_violations(spark, shop):
    schema = "step int, product_id bigint, customer_id bigint, review string, rank int"
    reviews_df = literal_table(
        spark, [(1, 99, None, "", 40_000), (3, 7, 1, "b", 1), (2, 7, 1, "a", 5)], schema
    )
    inserted_df, rejected_df = insert(shop, REVIEWS, reviews_df, "step", NOW)
    assert sorted_rows(inserted_df, "id", "review") == [(5, "a"), (6, "b")]
    assert rows(rejected_df) == [
        (
            1,
            "customer_id: null, rank: overflow, rank: check_failed, product_id: no_parent",
        )
    ]


def test_uuid_key_conflicts_are_case_insensitive(spark, shop):
    new_id = ORDER_ID.replace("1", "2")
    orders_df = literal_table(
        spark,
        [(1, ORDER_ID.upper()), (2, new_id.upper()), (3, new_id)],
        "step int, id string",
    )
    inserted_df, rejected_df = insert(shop, ORDERS, orders_df, "step", NOW)
    assert rows(inserted_df) == [(new_id, None, NOW, None, 2)]
    assert sorted_rows(rejected_df) == [(1, "key_taken"), (3, "key_taken")]


def test_skip_conflicts_drops_duplicate_keys_and_keeps_null_keys(spark):
    existing_df = literal_table(spark, [("old",), (None,)], "key string")
    new_df = literal_table(
        spark,
        [(4, "new"), (2, "new"), (1, "old"), (3, None), (5, None)],
        "step int, key string",
    )
    assert sorted_rows(skip_conflicts(existing_df, new_df, ["key"], "step")) == [
        (2, "new"),
        (3, None),
        (5, None),
    ]


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = literal_table(
        spark, [(1, 1, 2), (2, 4, 3), (3, None, 5)], "id int, a int, b int"
    )
    swapped_df = update(df, col("a") > col("b"), {"a": col("b"), "b": col("a")})
    assert rows(swapped_df) == [(1, 1, 2), (2, 3, 4), (3, None, 5)]
    updates_df = literal_table(spark, [(1, None), (3, 0), (9, 0)], "id int, b int")
    assert sorted_rows(update_from(df, updates_df)) == [
        (1, 1, None),
        (2, 4, 3),
        (3, None, 0),
    ]


def test_delete_cascades_to_reviews_and_is_restricted_by_orders(spark, shop):
    ids_df = literal_table(spark, [(1,), (2,), (2,), (5,), (None,)], "id bigint")
    result = delete(shop, TABLE_SPECS, {CATALOG.name: ids_df, ACCOUNTS.name: ids_df})
    expected_outcomes = [(1, "refused"), (2, "deleted"), (5, "not_found")]
    assert sorted_rows(result.outcomes) == [
        *(
            (name, *outcome)
            for name in (ACCOUNTS.name, CATALOG.name)
            for outcome in expected_outcomes
        ),
        *((REVIEWS.name, review_id, "cascaded") for review_id in (2, 3, 4)),
    ]
    assert {name: sorted_rows(df, "id") for name, df in result.tables.items()} == {
        CATALOG.name: [(1,), (7,)],
        ACCOUNTS.name: [(1,)],
        REVIEWS.name: [(1,)],
    }
    assert audit(shop | result.tables, TABLE_SPECS).isEmpty()


def test_audit_detects_each_violation_type_and_only_new_violations_raise(spark, shop):
    invalid_rows = {
        CATALOG.name: [(7, "x" * 101, None, "coffee", Decimal(0), 0)],
        ACCOUNTS.name: [(3, "name", "1@shop.test", "hash", None, None)],
        ORDERS.name: [("no uuid", None, None, None)],
        ITEMS.name: [("lost", 1, 1, None), ("no uuid", 1, 1, None)],
    }
    invalid_shop = shop | {
        name: shop[name].union(table(spark, name, data))
        for name, data in invalid_rows.items()
    }
    assert sorted_rows(audit(invalid_shop, TABLE_SPECS)) == [
        (ACCOUNTS.name, "1@shop.test", "email", "repeated"),
        (ITEMS.name, "lost/1", "order_id", "no_parent"),
        (CATALOG.name, "7", "description", "null"),
        (CATALOG.name, "7", "id", "repeated"),
        (CATALOG.name, "7", "name", "too_long"),
        (CATALOG.name, "7", "price", "check_failed"),
        (ORDERS.name, "no uuid", "id", "not_uuid"),
    ]
    require_no_new_violations(invalid_shop, invalid_shop, TABLE_SPECS)
    with pytest.raises(ConstraintError):
        require_no_new_violations(shop, invalid_shop, TABLE_SPECS)
