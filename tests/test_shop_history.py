"""Replay a small shop's transaction history with the library's operators, starting from empty tables.

The expected reports were calculated by hand. Names, emails, hashes and order ids are synthetic
placeholders and do not affect any metric.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from flowmart.operators.changes import insert, update
from flowmart.operators.constraints import audit
from flowmart.shop import reports
from flowmart.shop.orders import place_orders
from flowmart.shop.schema import ACCOUNTS, CATALOG, ITEMS, ORDERS, REVIEWS, TABLE_SPECS
from flowmart.sources.tables import literal_table
from flowmart.sources.workspace import materialize
from tests.support import rows, sorted_rows, table

T1, T2, T3 = (datetime(2025, 1, day) for day in (1, 2, 3))


def order_id(number):
    return f"{number:08d}-0000-0000-0000-000000000000"


def floats_to_decimals(*records):
    return [
        tuple(
            Decimal(str(value)) if isinstance(value, float) else value for value in row
        )
        for row in records
    ]


def test_replayed_history_produces_expected_reports(spark):
    shop = {spec.name: table(spark, spec.name, []) for spec in TABLE_SPECS}

    def insert_rows(spec, columns, *records, at=T1):
        schema = ", ".join(
            ["step int", *(f"{name} {spec.columns[name]}" for name in columns.split())]
        )
        new_rows = literal_table(
            spark,
            [
                (step, *record)
                for step, record in enumerate(floats_to_decimals(*records))
            ],
            schema,
        )
        inserted = insert(shop, spec, new_rows, "step", at).added.drop("step")
        shop[spec.name] = materialize(shop[spec.name].unionByName(inserted))

    def adjust_stock(product_ids, delta):
        assignments = {"stock_quantity": col("stock_quantity") + delta}
        shop[CATALOG.name] = update(
            shop[CATALOG.name], col("id").isin(product_ids), assignments
        )

    insert_rows(
        CATALOG,
        "name description category price stock_quantity",
        ("product 1", "", "coffee", 14.99, 50),
        ("product 2", "", "coffee", 16.99, 40),
        ("product 3", "", "coffee", 13.99, 30),
        ("product 4", "", "mug", 9.99, 100),
        ("product 5", "", "t-shirt", 19.99, 25),
    )
    insert_rows(
        ACCOUNTS,
        "name email passwd_hash",
        *((f"customer {n}", f"{n}@shop.test", "hash") for n in (1, 2, 3)),
    )
    insert_rows(REVIEWS, "product_id customer_id review rank", (4, 1, "", 5))
    shop[ACCOUNTS.name] = update(
        shop[ACCOUNTS.name], col("id") == 1, {"deleted": lit(True)}
    )
    adjust_stock([1], 100)
    adjust_stock([1, 3], 50)

    incoming = {
        "new_orders": floats_to_decimals(
            (1, None, None, 2, 26.98), (2, None, order_id(1), 2, 26.98)
        ),
        "new_order_items": floats_to_decimals((1, 2, 1, 1, 16.99), (2, 2, 4, 1, 9.99)),
    }
    result = place_orders(
        shop,
        {name: table(spark, name, records) for name, records in incoming.items()},
        T1,
    )
    shop |= {
        name: shop[name].unionByName(added) for name, added in result.added.items()
    } | dict(result.replaced)

    insert_rows(
        ORDERS,
        "id customer_id total_amount",
        (order_id(2), 1, 14.99),
        (order_id(3), 1, 29.98),
        at=T2,
    )
    insert_rows(
        ORDERS,
        "id customer_id total_amount",
        (order_id(4), 3, 19.99),
        (order_id(5), 3, 33.97),
        at=T3,
    )
    lines = [
        (2, 1, 1, 14.99),
        (3, 2, 1, 16.99),
        (3, 3, 1, 13.99),
        (4, 5, 1, 19.99),
        (5, 3, 1, 13.99),
        (5, 4, 2, 9.99),
    ]
    insert_rows(
        ITEMS,
        "order_id product_id quantity price",
        *((order_id(number), *rest) for number, *rest in lines),
    )
    adjust_stock([1], -1)

    catalog, accounts, _, orders, items = (shop[spec.name] for spec in TABLE_SPECS)
    assert audit(shop, TABLE_SPECS).isEmpty()
    assert sorted_rows(catalog, "id", "stock_quantity") == [
        (1, 198),
        (2, 40),
        (3, 80),
        (4, 99),
        (5, 25),
    ]
    assert rows(
        reports.top_customers(accounts, orders).drop("name")
    ) == floats_to_decimals((1, 2, 44.97), (2, 2, 53.96), (3, 2, 53.96))
    assert rows(
        reports.order_details(orders, accounts, items, catalog), "line_total"
    ) == floats_to_decimals(
        *zip([19.99, 13.99, 19.98, 14.99, 16.99, 13.99, 16.99, 9.99])
    )
    assert rows(reports.category_revenue(orders, items, catalog)) == floats_to_decimals(
        ("coffee", 4, 5, 76.95), ("mug", 2, 3, 29.97), ("t-shirt", 1, 1, 19.99)
    )
    assert rows(
        reports.customer_summary(accounts, orders).drop("email")
    ) == floats_to_decimals(("customer 2", 2, 53.96, T1), ("customer 3", 2, 53.96, T3))
    assert reports.customers_without_orders(accounts, orders).isEmpty()
    assert rows(reports.product_popularity(catalog, items), "name", "total_sold") == [
        (f"product {number}", sold)
        for number, sold in [(4, 3), (1, 2), (3, 2), (5, 1), (2, 1)]
    ]
