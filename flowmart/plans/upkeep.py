"""Small maintenance jobs for the shop in a data folder, and dry runs of individual batch steps.

The data folder is never modified. Any output is written under `target` or in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowmart.operators.changes import (
    assign_serial_ids,
    insert,
    skip_conflicts,
    update,
    with_defaults,
)
from flowmart.plans.queries import BATCH_TIME
from flowmart.shop.incoming import (
    new_orders,
    get_new_reviews,
    deduplicate_incoming,
    read_incoming,
)
from flowmart.shop.schema import ACCOUNTS, CATALOG, ORDERS, REVIEWS, read_shop
from flowmart.sources.catalog import append_rows, create_table
from flowmart.sources.tables import read_table
from flowmart.sources.workspace import make_unique_path, make_unique_name, materialize


def register_accounts(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Register the stored accounts as an external table and read it from the catalog."""
    table = table or f"{make_unique_name('shop')}_{ACCOUNTS.qualified_name}"
    schema = read_table(spark, data_dir, ACCOUNTS.name).schema
    create_table(
        spark,
        table,
        schema,
        f"{data_dir}/{ACCOUNTS.name}.parquet",
        make_unique_path(spark, "namespace"),
    )
    return spark.table(table)


def archive_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append unarchived reviews to an archive table so that they survive cascading deletes, and return the table."""
    target = target or make_unique_path(spark, "archive")
    table = f"{make_unique_name('archive')}.reviews"
    reviews = read_table(spark, data_dir, REVIEWS.name)
    create_table(spark, table, reviews.schema, f"{target}/reviews", target)
    # Compare entire rows because a deleted review's id may be reused.
    append_rows(table, reviews.subtract(spark.table(table)))
    return spark.table(table)


def restock_sold_out(spark: SparkSession, data_dir: str, units: int = 25) -> DataFrame:
    """Preview the product catalog after adding `units` to the stock of every sold-out product."""
    stock = col("stock_quantity")
    return update(
        read_table(spark, data_dir, CATALOG.name),
        stock == 0,
        {"stock_quantity": stock + units},
    )


def announce_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the product catalog with the new products listed ahead of delivery, using the default stock."""
    shop = read_shop(spark, data_dir)
    new_products_df = deduplicate_incoming(
        read_incoming(spark, data_dir), "new_products"
    ).drop("stock_quantity")
    inserted_df = insert(shop, CATALOG, new_products_df, "request_id", BATCH_TIME).added
    return shop[CATALOG.name].unionByName(inserted_df.drop("request_id"))


def sign_up_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sign-up's result: its new `id` and `created_at`, or its rejection `reason`."""
    sign_ups_df = deduplicate_incoming(read_incoming(spark, data_dir), "new_accounts")
    inserted_df, rejected_df = insert(
        read_shop(spark, data_dir), ACCOUNTS, sign_ups_df, "request_id", BATCH_TIME
    )
    return inserted_df.select("request_id", "id", "created_at").unionByName(
        rejected_df, allowMissingColumns=True
    )


def unclaimed_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign-ups, valid or not, whose email is not used by an existing account or an earlier sign-up."""
    sign_ups_df = deduplicate_incoming(
        read_incoming(spark, data_dir), "new_accounts"
    ).select("request_id", "email")
    return skip_conflicts(
        read_table(spark, data_dir, ACCOUNTS.name), sign_ups_df, ["email"], "request_id"
    )


def stamped_sign_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sign-ups with column defaults applied: a shared creation timestamp and `deleted` set to false."""
    sign_ups_df = deduplicate_incoming(
        read_incoming(spark, data_dir), "new_accounts"
    ).drop("passwd_hash")
    return with_defaults(sign_ups_df, ACCOUNTS, BATCH_TIME)


def keyed_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order requests with any null `id` set to a random UUID, materialized to be stable across reads."""
    return materialize(
        with_defaults(
            new_orders(read_incoming(spark, data_dir)),
            ORDERS,
            BATCH_TIME,
            for_null=["id"],
        )
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incoming reviews, unvalidated, with serial ids that follow the existing ones in request order."""
    new_reviews_df = get_new_reviews(read_incoming(spark, data_dir))
    return assign_serial_ids(
        read_table(spark, data_dir, REVIEWS.name), new_reviews_df, "request_id"
    )
