"""Sales, customer and product analytics beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    months_between,
    try_divide,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from flowmart.functions.logic import present
from flowmart.functions.numbers import null_to_zero, int_divide, total
from flowmart.functions.times import DAY, utc_day, utc_month
from flowmart.operators.baskets import frequent_pairs
from flowmart.operators.ordered import lower_median, with_running_aggregates
from flowmart.operators.relational import lookup_join, global_aggregate
from flowmart.shop.reports import (
    compute_category_sales,
    compute_customer_totals,
    units_sold,
)
from flowmart.sources.workspace import materialize


def purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Enrich each item with its order's `customer_id` and `order_date`."""
    return items.join(
        orders.select(col("id").alias("order_id"), "customer_id", "order_date"),
        "order_id",
    )


def monthly_category_revenue(
    orders: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute revenue by category and UTC month, with a running total and month-over-month change."""
    monthly_sales = (
        compute_category_sales(orders.filter(present("order_date")), items, catalog)
        .groupBy("category", _order_month().alias("month"))
        .agg(
            count("*").alias("order_count"),
            total("units").alias("units"),
            total("revenue").alias("revenue"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("month")
    is_consecutive_month = lag("month").over(category_window) == add_months("month", -1)
    metrics = {
        "revenue": col("revenue"),
        "running_revenue": F.sum("revenue").over(category_window),
        "revenue_change": when(
            is_consecutive_month, col("revenue") - lag("revenue").over(category_window)
        ),
    }
    return monthly_sales.withColumns(
        {name: metric.cast("decimal(38,2)") for name, metric in metrics.items()}
    )


def product_scorecard(
    catalog: DataFrame, reviews: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Summarize ratings and sales per product. A review is verified if its author ever bought the product."""
    join_keys = ["product_id", "customer_id"]
    verified_purchases = (
        purchases(orders, items)
        .select(*join_keys)
        .distinct()
        .withColumn("verified", lit(True))
    )
    verified_count, verified_rank_sum = (
        F.sum(when(col("verified"), col(name))) for name in ("reviews", "ranks")
    )
    ratings = (
        reviews.groupBy(*join_keys)
        .agg(count("*").alias("reviews"), F.sum("rank").alias("ranks"))
        .join(verified_purchases, join_keys, "left")
        .groupBy(col("product_id").alias("id"))
        .agg(
            F.sum("reviews").alias("review_count"),
            (F.sum("ranks") / F.sum("reviews")).alias("avg_rank"),
            verified_count.alias("verified_count"),
            (verified_rank_sum / verified_count).alias("verified_avg_rank"),
        )
    )
    return (
        catalog.select("id", "name")
        .join(ratings, "id", "left")
        .join(
            units_sold(items).withColumnRenamed("total_sold", "units_sold"),
            "id",
            "left",
        )
        .fillna(0, ["review_count", "verified_count", "units_sold"])
    )


def products_bought_together(items: DataFrame, min_support_count: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_support_count` orders, with confidence and lift."""
    basket_items = items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    support = basket_items.groupBy("item").count()
    pair_count = col("together")
    basket_count = global_aggregate(basket_items, count_distinct("basket"))
    return (
        frequent_pairs(basket_items, min_support_count)
        .transform(lookup_join, support.toDF("item_a", "baskets_a"), ["item_a"])
        .transform(lookup_join, support.toDF("item_b", "baskets_b"), ["item_b"])
        .select(
            col("item_a").alias("product_a"),
            col("item_b").alias("product_b"),
            pair_count,
            (pair_count / col("baskets_a")).alias("confidence_a"),
            (pair_count / col("baskets_b")).alias("confidence_b"),
            (
                pair_count.cast("double")
                * basket_count
                / (col("baskets_a").cast("double") * col("baskets_b"))
            ).alias("lift"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month.

    Each window partition has one row per month for a customer or cohort, so the number of months bounds its size.
    """
    months_since = months_between("month", "cohort_month").cast("int")
    active_customers = col("active_customers")
    # Every customer is active in their cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max(active_customers).over(Window.partitionBy("cohort_month"))
    return (
        orders.filter(present("customer_id", "order_date"))
        .groupBy("customer_id", _order_month().alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            total("revenue").cast("decimal(20,2)").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            active_customers,
            (active_customers / cohort_size).alias("retention"),
            "revenue",
        )
    )


def customer_value_ranking(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank active, paying customers by lifetime value, with position, decile and running total."""
    lifetime_values = materialize(
        accounts.filter(~col("deleted"))
        .join(compute_customer_totals(orders.filter(present("total_amount"))), "id")
        .select("id", "lifetime_value")
    )
    running_sum_inputs = {"position": lit(1), "running_value": col("lifetime_value")}
    decile = 1 + int_divide(
        10 * (col("position") - 1), global_aggregate(lifetime_values, count("*"))
    )
    return with_running_aggregates(
        lifetime_values, [], [desc("lifetime_value"), "id"], running_sum_inputs
    ).select(
        "id",
        "lifetime_value",
        "position",
        decile.cast("int").alias("decile"),
        col("running_value").cast("decimal(30,2)"),
    )


def stock_cover(
    catalog: DataFrame, orders: DataFrame, items: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compute days of stock cover per product from its sales rate over the `lookback_days` up to the latest order."""
    order_age_micros = global_aggregate(
        orders, unix_micros(F.max("order_date"))
    ) - unix_micros("order_date")
    sales = (
        purchases(orders, items)
        .withColumn(
            "recent_units",
            when(order_age_micros < lookback_days * DAY * 1_000_000, col("quantity")),
        )
        .groupBy(col("product_id").alias("id"))
        .agg(
            F.sum("recent_units").alias("recent_units"),
            F.max("order_date").alias("last_sold_at"),
        )
    )
    return catalog.join(sales, "id", "left").select(
        "id",
        "stock_quantity",
        null_to_zero("recent_units").alias("recent_units"),
        try_divide(
            col("stock_quantity").cast("double") * lookback_days, "recent_units"
        ).alias("days_of_cover"),
        "last_sold_at",
    )


def sale_price_deviations(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each product's sale prices with its catalog price."""
    sales_by_price = materialize(
        items.filter(present("price"))
        .groupBy("product_id", "price")
        .agg(count("*").alias("items"), F.sum("quantity").alias("units"))
        .join(
            catalog.select(
                col("id").alias("product_id"), col("price").alias("list_price")
            ),
            "product_id",
        )
    )
    markup = col("price") - col("list_price")
    deviations = sales_by_price.groupBy("product_id").agg(
        F.max("list_price").alias("list_price"),
        F.sum("items").alias("priced_items"),
        total(when(markup < 0, col("items"))).alias("below_list"),
        total(when(markup > 0, col("items"))).alias("above_list"),
        total(col("units") * markup).cast("decimal(32,2)").alias("revenue_gap"),
    )
    medians = lower_median(
        sales_by_price, ["product_id"], "price", "items"
    ).withColumnRenamed("median", "median_price")
    return deviations.join(medians, "product_id").select(
        "product_id",
        "list_price",
        "priced_items",
        "below_list",
        "above_list",
        "median_price",
        "revenue_gap",
    )


def approx_rolling_buyers(
    orders: DataFrame,
    items: DataFrame,
    catalog: DataFrame,
    lookback_days: int = 30,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct buyers per category over the trailing `lookback_days` using daily HyperLogLog sketches.

    A sketch has 2 ** `precision` registers; the default gives a standard error of about 0.8%.
    """
    daily_sketches = (
        purchases(orders.filter(present("customer_id", "order_date")), items)
        .join(catalog.select(col("id").alias("product_id"), "category"), "product_id")
        .groupBy("category", utc_day(unix_seconds("order_date")).alias("day"))
        .agg(hll_sketch_agg("customer_id", precision).alias("buyers"))
    )
    rolling_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - lookback_days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("buyers").over(rolling_window))
    return daily_sketches.select("category", "day", estimate.alias("approx_buyers"))


def _order_month() -> Column:
    return utc_month(unix_seconds("order_date"))
