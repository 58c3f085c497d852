"""Segment-based product recommendations using customer embeddings and k-means.

Customer embeddings are initialized randomly and smoothed over the customer-product graph: each
iteration averages customer vectors into product vectors and back, so customers with similar purchases
get similar embeddings. K-means clusters them into segments, and products are ranked by popularity
within each segment. All purchases are used, and the cost is linear in their number because no
pairwise product or customer similarities are computed.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    signum,
    xxhash64,
)

from flowmart.functions.logic import present
from flowmart.functions.numbers import null_to_zero
from flowmart.operators.ordered import with_row_number
from flowmart.operators.relational import lookup_join, top_k_per_group
from flowmart.shop.insights import purchases
from flowmart.sources.workspace import materialize, materialize_next_state

PURCHASE = ["customer_id", "product_id"]

_EMBEDDING_COLUMNS = [f"taste_{index}" for index in range(16)]
_RANKS_PER_ROW = 1024


def first_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the earliest order date (`bought_at`) per `customer_id` and `product_id`, ignoring undated orders."""
    dated_purchases = purchases(
        orders.filter(present("customer_id", "order_date")), items
    )
    return dated_purchases.groupBy(PURCHASE).agg(F.min("order_date").alias("bought_at"))


def recommend(
    history: DataFrame, k: int = 10, num_segments: int = 8, iterations: int = 5
) -> DataFrame:
    """Recommend the top `k` products that each customer in `history` has not bought, ranked by `position`.

    `history` is the output of `first_purchases`. Its products are ranked by buyer count within the
    customer's segment, then by overall buyer count, then by ascending product ID.
    """
    history = history.select(PURCHASE)
    assignments = customer_segments(history, num_segments, iterations)
    segment_counts = (
        history.join(assignments, "customer_id")
        .groupBy("segment", "product_id")
        .count()
    )
    popularity = (
        history.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .withColumn("segment", explode(sequence(lit(0), lit(num_segments - 1))))
        .join(segment_counts, ["segment", "product_id"], "left")
    )
    ranked = with_row_number(
        popularity,
        [desc(null_to_zero("count")), desc("buyers"), "product_id"],
        "rank",
        keys=["segment"],
    )

    # For a customer with n purchases, the top k + n products include at least k they have not bought.
    start_rank = col("first")
    max_rank = col("purchases") + k
    candidates = (
        assignments.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .withColumn(
            "rank",
            explode(
                sequence(start_rank, least(start_rank + _RANKS_PER_ROW - 1, max_rank))
            ),
        )
        .join(ranked, ["segment", "rank"])
        .join(history, PURCHASE, "left_anti")
    )
    return top_k_per_group(candidates, ["customer_id"], ["rank"], k).select(
        "customer_id", "position", "product_id"
    )


def customer_segments(
    history: DataFrame, num_segments: int, iterations: int
) -> DataFrame:
    """Cluster customers and return each `customer_id` with its `purchases` count and zero-based `segment`."""
    initial_embedding = (
        signum(xxhash64("customer_id", lit(name))).alias(name)
        for name in _EMBEDDING_COLUMNS
    )
    customers = history.groupBy("customer_id").agg(
        count("*").alias("purchases"), *initial_embedding
    )
    for _ in range(iterations):
        customers = materialize_next_state(
            customers, _smooth_embeddings(_normalize_embeddings(customers), history)
        )
    features = _normalize_embeddings(customers).select(
        "customer_id",
        "purchases",
        array_to_vector(array(_EMBEDDING_COLUMNS)).alias("features"),
    )
    if customers.isEmpty():
        return features.drop("features").withColumn("segment", lit(0))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, maxIter=15, seed=0, solver="row", predictionCol="segment"
    ).fit(features)
    return materialize(model.transform(features).drop("features"))


def hit_rate(
    recommendations: DataFrame, history: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Count the `customers` in both `history` and `holdout`, and the fraction who bought a recommended product."""
    recommended_pairs = recommendations.select(*PURCHASE, lit(1).alias("offered"))
    return (
        holdout.join(recommended_pairs, PURCHASE, "left")
        .groupBy("customer_id")
        .agg((count("offered") > 0).cast("int").alias("hit"))
        .join(history.select("customer_id").distinct(), "customer_id", "left_semi")
        .agg(count("*").alias("customers"), avg("hit").alias("hit_rate"))
    )


def _smooth_embeddings(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Propagate embeddings via products, weighting customers by 1 / purchases and shrinking rare products toward 0."""
    weight = 1 / col("purchases")
    weighted_means = (
        (F.sum(weight * col(name)) / (F.sum(weight) + 1)).alias(name)
        for name in _EMBEDDING_COLUMNS
    )
    products = (
        history.join(customers, "customer_id")
        .groupBy("product_id")
        .agg(*weighted_means)
    )
    by_customer = lookup_join(history, products, ["product_id"]).groupBy("customer_id")
    return by_customer.agg(
        count("*").alias("purchases"),
        *(F.sum(name).alias(name) for name in _EMBEDDING_COLUMNS),
    )


def _normalize_embeddings(customers: DataFrame) -> DataFrame:
    """L2-normalize, mean-center and renormalize embeddings so that their common component does not dominate."""
    l2_norm = f"(sqrt({' + '.join(f'{name} * {name}' for name in _EMBEDDING_COLUMNS)}) + 1e-12)"
    normalize_exprs = [
        "customer_id",
        "purchases",
        *(f"{name} / {l2_norm} AS {name}" for name in _EMBEDDING_COLUMNS),
    ]
    means = (
        customers.selectExpr(*normalize_exprs)
        .groupBy()
        .avg(*_EMBEDDING_COLUMNS)
        .first()
    )
    centered = {
        name: col(name) - (mean or 0.0) for name, mean in zip(_EMBEDDING_COLUMNS, means)
    }
    return (
        customers.selectExpr(*normalize_exprs)
        .withColumns(centered)
        .selectExpr(*normalize_exprs)
    )
