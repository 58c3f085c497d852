"""Exact item co-occurrence counts that avoid a full self-join of very large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, count_distinct, desc, lit

from flowmart.functions.lanes import explode_salts, hash_salt
from flowmart.functions.logic import present
from flowmart.functions.numbers import null_to_zero
from flowmart.operators.relational import (
    top_k_per_group,
    union_all,
    without_small_groups,
)
from flowmart.sources.workspace import materialize

PAIR_KEY = ("item_a", "item_b")


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = 64
) -> DataFrame:
    """Return pairs (`item_a` < `item_b`) that co-occur in at least `min_support` baskets, counted in `together`.

    `basket_items` has one row per `basket` and `item`. A basket is large if it has more than `tile_size` items.

    This is a prefix-filtered join. Infrequent items are dropped first, and each remaining item is
    excluded from its `min_support - 1` largest large baskets during candidate generation.
    A frequent pair is still generated from its smallest shared basket, and the excluded baskets are
    then checked for candidate pairs only. The remaining items of a large basket are self-joined in
    salted tiles, so that no join key has many more than `tile_size` items.
    """
    if min_support < 1:
        raise ValueError("min_together must be at least 1")
    basket_items = materialize(
        without_small_groups(basket_items, basket_items, ["item"], min_support)
    )
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_size)
    )
    with_size = basket_items.join(large_baskets, "basket", "left")
    large_basket_items = with_size.filter(present("size"))
    excluded = materialize(
        top_k_per_group(
            large_basket_items, ["item"], [desc("size"), "basket"], min_support - 1
        ).select("basket", "item")
    )
    candidates = materialize(
        _count_cooccurrences(
            with_size.join(excluded, ["basket", "item"], "left_anti"), tile_size
        )
    )

    def find_uncounted(excluded_col: str, other_col: str) -> DataFrame:
        return (
            candidates.join(
                excluded.withColumnRenamed("item", excluded_col), excluded_col
            )
            .join(
                large_basket_items.withColumnRenamed("item", other_col),
                ["basket", other_col],
                "left_semi",
            )
            .select(*PAIR_KEY, "basket")
        )

    uncounted = union_all(
        [find_uncounted("item_a", "item_b"), find_uncounted("item_b", "item_a")]
    )
    return (
        candidates.join(
            uncounted.groupBy(*PAIR_KEY).agg(count_distinct("basket").alias("missed")),
            list(PAIR_KEY),
            "left",
        )
        .select(*PAIR_KEY, (col("count") + null_to_zero("missed")).alias("together"))
        .filter(col("together") >= min_support)
    )


def _count_cooccurrences(basket_items: DataFrame, tile_size: int) -> DataFrame:
    num_tiles = coalesce(ceil(col("size") / tile_size), lit(1))
    salted = basket_items.select(
        "basket", "item", hash_salt("item", num_tiles), explode_salts(num_tiles)
    )
    left = salted.toDF("basket", "item_a", "tile_a", "tile_b")
    right = salted.toDF("basket", "item_b", "tile_b", "tile_a")
    pairs = left.join(right, ["basket", "tile_a", "tile_b"]).filter(
        col("item_a") < col("item_b")
    )
    return pairs.groupBy(*PAIR_KEY).count()
