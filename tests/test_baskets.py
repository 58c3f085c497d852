import random
from collections import Counter
from itertools import combinations

import pytest

from flowmart.operators.baskets import frequent_pairs
from flowmart.sources.tables import literal_table
from tests.support import sorted_rows


@pytest.mark.parametrize(
    "min_together, tile_size", [(1, 4), (2, 4), (3, 1), (3, 6), (5, 100)]
)
def test_frequent_pairs_match_brute_force_counts(spark, min_together, tile_size):
    rng = random.Random(min_together)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 5, 12, 12, 35]))
        for _ in range(40)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_together
    )

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = literal_table(spark, basket_items, "basket int, item int")
    assert sorted_rows(frequent_pairs(df, min_together, tile_size)) == expected


def test_counts_large_baskets_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_basket_df = literal_table(
        spark, [(2, 7), (2, 9), (2, -1)], "basket bigint, item bigint"
    )
    assert sorted_rows(frequent_pairs(large_baskets_df.union(small_basket_df), 3)) == [
        (7, 9, 3)
    ]
