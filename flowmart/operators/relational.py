"""Joins, unions, global aggregates and top-k queries with a defined sort order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    desc_nulls_first,
    row_number,
    xxhash64,
)

from flowmart.functions.lanes import explode_salts, hash_salt
from flowmart.sources.workspace import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if the join has its own
    shuffles. A plain join shares them with an adjacent aggregation or join on the same columns, which
    leaves the hot key in one task. A null-safe join is partitioned differently, which prevents that sharing.
    """
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: tuple[str, str],
    tile_rows: int,
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides.

    AQE detects skew by input size, so it leaves a join of 10,000 by 10,000 small rows in one task. Here each
    side of a key is salted into buckets of about `tile_rows` rows by hashing its column in `salt_by`, and each
    pair of buckets (a tile) is a separate join key. A key with few rows has one bucket and is not replicated.
    """
    left = materialize(left)
    right = materialize(right)

    def count_buckets(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / tile_rows).alias(output_column))

    bucket_counts = materialize(
        count_buckets(left, "_left").join(count_buckets(right, "_right"), list(keys))
    )
    salted_keys = [*keys, "_left", "_right"]
    # An explicit partition count stops AQE from coalescing small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(
        df: DataFrame, column: str, own_salt: str, other_salt: str
    ) -> DataFrame:
        salts = {
            own_salt: hash_salt(column, col(own_salt)),
            other_salt: explode_salts(col(other_salt)),
        }
        return (
            df.join(bucket_counts, list(keys))
            .withColumns(salts)
            .repartition(num_partitions, *salted_keys)
        )

    joined = add_salts(left, salt_by[0], "_left", "_right").join(
        add_salts(right, salt_by[1], "_right", "_left"), salted_keys
    )
    return joined.drop("_left", "_right")


def broadcast_if_small(narrow_df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Materialize a table of a few fixed-width columns, adding a broadcast hint if it has at most `max_rows` rows.

    This avoids shuffling wide rows, such as full texts, on the other side of a join. Larger tables get no hint.
    """
    materialized = materialize(narrow_df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def without_small_groups(
    summary: DataFrame, rows: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Prefilter `summary`, an aggregate of `rows`, to drop groups smaller than `min_rows` before an expensive step.

    Only key hashes are counted, so a hash collision can retain a small group. If the large
    groups are few enough to broadcast, Spark filters out the others before aggregating them.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    frequent_hashes = materialize(
        rows.groupBy(key_hash).count().filter(col("count") >= min_rows).drop("count")
    )
    return lookup_join(
        summary.select("*", key_hash), frequent_hashes, ["_hash"], "left_semi"
    ).drop("_hash")


def drop_duplicates_by_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate materialized rows like `dropDuplicates`, trading extra scans for a smaller shuffle.

    Key hashes are counted first, and only rows that share a hash are compared by key. If
    those hashes are few enough to broadcast, all other rows keep their partitioning and order.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    duplicate_hashes = materialize(
        rows.groupBy(key_hash).count().filter(col("count") > 1).drop("count")
    )
    if duplicate_hashes.isEmpty():
        return rows
    unique_rows, possible_duplicates = (
        lookup_join(rows.select("*", key_hash), duplicate_hashes, ["_hash"], how)
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(possible_duplicates.dropDuplicates(list(keys))).drop(
        "_hash"
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery that can be used with any DataFrame."""
    return df.agg(aggregate).scalar()


def ranking_order(rank_by: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Return the report sort order: `rank_by` descending (nulls first), then `tie_breakers` ascending (nulls last)."""
    return [desc_nulls_first(rank_by), *map(asc_nulls_last, tie_breakers)]


def top_k(
    df: DataFrame, rank_by: str, tie_breakers: Sequence[str], k: int | None
) -> DataFrame:
    """Sort by `ranking_order` and return the first `k` rows, or all rows if `k` is None."""
    ordered = df.orderBy(ranking_order(rank_by, tie_breakers))
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based `position`.

    Spark also applies a limit on `row_number` before the shuffle, so each task sends at most `k`
    rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
