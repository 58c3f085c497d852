"""Order-dependent calculations that avoid processing a large group in a single task.

A window partitioned by a key sorts all rows of that key in a single task. Here rows are range
partitioned by key and sort order instead, which splits a large group into consecutive blocks. Windows run
within a block, and only one summary row per block is carried across block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from flowmart.functions.numbers import null_to_zero
from flowmart.operators.relational import lookup_join
from flowmart.sources.workspace import materialize

BLOCK_COLUMN = "_block"

SortOrder = Sequence[Column | str]


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range partition by `keys` and `order_by` into similarly sized blocks, numbered in order in `BLOCK_COLUMN`.

    Tied rows go to the same block, so aggregate them first. Block boundaries are sampled, so `materialize`
    the result before using it more than once.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )


def block_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    """Return a window over the rows of one group within one block."""
    return Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(*order_by)


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the summaries of a group's preceding blocks (at most one row per shuffle partition)."""
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named running sums and minima, computed up to and including the current row.

    Aggregates are computed per group of `keys`, or globally if `keys` is empty. Nulls are ignored, and a sum
    with no values is 0.
    """
    if not keys:
        return with_running_aggregates(
            df.withColumn("_all", lit(0)), ["_all"], order_by, sums, minima
        ).drop("_all")
    return with_running_aggregates_over_blocks(
        materialize(assign_range_blocks(df, keys, order_by)),
        keys,
        order_by,
        sums,
        minima,
    ).drop(BLOCK_COLUMN)


def with_running_aggregates_over_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like `with_running_aggregates`, but for the materialized output of `assign_range_blocks`.

    The blocks must use the same keys and sort order. `BLOCK_COLUMN` is retained.
    """
    minima = minima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.min, value) for name, value in minima.items()}

    preceding_window = preceding_blocks_window(keys)
    carry = struct(
        *(
            agg_func(name).over(preceding_window).alias(name)
            for name, (agg_func, _) in aggregates.items()
        )
    )
    # Only a block's first group can continue from an earlier block, so this has at most one row per block.
    prefix_aggregates = (
        blocks.groupBy(BLOCK_COLUMN, *keys)
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .select(
            BLOCK_COLUMN,
            *keys,
            when(count("*").over(preceding_window) > 0, carry).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )

    running_window = block_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    results = {
        name: null_to_zero(F.sum(value).over(running_window))
        + null_to_zero(f"_carried.{name}")
        for name, value in sums.items()
    }
    results |= {
        name: least(F.min(value).over(running_window), f"_carried.{name}")
        for name, value in minima.items()
    }
    joined = lookup_join(
        blocks, broadcast(prefix_aggregates), [BLOCK_COLUMN, *keys], "left"
    )
    return joined.withColumns(results).drop("_carried")


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or per group of `keys`."""
    return with_running_aggregates(df, keys, order_by, {output_column: lit(1)})


def lower_median(
    value_counts: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Return each group's exact `median`, using the lower middle value when the count is even.

    `value_counts` has one row per group and value, with its frequency in `weight_column`.
    """
    group_sizes = value_counts.groupBy(*keys).agg(F.sum(weight_column).alias("_size"))
    ranked = with_running_aggregates(
        value_counts.select(*keys, value_column, weight_column),
        keys,
        [value_column],
        {"_rank": col(weight_column)},
    )
    rank, size = col("_rank"), col("_size")
    is_median = (2 * rank >= size) & (2 * (rank - col(weight_column)) < size)
    return (
        lookup_join(ranked, group_sizes, keys)
        .filter(is_median)
        .select(*keys, col(value_column).alias("median"))
    )
