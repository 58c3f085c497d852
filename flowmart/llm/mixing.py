"""Mix data sources to target weights by hierarchical budget allocation, using only DataFrame operations.

A token budget is allocated top-down through a hierarchy, such as domain, language, source. Each node splits
its budget among its children by weight. If a child has too few tokens, the shortfall is redistributed to its
siblings, and only what they cannot cover is redistributed to the parent's siblings. Each leaf then samples
its documents, reshuffled every epoch, until its budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from flowmart.llm.columns import quoted_columns
from flowmart.operators.ordered import with_running_aggregates
from flowmart.operators.relational import lookup_join
from flowmart.sources.workspace import make_unique_name, materialize


@dataclass(frozen=True)
class Level:
    """A hierarchy level: the `column` that identifies its nodes, and their weights relative to their siblings.

    Unlisted nodes, including null, use the `default` weight. A node with weight 0 gets no budget.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self) -> Column:
        """Return the weight of each row's node at this level."""
        if not self.weights:
            return lit(float(self.default))
        weight_map = map_from_arrays(
            lit(list(self.weights)), lit(list(map(float, self.weights.values())))
        )
        return coalesce(
            try_element_at(weight_map, col(self.column)), lit(float(self.default))
        )


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration: the `levels` from root to leaf, and the maximum number of epochs per document.

    The budget is `total_tokens` if set, otherwise the fraction `corpus_share` of all tokens.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.total_tokens or 0, self.corpus_share) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch, and a budget that is not negative"
            )

    @property
    def path(self) -> list[str]:
        """The columns that together identify a leaf."""
        return [level.column for level in self.levels]


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words, as a fallback when token counts are unavailable. Null counts as 0."""
    return coalesce(regexp_count(text_col, lit(r"\S+")), lit(0))


def mix_documents(
    docs: DataFrame,
    recipe: Recipe,
    tokens: Column,
    id_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Sample documents according to `recipe`, returning each row once per zero-based `epoch` it is used in.

    Each leaf takes the longest prefix of its epochs that fits its budget, so it falls short by less than
    one document. The order depends only on the seed, the epoch and `id_cols`. Rows with equal `id_cols`
    are included or excluded together. Null `tokens` count as 0, a null level value is a regular node,
    and a leaf with a budget of 0 yields no rows. An existing `epoch` column is replaced.

    Only hashes and counts are sorted, using range partitioning so that no task holds an entire source.
    The full rows are joined to one cutoff per leaf, which Spark broadcasts if there are few leaves.
    """
    path, row_hash = recipe.path, xxhash64(*id_cols)
    token_counts = docs.select(
        struct(*path).alias("leaf"),
        row_hash.alias("row"),
        greatest(tokens, lit(0)).alias("tokens"),
    )
    token_counts = materialize(
        token_counts.groupBy("leaf", "row").agg(F.sum("tokens").alias("tokens"))
    )
    budgets = leaf_budgets(
        token_counts.select("leaf.*", "tokens"), recipe, col("tokens")
    ).filter("budget > 0")
    plans = materialize(
        budgets.select(
            struct(*path).alias("leaf"),
            expr("budget div supply").cast("int").alias("last_epoch"),
            expr("budget % supply").alias("remainder"),
        )
    )

    def sort_key(row: Column, epoch: Column) -> Column:
        return xxhash64(lit(recipe.seed), epoch, row)

    keyed = token_counts.join(plans.filter("remainder > 0"), "leaf").withColumn(
        "draw", sort_key(col("row"), col("last_epoch"))
    )
    in_budget = with_running_aggregates(
        keyed, ["leaf"], ["draw"], {"read": col("tokens")}
    ).filter("read <= remainder")
    cutoffs = plans.join(
        in_budget.groupBy("leaf").agg(F.max("draw").alias("last_draw")), "leaf", "left"
    )

    cutoff_col = make_unique_name("cut")
    cutoff = col(cutoff_col)
    cutoffs = materialize(
        cutoffs.select(
            struct("leaf", "last_epoch", "last_draw").alias(cutoff_col)
        ).hint("rebalance")
    )
    in_last_epoch = coalesce(
        sort_key(row_hash, cutoff["last_epoch"]) <= cutoff["last_draw"], lit(False)
    )
    epochs = F.slice(
        sequence(lit(0), cutoff["last_epoch"]),
        1,
        cutoff["last_epoch"] + in_last_epoch.cast("int"),
    )
    joined = docs.join(cutoffs, struct(*path) == cutoff["leaf"])
    return joined.select(
        *quoted_columns(docs.drop("epoch")), explode(epochs).alias("epoch")
    )


def leaf_budgets(docs: DataFrame, recipe: Recipe, tokens: Column) -> DataFrame:
    """Return each leaf with its available tokens per epoch (`supply`) and its integer token `budget`.

    If the total budget exceeds the hierarchy's capacity, every leaf with a positive weight gets its full capacity.
    """
    path = recipe.path
    leaves = materialize(
        docs.groupBy(*path).agg(coalesce(F.sum(tokens), lit(0)).alias("supply"))
    )
    has_weight = least(lit(1.0), *(level.weight() for level in recipe.levels)) > 0
    capacity = F.sum(
        when(has_weight, col("supply") * recipe.max_epochs).otherwise(0)
    ).alias("capacity")
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = (
            leaves.agg(F.sum("supply")).first()[0] or 0
        ) * recipe.corpus_share

    nodes = None
    for depth, level in enumerate(recipe.levels):
        parent_cols = ["_root", *path[:depth]]
        grouped = leaves.withColumn("_root", lit(0)).groupBy(*parent_cols, level.column)
        children = grouped.agg(capacity, F.sum("supply").alias("supply"))
        if nodes is None:
            with_parent_budget = children.withColumn("budget", lit(float(total_budget)))
        else:
            with_parent_budget = lookup_join(
                children, nodes.select(*parent_cols, "budget"), parent_cols
            )
        nodes = _allocate_budget(with_parent_budget, parent_cols, level)
    # Add an epsilon so that floating-point error does not lose a token when flooring.
    return nodes.select(*path, "supply", floor(col("budget") + 1e-6).alias("budget"))


def _allocate_budget(
    children: DataFrame, parent_cols: Sequence[str], level: Level
) -> DataFrame:
    """Split the parent's `budget` among its children by weight, capped at each child's `capacity` (water-filling).

    Children saturate in order of capacity per unit of weight. Each child gives a candidate rate: the remaining
    budget per unit of remaining weight, assuming all earlier children are saturated. The actual rate is the maximum.
    """
    capacity = col("capacity")
    weight = col("weight")
    order_by = [desc(try_divide(capacity, weight)), level.column]
    sums = {"rest_capacity": capacity, "rest_weight": weight}
    ranked = materialize(
        with_running_aggregates(
            children.withColumn("weight", level.weight()), parent_cols, order_by, sums
        )
    )
    totals = ranked.groupBy(*parent_cols).agg(F.sum(capacity).alias("all_capacity"))
    remaining_budget = col("budget") - (col("all_capacity") - col("rest_capacity"))
    rates = (
        lookup_join(ranked, totals, parent_cols)
        .groupBy(*parent_cols)
        .agg(F.max(try_divide(remaining_budget, "rest_weight")).alias("rate"))
    )
    share = coalesce(col("rate") * weight, lit(0.0))
    return lookup_join(ranked, rates, parent_cols).withColumn(
        "budget", least(capacity.cast("double"), share)
    )
