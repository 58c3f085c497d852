"""Logistic regression on binned flow features, for attack detection and attack type classification.

Models are fitted with Spark ML and exported as a scorecard: a table with one row per class, holding the
class's `name`, its `baseline` log-odds and the `points` each bin adds to that baseline. A scorecard is saved
like any other table and applied with plain column expressions, so it also works on streaming DataFrames.

Each feature's points are centred to a mean of 0 over the training flows. For an additive model, this makes
them the exact Shapley values of the log-odds, so they can be used directly to explain a score.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrays_zip,
    col,
    collect_list,
    exp,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    trim,
    unwrap_udt,
    when,
)

from flowmart.functions.flows import NORMAL, is_attack
from flowmart.functions.logic import present
from flowmart.functions.numbers import number_array
from flowmart.models.features import (
    FLOW_IDENTITY,
    FEATURE_COLUMNS,
    BIN_COUNT,
    BINS_PER_FEATURE,
    slots,
    training_set,
)
from flowmart.operators.relational import global_aggregate
from flowmart.sources.tables import literal_table

THRESHOLD = 0.5

# Training caches about 520 bytes per flow, so this is about 50 MB per task.
FLOWS_PER_TASK = 100_000

_log = logging.getLogger(__name__)


def attack_type() -> Column:
    """Return `attack_cat` trimmed and lowercased, or null if it is blank or denotes normal traffic."""
    name = lower(trim("attack_cat"))
    return when(~name.isin("", NORMAL.lower()), name).alias("attack_type")


def train_attack_classifier(flows: DataFrame, iterations: int = 15) -> DataFrame:
    """Train a binary scorecard (attack vs. normal) on the flows with label 0 or 1."""
    examples = training_set(
        flows.filter(col("label").isin(0, 1)), col("label"), FLOWS_PER_TASK
    )
    return _fit(flows.sparkSession, examples, ["attack"], "binomial", iterations)


def train_type_classifier(flows: DataFrame, iterations: int = 15) -> DataFrame:
    """Train a multiclass scorecard over all observed attack types, however rare."""
    attacks = (
        flows.filter(is_attack())
        .select("*", attack_type())
        .filter(present("attack_type"))
    )
    class_names = sorted(
        name for (name,) in attacks.select("attack_type").distinct().collect()
    )
    position = array_position(
        lit(class_names).cast("array<string>"), col("attack_type")
    )
    examples = training_set(attacks, position - 1, FLOWS_PER_TASK)
    return _fit(flows.sparkSession, examples, class_names, "multinomial", iterations)


def score_flows(scorecard: DataFrame, flows: DataFrame) -> DataFrame:
    """Add `score` (the attack probability) and `predicted_label`."""
    scored_df = flows.withColumn("score", _probability(scorecard.first(), slots()))
    return scored_df.withColumn(
        "predicted_label", (col("score") >= THRESHOLD).cast("int")
    )


def explain_flagged_flows(
    scorecard: DataFrame, flows: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` contributing features for each predicted attack, one row per feature.

    `value` is the flow's feature value, and `contribution` is the log-odds it adds relative to an average flow.
    """
    card = scorecard.first()
    points = transform("slots", lambda bin_id: number_array(card.points)[bin_id])
    values = expr(f"array({', '.join(f'string({name})' for name in FEATURE_COLUMNS)})")
    contributions = arrays_zip(
        points.alias("contribution"),
        lit(list(FEATURE_COLUMNS)).alias("measure"),
        values.alias("value"),
    )
    top_contributions = when(
        col("score") >= THRESHOLD, F.slice(sort_array(contributions, asc=False), 1, k)
    )
    return (
        flows.select("*", slots())
        .withColumn("score", _probability(card, col("slots")))
        .select(
            *FLOW_IDENTITY,
            "score",
            posexplode(top_contributions).alias("position", "cause"),
        )
        .select(
            *FLOW_IDENTITY,
            "score",
            "position",
            "cause.measure",
            "cause.value",
            "cause.contribution",
        )
        .withColumn("position", col("position") + 1)
    )


def predict_types(scorecard: DataFrame, flows: DataFrame) -> DataFrame:
    """Add `predicted_type`: the most likely attack type seen in training, or null if there were none."""

    def score_class(card: Column) -> Column:
        log_odds = aggregate(
            "slots", card["baseline"], lambda acc, bin_id: acc + card["points"][bin_id]
        )
        return struct(log_odds.alias("log_odds"), card["name"].alias("name"))

    cards = global_aggregate(
        scorecard, collect_list(struct("name", "baseline", "points"))
    ).alias("cards")
    predicted_type = array_max(transform("cards", score_class))["name"]
    return (
        flows.select("*", slots(), cards)
        .withColumn("predicted_type", predicted_type)
        .drop("slots", "cards")
    )


def _fit(
    spark: SparkSession,
    examples: DataFrame,
    names: Sequence[str],
    family: str,
    iterations: int,
) -> DataFrame:
    bin_counts = np.zeros(BIN_COUNT)
    for bin_id, count in (
        examples.select(explode(unwrap_udt("features")["indices"]))
        .groupBy("col")
        .count()
        .collect()
    ):
        bin_counts[bin_id] = count
    if not bin_counts.any():
        _log.warning(
            "there are no labelled flows to learn from, so the model will recognise nothing"
        )
        return _scorecard(
            spark, ((name, -np.inf, bin_counts.tolist()) for name in names)
        )
    model = LogisticRegression(family=family, maxIter=iterations, regParam=0.01).fit(
        examples
    )

    weights = model.coefficientMatrix.toArray()
    feature_offsets = np.cumsum([0, *BINS_PER_FEATURE[:-1]])
    means = np.add.reduceat(
        weights * bin_counts, feature_offsets, axis=1
    ) / np.add.reduceat(bin_counts, feature_offsets)
    points = weights - np.repeat(means, BINS_PER_FEATURE, axis=1)
    baselines = model.interceptVector.toArray() + means.sum(axis=1)
    return _scorecard(spark, zip(names, baselines.tolist(), points.tolist()))


def _scorecard(spark: SparkSession, cards: Iterable[Sequence]) -> DataFrame:
    return literal_table(
        spark, cards, "name string, baseline double, points array<double>"
    ).coalesce(1)


def _log_odds(card: Row, bin_ids: Column) -> Column:
    return aggregate(
        bin_ids,
        lit(card.baseline),
        lambda acc, bin_id: acc + number_array(card.points)[bin_id],
    )


def _probability(card: Row, bin_ids: Column) -> Column:
    return 1 / (1 + exp(-_log_odds(card, bin_ids)))
