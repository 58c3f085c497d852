"""Model evaluation metrics for held-out data. Each function returns a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from flowmart.functions.flows import attack_count, is_attack
from flowmart.functions.logic import present
from flowmart.functions.numbers import total
from flowmart.operators.ordered import with_running_aggregates


def ranking_quality(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Return the `flows` and `attacks` counts and the exact ROC `auc` for rows with label 0 or 1.

    AUC is the probability that an attack scores higher than a normal flow, with ties counting as half.
    """
    counts_by_score = (
        scored_df.filter(col("label").isin(0, 1))
        .groupBy(score_col)
        .agg(attack_count().alias("attacks"), count_if(~is_attack()).alias("normal"))
    )
    concordant_pairs = col("attacks") * (col("normal_so_far") - col("normal") / 2)
    return with_running_aggregates(
        counts_by_score, [], [score_col], {"normal_so_far": col("normal")}
    ).agg(
        (total("attacks") + total("normal")).alias("flows"),
        total("attacks").alias("attacks"),
        try_divide(
            F.sum(concordant_pairs), F.sum("attacks").cast("double") * F.sum("normal")
        ).alias("auc"),
    )


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return the number of `flows` with a known label and the prediction `accuracy` on them."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col)).cast("int")
    return predictions.filter(present(label_col)).agg(
        count("*").alias("flows"), avg(is_correct).alias("accuracy")
    )
