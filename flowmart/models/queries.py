"""Model queries over a data directory, using a time-based split: train on earlier rows, test on later ones.

Queries that take a `target` publish the `model`, `output` and `quality` tables as a single version
labelled with the query name. The target defaults to a new path in the shared directory. Quality
metrics are computed on the test set and are also logged.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowmart.functions.flows import is_attack
from flowmart.functions.times import to_utc, instant
from flowmart.models import anomalies, classifiers, clusters, drift, recommendations
from flowmart.models.features import FLOW_IDENTITY
from flowmart.models.quality import accuracy, ranking_quality
from flowmart.sources.store import open_store
from flowmart.sources.tables import read_flows, read_table
from flowmart.sources.workspace import make_unique_path, materialize

# Train/test cutoffs: earlier rows are used for training and the rest are held out.
FLOW_CUT = datetime(2024, 3, 15, tzinfo=timezone.utc)
ORDER_CUT = datetime(2024, 10, 1, tzinfo=timezone.utc)

_log = logging.getLogger(__name__)


def attack_classifier(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FLOW_CUT,
) -> DataFrame:
    """Predict the attack probability of each test flow."""
    train_df, test_df = _split_flows(spark, data_dir, cutoff)
    model = classifiers.train_attack_classifier(train_df)
    scored_df = classifiers.score_flows(model, test_df)
    output = materialize(
        scored_df.select(*FLOW_IDENTITY, "label", "score", "predicted_label")
    )
    return _publish(
        "attack_classifier",
        target,
        model=model,
        output=output,
        quality=ranking_quality(output, "score"),
    )


def attack_score_explanations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FLOW_CUT,
) -> DataFrame:
    """Return the top three contributing features for each test flow flagged by the attack classifier.

    Pass the `target` of an `attack_classifier` run to explain its saved model instead of training a new one.
    """
    train_df, test_df = _split_flows(spark, data_dir, cutoff)
    if target is None:
        return classifiers.explain_flagged_flows(
            classifiers.train_attack_classifier(train_df), test_df
        )
    store = open_store(spark, target)
    if store.label != "attack_classifier":
        raise ValueError(f"{target} holds no model of attack_classifier")
    return classifiers.explain_flagged_flows(store.read("model"), test_df)


def attack_type_classifier(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FLOW_CUT,
) -> DataFrame:
    """Return the predicted and actual type of each attack in the test set."""
    train_df, test_df = _split_flows(spark, data_dir, cutoff)
    model = classifiers.train_type_classifier(train_df)
    predictions = classifiers.predict_types(model, test_df.filter(is_attack()))
    output = materialize(
        predictions.select(*FLOW_IDENTITY, classifiers.attack_type(), "predicted_type")
    )
    quality = accuracy(output, "attack_type", "predicted_type")
    return _publish(
        "attack_type_classifier", target, model=model, output=output, quality=quality
    )


def flow_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FLOW_CUT,
) -> DataFrame:
    """Score each test flow by its deviation from normal traffic in the training set."""
    train_df, test_df = _split_flows(spark, data_dir, cutoff)
    model = materialize(anomalies.learn_normal_profile(train_df))
    output = materialize(
        anomalies.score_anomalies(model, test_df, [*FLOW_IDENTITY, "label"])
    )
    quality = ranking_quality(output, "anomaly_score")
    return _publish(
        "flow_anomaly_scores", target, model=model, output=output, quality=quality
    )


def measure_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = FLOW_CUT
) -> DataFrame:
    """Measure the drift of each flow model feature between the training and test sets."""
    return drift.measure_drift(*_split_flows(spark, data_dir, cutoff))


def source_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source host's traffic metrics and assign it to one of six behaviour clusters."""
    return clusters.source_behaviour_clusters(read_flows(spark, data_dir))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = ORDER_CUT,
) -> DataFrame:
    """Recommend ten new products to each customer, based on orders before the cutoff."""
    orders = read_table(spark, data_dir, "shop_orders")
    items = read_table(spark, data_dir, "order_items")
    purchases = materialize(recommendations.first_purchases(orders, items))
    is_train = col("bought_at") < instant(cutoff)
    train_df = purchases.filter(is_train)
    test_df = purchases.filter(~is_train)
    output = materialize(recommendations.recommend(train_df))
    quality = recommendations.hit_rate(output, train_df, test_df)
    return _publish("product_recommendations", target, output=output, quality=quality)


def _split_flows(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    flows = read_flows(spark, data_dir)
    cutoff_seconds = to_utc(cutoff).timestamp()
    return flows.filter(col("stime") < cutoff_seconds), flows.filter(
        col("stime") >= cutoff_seconds
    )


def _publish(
    query_name: str, target: str | None, output: DataFrame, **extra_tables: DataFrame
) -> DataFrame:
    spark = output.sparkSession
    store = open_store(spark, target or make_unique_path(spark, query_name)).publish(
        {"output": output, **extra_tables}, label=query_name
    )
    _log.info(
        "held-out quality of %s: %s", store.root, store.read("quality").first().asDict()
    )
    return store.read("output")
