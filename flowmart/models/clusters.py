"""Unsupervised clustering of source hosts by behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, greatest, lit, log1p

from flowmart.functions.logic import present
from flowmart.functions.numbers import total
from flowmart.sources.workspace import materialize


def source_behaviour_clusters(flows: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Compute five metrics per source host and assign a `cluster` by k-means on their standardised logarithms."""
    metrics = {
        "flows": count("*"),
        "destinations": count_distinct("dstip"),
        "ports": count_distinct("dsport"),
        "bytes_sent": total("sbytes"),
        "bytes_received": total("dbytes"),
    }
    source_metrics = materialize(
        flows.filter(present("srcip"))
        .groupBy("srcip")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    if source_metrics.isEmpty():
        return source_metrics.withColumn("cluster", lit(0))

    log_metrics = array(*(log1p(greatest(name, lit(0))) for name in metrics))
    features_df = source_metrics.withColumn("logarithms", array_to_vector(log_metrics))
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=k, seed=seed, maxIter=50, tol=0.005, solver="row", predictionCol="cluster"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*source_metrics.columns, "cluster")
    )
