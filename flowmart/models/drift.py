"""Detect feature drift in traffic to determine when the flow models need retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, posexplode_outer, try_divide

from flowmart.models.features import FEATURE_COLUMNS, slots


def measure_drift(reference_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the `drift` of each feature (`measure`), in descending order. No labels are needed.

    Drift is the total variation distance: the fraction of current flows, from 0 to 1, that would
    have to change bin for the feature to match its reference distribution.
    """
    is_current = col("is_later")
    bin_counts = (
        reference_df.select(slots(), lit(False).alias("is_later"))
        .unionByName(current_df.select(slots(), lit(True).alias("is_later")))
        .select("is_later", posexplode_outer("slots").alias("index", "slot"))
        .groupBy("index", "slot")
        .agg(
            count_if(~is_current).alias("earlier"), count_if(is_current).alias("later")
        )
    )
    # Window partitions are small: a feature has at most a few hundred bins.
    reference_freq, current_freq = (
        try_divide(name, F.sum(name).over(Window.partitionBy("index")))
        for name in ("earlier", "later")
    )
    return (
        bin_counts.select(
            lit(list(FEATURE_COLUMNS))[col("index")].alias("measure"),
            F.abs(current_freq - reference_freq).alias("moved"),
        )
        .groupBy("measure")
        .agg((F.sum("moved") / 2).alias("drift"))
        .orderBy(desc("drift"), "measure")
    )
