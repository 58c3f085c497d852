"""Feature encoding for the flow models: each feature value maps to one bin index.

Numeric features span many orders of magnitude, so they are binned by powers of two. Categorical features
are hashed. This needs no pass over the data, handles null and unseen values, and lets a linear model fit
a nonlinear function of each feature.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    log2,
    lower,
    pmod,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from flowmart.sources.tables import FLOW_COLUMNS
from flowmart.sources.workspace import materialize

# Key columns that analysts use to look up a scored flow.
FLOW_IDENTITY = ("srcip", "sport", "dstip", "dsport", "stime")

# Labels would cause target leakage, and addresses and timestamps do not generalise to later traffic.
_EXCLUDED_COLUMNS = ("label", "attack_cat", "srcip", "dstip", "stime", "ltime")
_NUMERIC_FEATURES = [
    name
    for name, dtype in FLOW_COLUMNS.items()
    if dtype != "string" and name not in _EXCLUDED_COLUMNS
]
_CATEGORICAL_FEATURES = [
    name
    for name, dtype in FLOW_COLUMNS.items()
    if dtype == "string" and name not in _EXCLUDED_COLUMNS
]

_LOWEST_POWER, _HIGHEST_POWER = -12, 31
_BINS_PER_NUMERIC = 2 + (_HIGHEST_POWER - _LOWEST_POWER + 1)
_BINS_PER_CATEGORICAL = 256

FEATURE_COLUMNS = (*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)
BINS_PER_FEATURE = (
    *[_BINS_PER_NUMERIC] * len(_NUMERIC_FEATURES),
    *[_BINS_PER_CATEGORICAL] * len(_CATEGORICAL_FEATURES),
)
BIN_COUNT = sum(BINS_PER_FEATURE)


def slots() -> Column:
    """Return the flow's bin for each of `FEATURE_COLUMNS`, as an ascending array of indices below `BIN_COUNT`."""
    numeric_values = expr(
        f"array({', '.join(f'try_cast({name} AS DOUBLE)' for name in _NUMERIC_FEATURES)})"
    )
    categorical_values = array(
        *(
            _bucketize_port(name) if name in ("sport", "dsport") else lower(trim(name))
            for name in _CATEGORICAL_FEATURES
        )
    )
    return concat(
        transform(numeric_values, _numeric_bin),
        transform(categorical_values, _categorical_bin),
    ).alias("slots")


def training_set(
    flows: DataFrame, label: Column, rows_per_task: int | None = None
) -> DataFrame:
    """Return each flow's `label` and sparse one-hot `features` vector, materialised for reuse during training."""
    # Spark has no expression for building a sparse vector, so build the struct that represents one in Parquet.
    vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(BIN_COUNT).alias("size"),
        slots().alias("indices"),
        array_repeat(lit(1.0), len(FEATURE_COLUMNS)).alias("values"),
    )
    examples = flows.select(
        label.cast("double").alias("label"), vector.alias("features")
    )
    return materialize(
        examples,
        StructType().add("label", "double").add("features", VectorUDT()),
        rows_per_task,
    )


def _numeric_bin(value: Column, index: Column) -> Column:
    exponent = least(greatest(log2(value), lit(_LOWEST_POWER)), lit(_HIGHEST_POWER))
    bin_offset = (
        when(value > 0, (exponent + (2 - _LOWEST_POWER)).cast("int"))
        .when(value.isNull(), 0)
        .otherwise(1)
    )
    return index * _BINS_PER_NUMERIC + bin_offset


def _categorical_bin(value: Column, index: Column) -> Column:
    return (
        len(_NUMERIC_FEATURES) * _BINS_PER_NUMERIC
        + index * _BINS_PER_CATEGORICAL
        + pmod(F.hash(value), lit(_BINS_PER_CATEGORICAL))
    )


def _bucketize_port(col_name: str) -> Column:
    """Keep well-known ports as individual categories and bucket the rest as registered or dynamic."""
    port = col(col_name).try_cast("int")
    return (
        when(port < 1024, port.cast("string"))
        .when(port < 49152, "registered")
        .when(port > 0, "dynamic")
    )
