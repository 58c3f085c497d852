import pytest
from pyspark.errors import SparkRuntimeException

from flowmart.operators.columns import (
    apply_inferred_types,
    infer_types,
    normalize_names,
    profile_columns,
    cast_numeric_columns,
)
from flowmart.sources.tables import literal_table
from tests.support import rows, sorted_rows


def test_normalize_names_lowercases_and_raises_on_collision(spark):
    df = spark.range(1).selectExpr("1", "2")
    assert normalize_names(df.toDF("Stime", "LABEL")).columns == ["stime", "label"]
    with pytest.raises(ValueError, match="label"):
        normalize_names(df.toDF("Label", "label"))


@pytest.mark.parametrize(
    "value, as_type", [("abc", "int"), ("2147483648", "int"), ("1e50", "float")]
)
def test_strict_cast_raises_on_invalid_value(spark, value, as_type):
    df = literal_table(spark, [("1",), (None,), (value,)], "size string")
    assert rows(cast_numeric_columns(df, {"size": as_type}, strict=False)) == [
        (1,),
        (None,),
        (None,),
    ]
    with pytest.raises(SparkRuntimeException, match=f"size holds '{value}'"):
        cast_numeric_columns(df, {"size": as_type}).collect()


def test_single_value_widens_inferred_type(spark):
    columns = {
        "empty": [None, None],
        "whole": [" +1 ", None],
        "point": ["1", "12.0"],
        "huge": ["1", str(2**63)],
        "spaces": ["1", " "],
    }
    df = literal_table(
        spark, zip(*columns.values()), ", ".join(f"{name} string" for name in columns)
    )
    report_df = infer_types(df, list(columns))
    assert rows(report_df) == [
        (1, "empty", "empty", 2, 0),
        (2, "whole", "integer", 1, 1),
        (3, "point", "fractional", 0, 2),
        (4, "huge", "fractional", 0, 2),
        (5, "spaces", "text", 0, 2),
    ]
    typed_df = apply_inferred_types(
        df, dict(rows(report_df, "column_name", "inferred_type"))
    )
    assert rows(typed_df) == [
        (None, 1, 1.0, 1.0, "1"),
        (None, None, 12.0, 2.0**63, " "),
    ]


def test_profile_distinguishes_integers_beyond_double_precision(spark):
    records = [(2**60, 0.0, ""), (2**60 + 1, -0.0, "\U0001f600é"), (None, 1.5, None)]
    assert sorted_rows(
        profile_columns(
            literal_table(spark, records, "big bigint, real double, text string")
        )
    ) == [
        ("big", 1, 2, 2.0**60, 2.0**60, None),
        ("real", 0, 2, 0.0, 1.5, None),
        ("text", 1, 2, None, None, 2),
    ]
