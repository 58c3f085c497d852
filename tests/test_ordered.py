import random
from collections import Counter
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from flowmart.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    lower_median,
    with_row_number,
    with_running_aggregates,
)
from flowmart.sources.tables import literal_table
from tests.support import rows, sorted_rows

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture
def records():
    rng = random.Random(3)
    keys = ["hot"] * 4 + [None, None, "a", "b"]
    values = [None, *range(-5, 9)]
    return [(rng.choice(keys), step, rng.choice(values)) for step in range(400)]


@pytest.fixture
def df(spark, records):
    return literal_table(spark, records, "key string, step int, value int")


def test_skewed_group_is_split_into_balanced_blocks(df):
    block_sizes = Counter(
        rows(assign_range_blocks(df, ["key"], ["step"]), "key", BLOCK_COLUMN)
    )
    assert max(block_sizes.values()) < 400 / 8 * 1.5


def test_running_aggregates_match_window_functions(df):
    window = Window.partitionBy("key").orderBy(desc("step"))
    expected = df.select(
        "*", coalesce(F.sum("value").over(window), lit(0)), F.min("value").over(window)
    )
    actual = with_running_aggregates(
        df, ["key"], [desc("step")], {"sum": col("value")}, {"least": col("value")}
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_rows_are_numbered_without_gaps(df):
    assert sorted_rows(
        with_row_number(df, [desc("step")], "number"), "number", "step"
    ) == [(number, 400 - number) for number in range(1, 401)]


def test_median_is_the_lower_middle_value(df, records):
    counts = df.filter("value IS NOT NULL").groupBy("key", "value").count()
    expected = {
        group: median_low(
            value for key, _, value in records if key == group and value is not None
        )
        for group in ("hot", None, "a", "b")
    }
    assert dict(rows(lower_median(counts, ["key"], "value", "count"))) == expected
