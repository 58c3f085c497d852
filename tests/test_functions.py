from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from flowmart.functions.flows import subnet
from flowmart.functions.numbers import FLOAT_DIGITS, percent, round_float, rounded_mean
from flowmart.functions.text import join_distinct, is_uuid, parse_number
from flowmart.functions.times import (
    hour_of_day,
    instant,
    period_start,
    utc_day,
    wall_clock,
)
from flowmart.sources.tables import literal_table
from tests.support import rows, session_settings, sorted_rows


def evaluate(spark, column_fn, data_type, values):
    df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in rows(df.select(column_fn(col("value"))))]


def test_percent_supports_exact_and_truncated_modes(spark):
    df = literal_table(
        spark,
        [(2, 3), (23, 160), (0, 0), (4 * 10**11, 12 * 10**11)],
        "part bigint, whole bigint",
    )
    result_df = df.select(
        percent(df.part, df.whole), percent(df.part, df.whole, exact=False)
    )
    assert rows(result_df) == [(66.67, 66), (14.38, 14), (None, None), (33.33, 33)]


def test_round_float_ignores_representation_error(spark):
    values = [2.4999998, 2.4999, -0.5, 123456.5, None, float("inf")]
    rounded = evaluate(
        spark, lambda value: round_float(value, 0, FLOAT_DIGITS), "float", values
    )
    assert rounded == [3, 2, -1, 123457, None, float("inf")]
    assert evaluate(
        spark, lambda value: round_float(value, 2), "double", [100 * (23 / 160)]
    ) == [14.38]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    df = literal_table(
        spark,
        [(1, 2), (1, 3), (1, None), (2, -2), (2, -3), (3, None)],
        "key int, value int",
    )
    assert sorted_rows(df.groupBy("key").agg(rounded_mean("value"))) == [
        (1, 3),
        (2, -3),
        (3, None),
    ]


def test_join_distinct_sorts_values_and_returns_null_for_all_null_groups(spark):
    df = literal_table(
        spark,
        [(1, "b"), (1, "a"), (1, None), (1, "b"), (1, ""), (2, None)],
        "key int, value string",
    )
    assert sorted_rows(df.groupBy("key").agg(join_distinct("value"))) == [
        (1, ", a, b"),
        (2, None),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "as_type, good, bad",
    [
        (
            "int",
            {" +7 ": 7, "-2147483648": -(2**31), "007": 7},
            ["12.0", "1e3", "0x01f4", " ", "2147483648", "1\n", "\t1"],
        ),
        (
            "float",
            {"1.": 1, ".5": 0.5, " -2E+1": -20, "1e-60": 0},
            ["2f", "1e50", "NaN", "inf", ".", "1e", "0x1p3", "٣"],
        ),
        ("double", {"1e50": 1e50}, ["1e999", "2d", "Infinity"]),
    ],
)
def test_numbers_are_parsed_strictly(spark, ansi, as_type, good, bad):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, lambda text: parse_number(text, as_type), "string", [*good, *bad]
        )
    assert parsed == [*good.values()] + [None] * len(bad)


def test_is_uuid_ignores_case_and_rejects_whitespace(spark):
    valid_uuid = "0123abcd-0000-F000-0000-0123456789AB"
    values = [
        valid_uuid,
        valid_uuid + "\n",
        " " + valid_uuid,
        valid_uuid.replace("-", ""),
        None,
    ]
    assert evaluate(spark, is_uuid, "string", values) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_hours_and_days_are_utc(spark):
    epoch_seconds = [3599.5, 3600.0, 90000.0, -0.5, None]
    assert evaluate(spark, hour_of_day, "double", epoch_seconds) == [0, 1, 1, 23, None]
    assert evaluate(spark, utc_day, "double", epoch_seconds[2:]) == [
        date(1970, 1, 2),
        date(1969, 12, 31),
        None,
    ]


def test_period_start_returns_null_for_invalid_timestamps(spark):
    epoch_seconds = [601.5, 1e300, float("nan"), float("-inf")]
    period_starts = evaluate(
        spark, lambda time: period_start(time, 600), "double", epoch_seconds
    )
    assert period_starts == [datetime(1970, 1, 1, 0, 10), None, None, None]
    assert evaluate(spark, hour_of_day, "double", [864e10 + 3600]) == [1]


def test_time_literals_are_utc(spark):
    timestamp = datetime(2025, 1, 8, 2, tzinfo=timezone(timedelta(hours=2)))
    literals_df = spark.range(1).select(
        instant(timestamp).alias("instant"), wall_clock(timestamp).alias("wall_clock")
    )
    assert rows(literals_df) == [(datetime(2025, 1, 8), datetime(2025, 1, 8))]


def test_subnet_is_derived_only_for_valid_ipv4_addresses(spark):
    addresses = [
        "10.0.255.7",
        "0.0.0.0",
        "10.0.0.256",
        "10.0.00.1",
        "10.0.0",
        "10.0.0.1 ",
        "::1",
        None,
    ]
    assert evaluate(spark, subnet, "string", addresses) == [
        "10.0.255.0/24",
        "0.0.0.0/24",
        *["other"] * 5,
        "unknown",
    ]
