"""Predicates over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def present(*columns: str) -> Column:
    """Return whether all the columns are non-null. Unlike `dropna`, this predicate is pushed down to Parquet."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))
