"""Column expressions for classifying network flows.

A flow is an attack when its `label` is exactly 1. Its category comes from `attack_cat`. The two
are not guaranteed to be consistent, so neither is ever derived from the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    substring_index,
    when,
)

NORMAL = "Normal"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def is_attack() -> Column:
    """Return whether the flow is labelled as an attack, or null if it has no label."""
    return col("label") == 1


def attack_count() -> Column:
    """Count the attack flows in a group, returning 0 if there are none."""
    return count_if(is_attack())


def category() -> Column:
    """Return `attack_cat`, treating null as normal traffic. Empty or padded strings are left unchanged."""
    return coalesce("attack_cat", lit(NORMAL)).alias("attack_cat")


def subnet(address: Column) -> Column:
    """Return the /24 subnet of a valid IPv4 address, 'other' for any other string, or 'unknown' for null."""
    return (
        when(address.isNull(), "unknown")
        .when(
            address.rlike(_IPV4), concat(substring_index(address, ".", 3), lit(".0/24"))
        )
        .otherwise("other")
    )
