"""Manual salting for skewed joins where adaptive query execution cannot split a hot key.

Each row on one side gets a single salt value, and each row on the other side is replicated for every salt.
With the salt as an extra join key, every matching pair is still joined exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64


def hash_salt(column: str, lanes: Column | int) -> Column:
    """Hash a column to a salt in [0, `lanes`). The salt is deterministic across task retries."""
    return pmod(xxhash64(column), lit(lanes))


def explode_salts(lanes: Column | int) -> Column:
    """Replicate each row once per salt in [0, `lanes`)."""
    return explode(sequence(lit(0).cast("bigint"), lit(lanes) - 1))
