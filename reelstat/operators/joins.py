"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(small)`` when it has at most ``limit`` rows, else ``small`` unchanged.

    The count is one small job over ``small`` (usually an aggregate), so the
    broadcast never grows with the data unnoticed; beyond the bound the join
    falls back to a shuffle join, which adaptive execution may still convert.
    """
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small


def one_row(df: DataFrame) -> DataFrame:
    """Mark a global aggregate (exactly one row) for broadcast."""
    return F.broadcast(df)
