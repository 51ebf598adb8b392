"""Broadcasts of tables whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Row bound under which a side may be broadcast after a size check.
BROADCAST_ROW_LIMIT = 100_000


def is_small(df: DataFrame) -> bool:
    return df.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise let the planner choose."""
    return F.broadcast(df) if is_small(df) else df
