"""Joins against lookup tables.

Lookup tables (code lists, formulary, rooms) are small and fixed in size, so
shipping them to every task avoids shuffling the large fact side, which also
keeps a hot fact key (the most used drug or payment method) from forming one
giant shuffle partition.  The broadcast hint is given only after the table's
row count has been checked against a bound; above it the join is left to the
planner (sort-merge or shuffled hash, with AQE able to switch at runtime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup shipped whole to every task (a few bytes to a few hundred per
# row once projected, so tens of MB at most).
MAX_BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` when its (upper bound) row count ``rows`` is within ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df
