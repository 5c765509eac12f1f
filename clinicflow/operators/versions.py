"""Row versions and exact repeats.

Feeds deliver exact repeated rows and, for appointments, several recorded
versions of one id.  Both collapse with a keyed aggregation, which Spark runs
as a partial (map-side) aggregate followed by one shuffle on the key, so a hot
key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` value.

    Rows equal in (key, order) must be copies.  ``max`` over a struct led by
    ``order`` picks the whole winning row in one aggregation; select the needed
    columns first, as a packed row cannot be pruned.
    """
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(c) for c in others]).alias("_v")
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("_v"))
        .select(F.col(key), *[F.col(f"_v.{c}").alias(c) for c in df.columns if c != key])
        .select(*df.columns)
    )


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows that repeat ``key``; such rows are copies of one another."""
    return df.dropDuplicates([key])
