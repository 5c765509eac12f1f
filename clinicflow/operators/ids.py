"""Ordered positions, running sums and previous rows without single-task windows.

A window over the whole input (no partition) runs in one task, and a window
partitioned by a key puts a hot key's rows in one task.  These operators
instead range-partition the rows on the full ordering into slices (a hot key
spans several slices), compute per-slice totals (one row per slice), turn them
into offsets, and finish inside each slice.  The slice assignment is
checkpointed so every consumer sees the same slices even if a task is
recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.session import reliable_checkpoints


def _slices(df: DataFrame, order: list[str], slices: int | None) -> DataFrame:
    """Add ``_slice``: by default as many slices as the session has shuffle partitions."""
    reliable_checkpoints(df)
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(slices, *order)
            .withColumn("_slice", F.spark_partition_id()).checkpoint())


def global_running_sum(df: DataFrame, order: list[str], value: Column, out: str,
                       slices: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (ties broken by a key).
    """
    sliced = _slices(df.withColumn("_val", value), order, slices)
    totals = sliced.groupBy("_slice").agg(F.sum("_val").alias("_t"))
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_t").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (sliced.join(F.broadcast(offsets), "_slice")
            .withColumn(out, F.col("_off") + F.sum("_val").over(within))
            .drop("_slice", "_off", "_val"))


def global_row_number(df: DataFrame, order: list[str], out: str = "rn", slices: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (a total order)."""
    return global_running_sum(df, order, F.lit(1).cast("long"), out, slices)


def next_ids(df: DataFrame, order: list[str], start_after, out: str) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ``order``, without gaps."""
    return global_row_number(df, order, "_rn").withColumn(
        out, (F.lit(start_after) + F.col("_rn")).cast("long")).drop("_rn")


def previous_in_group(df: DataFrame, group: str, order: list[str], carry: list[str],
                      prefix: str = "prev_", slices: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the previous row of the
    same ``group`` in ``order`` (null on a group's first row).

    Rows are range-partitioned on (group, order), so a group may span several
    slices; inside a slice the previous row comes from a window over
    (slice, group), and a slice's first row of a group takes the last row of
    the nearest earlier non-empty slice when that row belongs to the same group.
    """
    sliced = _slices(df, [group, *order], slices)
    w = Window.partitionBy("_slice", group).orderBy(*order)
    inner = sliced.select(*df.columns, "_slice",
                          *[F.lag(c).over(w).alias(prefix + c) for c in carry],
                          (F.row_number().over(w) == 1).alias("_first"))
    # last row of each slice (one row per slice), then the one before each slice
    lasts = sliced.groupBy("_slice").agg(
        F.max(F.struct(F.col(group), *[F.col(c) for c in order],
                       *[F.col(c).alias("_c_" + c) for c in carry])).alias("_last"))
    before = lasts.select(
        "_slice", F.last("_last", ignorenulls=True).over(
            Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    joined = inner.join(F.broadcast(before), "_slice", "left")
    use_before = F.col("_first") & (F.col(f"_before.{group}") == F.col(group))
    return joined.select(
        *df.columns,
        *[F.when(F.col("_first"), F.when(use_before, F.col(f"_before._c_{c}")))
          .otherwise(F.col(prefix + c)).alias(prefix + c) for c in carry])


def row_number_in_group(df: DataFrame, group: str, order: list[str], out: str = "rn",
                        slices: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``group``, in ``order`` (a total order there).

    A group may span several slices; the sizes of its earlier parts, at most
    two rows for each slice, are handed on to the later ones.
    """
    sliced = _slices(df, [group, *order], slices)
    going_on = sliced.groupBy("_slice").agg(F.max(group).alias(group)).select(group).distinct()
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.join(F.broadcast(going_on), group).groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_slice", F.sum("_n").over(earlier).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_slice", group).orderBy(*order))
    return (sliced.withColumn(out, place).join(F.broadcast(before), [group, "_slice"], "left")
            .select(*df.columns, (F.col(out) + F.coalesce("_before", F.lit(0))).cast("long").alias(out)))
