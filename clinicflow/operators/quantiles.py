"""Exact rank quantiles without gathering the values in one place.

``percentile_disc``-style answers need the global rank of each value.  A
single-partition window or one aggregate buffer holding every distinct value
would put the whole column in one task, so instead:

1. collapse equal values to (value, copies), so a hot value is one row;
2. take a global running count over the distinct values in value order with
   the range-sliced running sum (balanced slices plus per-slice offsets);
3. emit, for each value, the quantile ranks that fall into its span of
   cumulative counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.ids import global_running_sum


def exact_rank_quantiles(values: DataFrame, col: str, steps: int, slices: int | None = None) -> DataFrame:
    """For k = 1..steps-1: the smallest value v with at least k/steps of rows <= v.

    Returns (k int, value).  ``values`` has one row per observation in ``col``;
    nulls are ignored.
    """
    dist = (values.where(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias("_n")))
    cum = global_running_sum(dist, [col], F.col("_n"), "_cum", slices)
    total = cum.agg(F.max("_cum")).first()[0] or 0  # read from the stored slices, not from the input again
    if total == 0:
        return cum.select(F.lit(None).cast("int").alias("k"), F.col(col)).where(F.lit(False))
    # the k-th quantile rank is ceil(k * total / steps); it lies in (cum - n, cum]
    # for k in [steps * (cum - n) div total + 1, steps * cum div total]
    lo = F.expr(f"CAST(({steps} * (_cum - _n)) div {total} AS INT) + 1")
    hi = F.least(F.expr(f"CAST(({steps} * _cum) div {total} AS INT)"), F.lit(steps - 1))
    return (cum.where(lo <= hi)
            .select(F.explode(F.sequence(lo, hi)).alias("k"), F.col(col)))
