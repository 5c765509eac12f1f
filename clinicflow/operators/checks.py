"""Table-wide constraint checks.

Parquet enforces no keys or constraints, so each declared constraint becomes a
set-based check that returns violating rows as
``(tabla, restriccion, columna, clave)``:

* row-local checks (required columns, allowed values, date order, text
  lengths) are evaluated together in a single scan of the table;
* keys and unique columns are a keyed count (partial aggregation);
* foreign keys are an anti join against the parent's distinct keys.

Three-valued logic: a row fails a check only when the check is false; a
check whose outcome is unknown because of nulls passes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ("tabla", "restriccion", "columna", "clave")


def too_long(col: str, limit: int | Column) -> Column:
    """Text longer than ``limit`` characters once trailing spaces are dropped."""
    lim = limit if isinstance(limit, Column) else F.lit(limit)
    return F.length(F.rtrim(F.col(col))) > lim


def _violation(table: str, rule: str, column: str, key: str) -> Column:
    return F.struct(F.lit(table).alias("tabla"), F.lit(rule).alias("restriccion"),
                    F.lit(column).alias("columna"), F.col(key).cast("string").alias("clave"))


def row_checks(df: DataFrame, table: str, key: str, checks: Iterable[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate row-local ``(rule, column, failed)`` checks in one pass.

    Only violating rows are shuffled, to count exact repeats once.
    """
    items = [F.when(failed, _violation(table, rule, column, key)) for rule, column, failed in checks]
    if not items:
        return empty_violations(df)
    broken = reduce(lambda a, b: a | b, [F.coalesce(failed, F.lit(False)) for _, _, failed in checks])
    return (df.where(broken).dropDuplicates().select(F.explode(F.array(*items)).alias("v")).where(F.col("v").isNotNull())
            .select("v.*"))


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values carried by two or more different rows."""
    return (_held_by_different_rows(df, key).select(_violation(table, "primary_key", key, key).alias("v"))
            .select("v.*"))


def _held_by_different_rows(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that rows which are no exact repeats share."""
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(row).alias("_a"), F.max(row).alias("_b"))
            .where("_a != _b").select(column))


def unique_violations(df: DataFrame, table: str, key: str, column: str) -> DataFrame:
    """Rows whose non-null ``column`` value is shared with another row."""
    return (df.join(_held_by_different_rows(df, column), column, "left_semi").dropDuplicates()
            .select(_violation(table, "unique", column, key).alias("v")).select("v.*"))


def foreign_key_violations(df: DataFrame, table: str, key: str, column: str, parent_keys: DataFrame) -> DataFrame:
    """Rows whose non-null ``column`` finds no row in ``parent_keys`` (one column)."""
    parent = parent_keys.select(parent_keys.columns[0]).where(F.col(parent_keys.columns[0]).isNotNull())
    parent = parent.withColumnRenamed(parent.columns[0], column)
    return (df.where(F.col(column).isNotNull()).join(parent, column, "left_anti").dropDuplicates()
            .select(_violation(table, "foreign_key", column, key).alias("v")).select("v.*"))


def empty_violations(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "tabla string, restriccion string, columna string, clave string")


def with_reference_flag(df: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true when ``column`` is null or found in ``parent_keys``."""
    pk = parent_keys.columns[0]
    found = (parent_keys.select(F.col(pk).alias(column)).where(F.col(column).isNotNull())
             .distinct().withColumn(flag + "_hit", F.lit(True)))
    return (df.join(found, column, "left")
            .withColumn(flag, F.col(column).isNull() | F.col(flag + "_hit").isNotNull())
            .drop(flag + "_hit"))


def with_row_reference_flag(df: DataFrame, key: str, column: str, rows: DataFrame, parent_keys: DataFrame,
                            flag: str) -> DataFrame:
    """As :func:`with_reference_flag`, for wide rows that are already dealt by their own ``key``.

    ``rows`` holds at least the ``key`` and ``column`` of every row of ``df``.  Only these
    two are shuffled to the parents, and only the misses come back to the rows, which stay
    where they are.  A row without ``key`` gets true.
    """
    pk = parent_keys.columns[0]
    misses = (rows.select(key, column).where(~(F.col(key).isNull() | F.col(column).isNull()))
              .join(parent_keys.select(F.col(pk).alias(column)), column, "left_anti")
              .groupBy(key).agg(F.collect_set(column).alias(flag + "_misses")))
    return (df.join(misses, key, "left")
            .withColumn(flag, ~F.coalesce(F.array_contains(flag + "_misses", F.col(column)), F.lit(False)))
            .drop(flag + "_misses"))


def first_reason(*rules: tuple[str, Column]) -> Column:
    """The name of the first rule whose condition is true, else null."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in rules])
