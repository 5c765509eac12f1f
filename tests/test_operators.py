"""General operators against brute-force definitions."""

import random

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import checks
from clinicflow.operators.quantiles import exact_rank_quantiles
from clinicflow.operators.versions import latest_version


def smallest_with_share(values, k, steps):
    values = sorted(values)
    n = len(values)
    return next(v for v in values if sum(x <= v for x in values) * steps >= k * n)


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_rank_quantiles_with_a_hot_value(spark, seed):
    rnd = random.Random(seed)
    values = [7 if rnd.random() < 0.33 else rnd.randint(0, 40) for _ in range(997)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.k: r.v for r in exact_rank_quantiles(df, "v", 10, slices=6).collect()}
    clean = [v for v in values if v is not None]
    assert got == {k: smallest_with_share(clean, k, 10) for k in range(1, 10)}


def test_latest_version_picks_the_newest_row(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, "x"), (2, 5, "x"), (3, 1, None)]
    df = spark.createDataFrame(rows, "id long, ts long, v string")
    got = sorted(tuple(r) for r in latest_version(df, "id", "ts").collect())
    assert got == [(1, 30, "c"), (2, 5, "x"), (3, 1, None)]


def test_constraint_checks_find_planted_rows(spark):
    # made-up rows: each breaks what its comment says, and the repeated one counts once
    rows = [(1, "a", 10, "2025-01-02", "2025-01-01"),   # ends before it starts
            (1, "b", 10, None, None),                    # key 1 again; no start
            (2, "a", 99, "2025-01-01", None),            # "a" again; unknown parent
            (2, "a", 99, "2025-01-01", None),
            (3, None, None, "2025-01-01", "2025-01-01"),
            (4, "too long", 10, "2025-01-01", None)]
    df = spark.createDataFrame(rows, "id int, code string, parent int, start string, stop string")
    parents = spark.createDataFrame([(10,), (None,)], "id int")

    def keys(found):
        return sorted((r.restriccion, r.clave) for r in found.collect())

    assert keys(checks.key_violations(df, "t", "id")) == [("primary_key", "1")]
    assert keys(checks.unique_violations(df, "t", "id", "code")) == [("unique", "1"), ("unique", "2")]
    assert keys(checks.foreign_key_violations(df, "t", "id", "parent", parents)) == [("foreign_key", "2")]
    found = checks.row_checks(df, "t", "id", [
        ("not_null", "start", F.col("start").isNull()), ("date_order", "stop", F.col("stop") < F.col("start")),
        ("allowed_values", "code", ~F.col("code").isin("a", "b")), ("length", "code", checks.too_long("code", 5))])
    assert keys(found) == [("allowed_values", "4"), ("date_order", "1"), ("length", "4"), ("not_null", "1")]
