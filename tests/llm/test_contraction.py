"""Subtree sums against a plain walk over random, deep and wide trees."""

import random

import pytest

from clinicflow.llm.contraction import subtree_sums


def plain(parents, value):
    total = dict(value)
    for node in sorted(parents, reverse=True):  # a parent's number is below its children's
        if parents[node] is not None:
            total[parents[node]] += total[node]
    return total


def trees():
    rnd = random.Random(8)
    yield "random", {i: rnd.randrange(i) if i else None for i in range(600)}
    yield "chain", {i: i - 1 if i else None for i in range(300)}
    yield "star", {i: 0 if i else None for i in range(500)}
    yield "forest", {i: None if i < 5 or i % 50 == 0 else max(0, i - rnd.randint(1, 4)) for i in range(400)}
    yield "comb", {i: None if i == 0 else i - 1 if i % 2 else max(0, i - 2) for i in range(200)}
    yield "one", {7: None}


@pytest.mark.parametrize("name,parents", trees())
def test_equals_a_plain_walk(spark, name, parents):
    size = {i: i % 7 for i in parents}
    tree = spark.createDataFrame([(i, p, size[i], 1) for i, p in parents.items()], "id long, parent long, size long, n long")
    got = {r.id: (r.size, r.n) for r in subtree_sums(tree, ["size", "n"]).collect()}
    sizes, counts = plain(parents, size), plain(parents, dict.fromkeys(parents, 1))
    assert got == {i: (sizes[i], counts[i]) for i in parents}


def test_no_tree(spark):
    assert subtree_sums(spark.createDataFrame([], "id long, parent long, n long"), ["n"]).collect() == []
