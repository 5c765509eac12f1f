"""Connected groups of linked records.

``star_pairs`` turns shared keys into links, one or two for each member and
key, never all pairs of a key's members.  ``connected_roots`` then follows
links of any shape to the smallest id of each group by alternating two steps:
every record's larger neighbours, then its smaller ones, are linked to the
smallest record in its neighbourhood.  The longest path shrinks by a factor
each time, so the number of rounds grows with its logarithm, and the loop ends
when nothing changes.  Between rounds each task contracts the links it holds.

A hot key or a record with very many links is spread over tasks: keys are cut
into slices before their members meet, and joins read both sides from stored
tables, a form in which adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.session import reliable_checkpoints


PER_TASK = 500_000  # links that one task contracts in memory


def star_pairs(memberships: DataFrame, member: str, key: list[str], slices: int | None = None) -> DataFrame:
    """Pairs (a, b), a > b, that connect all members sharing a non-null ``key``, once for each key.

    Members of a key are dealt to slices; each is paired with the smallest of
    its slice, and these with the smallest of the key.
    """
    slices = slices or int(memberships.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (memberships.select(F.col(member).alias("a"), *key).dropna()
            .withColumn("_slice", F.pmod(F.xxhash64("a"), F.lit(slices))))
    near = rows.withColumn("b", F.min("a").over(Window.partitionBy(*key, "_slice")))
    heads = near.where("a = b").select("a", *key).withColumn("b", F.min("a").over(Window.partitionBy(*key)))
    return near.select("a", "b").union(heads.select("a", "b")).where("a > b")


def star_links(memberships: DataFrame, member: str, key: list[str], slices: int | None = None) -> DataFrame:
    """The distinct pairs of :func:`star_pairs`."""
    return star_pairs(memberships, member, key, slices).distinct()


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace one task's links by one link from each record to its smallest linked record."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = list(parent)
    for i in range(0, len(linked), 100_000):
        some = linked[i:i + 100_000]
        yield pd.DataFrame({"a": some, "b": [root(x) for x in some]}).query("a != b")


def _shorter(links: DataFrame, n: int) -> tuple[DataFrame, int]:
    """About ``n`` links, contracted by as many tasks as they need; and the number of tasks."""
    tasks = -(-n // PER_TASK) or 1
    return (links.where("a > b").distinct().coalesce(tasks)
            .mapInPandas(_contract, "a long, b long").checkpoint()), tasks


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_roots(links: DataFrame) -> DataFrame:
    """(a, b) for every linked record ``a`` but the roots: ``b`` is the smallest id of its group.

    ``links`` has two long id columns, ``a`` and ``b``, in any order and with repeats.
    """
    reliable_checkpoints(links)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    links, tasks = _shorter(links, links.count())
    before, now = None, _state(links)
    while now != before and tasks > 1:  # one task has followed every link already
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).checkpoint()
        larger = (links.withColumnsRenamed({"a": "up", "b": "a"}).join(lowest, "a")
                  .select(F.col("up").alias("a"), F.col("low").alias("b")).distinct().checkpoint())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        pairs = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        links, tasks = _shorter(larger.join(lowest, "a").select(F.explode(pairs).alias("x")).select("x.*"), now[0])
        before, now = now, _state(links)
    return links


def connected_groups(edges: DataFrame, member: str, key: str) -> DataFrame:
    """Label each member with the smallest member id of its connected group.

    ``edges`` holds (member, key) pairs.  Returns (member, group, size).  A
    null key links nothing; its member still comes back.
    """
    reliable_checkpoints(edges)
    edges = edges.select(F.col(member).alias("m"), F.col(key).alias("k")).distinct().checkpoint()
    roots = connected_roots(star_links(edges, "m", ["k"]))
    sizes = roots.groupBy("b").agg((F.count(F.lit(1)) + 1).alias("size"))
    linked = (roots.join(sizes, "b").select("a", "b", "size")
              .union(sizes.select(F.col("b").alias("a"), "b", "size")).checkpoint())
    return (edges.select(F.col("m").alias("a")).where("a is not null").distinct().join(linked, "a", "left")
            .select(F.col("a").alias(member), F.coalesce("b", "a").alias("group"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("size")))
