"""Sums over every subtree of a forest by parallel tree contraction.

A round first compresses: each chain of nodes with one child is folded, by
pointers that double their reach in every join, into the node above it.  Then
it rakes: all leaves are added to their parents and leave the tree.  A round at
least halves what is left, so both a very deep and a very wide tree take few
rounds.  Leaves know their sums when they go.  Folded nodes get theirs at the
end, round by round backwards, from the node below their chain.

Every join is on a key that is unique on one side at least, and the children of
a node are added up before they meet it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import reliable_checkpoints


def _plus(values: list[str], other: str) -> dict:
    return {v: F.col(v) + F.coalesce(f"{other}.{v}", F.lit(0)) for v in values}


def _fold_chains(chain: DataFrame, values: list[str]) -> DataFrame:
    """(id, below, *values) of each chain node: the node below its chain, and the sums from it down to there."""
    inner = chain.select(F.col("id").alias("below"), F.lit(True).alias("goes_on"))
    rows = (chain.select("id", "below", *values).join(inner, "below", "left")
            .select("id", "below", *values, F.coalesce("goes_on", F.lit(False)).alias("goes_on")).checkpoint())
    done = []
    while True:
        done.append(rows.where("not goes_on"))
        active = rows.where("goes_on")
        if active.isEmpty():
            return reduce(DataFrame.union, done).select("id", "below", *values)
        reached = reduce(DataFrame.union, [*done, active]).select(
            F.col("id").alias("below"), F.struct("below", "goes_on", *values).alias("next"))
        rows = (active.drop("goes_on").join(reached, "below")
                .select("id", "next.below", *[(F.col(v) + F.col(f"next.{v}")).alias(v) for v in values], "next.goes_on")
                .checkpoint())


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """(id, *values): each value summed over the node and everything below it.

    ``tree`` has a unique ``id``, ``parent`` (null for a root) and long columns
    ``values`` without nulls.
    """
    reliable_checkpoints(tree)
    live = tree.select("id", "parent", *values).checkpoint()
    known, folded = [], []
    while not live.isEmpty():
        below = (live.where("parent is not null").groupBy(F.col("parent").alias("id"))
                 .agg(F.count(F.lit(1)).alias("children"), F.max("id").alias("below")))
        live = live.join(below, "id", "left").checkpoint()
        in_chain = F.coalesce((F.col("children") == 1) & F.col("parent").isNotNull(), F.lit(False))
        chains = _fold_chains(live.where(in_chain), values).checkpoint()
        folded.append(chains)
        # a chain's first node is no other chain node's child; what is below the chain moves up to its parent
        inner = live.where(in_chain).select(F.col("below").alias("id"))
        moved = (live.where(in_chain).select("id", "parent").join(inner, "id", "left_anti").join(chains, "id")
                 .select(F.col("below").alias("id"), F.col("parent").alias("up"), F.struct(*values).alias("chain")))
        rest = live.where(~in_chain).drop("below").join(moved, "id", "left").checkpoint()
        leaves = rest.where("children is null")
        known.append(leaves.select("id", *values))
        up = F.coalesce("up", "parent").alias("id")
        gains = (rest.where("up is not null").select(up, *[F.col(f"chain.{v}").alias(v) for v in values])
                 .union(leaves.where("parent is not null").select(up, *values))
                 .groupBy("id").agg(F.struct(*[F.sum(v).alias(v) for v in values]).alias("gain")))
        live = (rest.where("children is not null").select("id", F.coalesce("up", "parent").alias("parent"), *values)
                .join(gains, "id", "left").withColumns(_plus(values, "gain")).drop("gain").checkpoint())
    for chains in reversed(folded):
        after = reduce(DataFrame.union, known).select(F.col("id").alias("below"), F.struct(*values).alias("rest"))
        known.append(chains.join(after, "below")
                     .select("id", *[(F.col(v) + F.col(f"rest.{v}")).alias(v) for v in values]).checkpoint())
    return reduce(DataFrame.union, known) if known else live.select("id", *values)
