"""The tree of beginnings that conversations share, and what sharing them saves.

A conversation's first turns are named by two 64-bit sums (exclusive or) of the
hashes of each turn and its place.  Equal beginnings have equal names, so the
tree is a grouping by name, and a turn's parent is its own name without its own
hash.  Sums over subtrees come from parallel tree contraction.

Turns are numbered and summed in ranges of (conversation, turn), so one very
long conversation spans many tasks; a beginning that most conversations share is
counted before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.contraction import subtree_sums
from clinicflow.llm.tables import read
from clinicflow.session import reliable_checkpoints

WORD = r"[^\x20\x09-\x0D]+"
SIBLINGS = 20  # conversations that begin like the first of their block
STARTS = 4  # they take over 0 to 3 turns


def running(rows: DataFrame, group: str, order: list[str], values: list[str], total: Callable,
            plus: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace ``values`` by their running ``total`` within ``group``, in ``order``.

    A group may span several slices of the range order; the totals of its
    earlier slices, at most two rows for each slice, are handed on.
    """
    reliable_checkpoints(rows)
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.repartitionByRange(slices, group, *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    going_on = cut.groupBy("slice").agg(F.max(group).alias(group)).select(group).distinct()
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (cut.join(F.broadcast(going_on), group).groupBy(group, "slice").agg(*[total(v).alias(v) for v in values])
               .select(group, "slice", F.struct(*[total(v).over(before).alias(v) for v in values]).alias("earlier")))
    here = Window.partitionBy("slice", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.withColumns({v: total(v).over(here) for v in values}).join(F.broadcast(earlier), [group, "slice"], "left")
    return summed.select(*[plus(F.col(c), F.coalesce(f"earlier.{c}", F.lit(0))).alias(c) if c in values else c
                           for c in rows.columns])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, n, a, b, words) of every turn: its number from 1, two hashes and its number of words.

    Turns go by ``turn``, null first; equal ones by role and by the beginning of
    their text.  A null role or text is empty; rows without conv_id are left out.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("n"))
    return running(turns, "conv_id", ["turn", "role", "start", "a"], ["n"], F.sum, lambda x, y: x + y) \
        .select("conv_id", "n", "a", "b", "words")


def with_shared_starts(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let conversations begin like the first of their block of ``SIBLINGS``.

    How many turns they take over, instead of as many of their own, follows from
    a checksum of their id.  Returns the new turns (conv_id, n, a, b, words) and the
    length of each conversation (conv_id, turns), which may be 0.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("n").alias("turns"))
    first = lengths.select(F.col("conv_id").alias("first"), F.col("turns").alias("there"))
    start = F.crc32(F.col("conv_id").cast("string").cast("binary")) % STARTS
    plan = (lengths.withColumns({"start": start, "first": F.col("conv_id") - F.col("conv_id") % SIBLINGS})
            .join(first, "first", "left").withColumn("taken", F.least("start", F.coalesce("there", F.lit(0)))).checkpoint())
    taken = (plan.select(F.col("conv_id").alias("to"), F.col("first").alias("conv_id"), "taken")
             .join(turns.where(F.col("n") < STARTS), "conv_id").where("n <= taken").select("to", "n", "a", "b", "words"))
    own = (turns.join(plan.select("conv_id", "start", "taken"), "conv_id").where("n > start")
           .select("conv_id", (F.col("n") - F.col("start") + F.col("taken")).alias("n"), "a", "b", "words"))
    length = F.col("taken") + F.greatest(F.col("turns") - F.col("start"), F.lit(0))
    return own.union(taken), plan.select("conv_id", length.alias("turns"))


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = zip(batch["a"].tolist(), batch["b"].tolist(), batch["conv_id"].tolist())
        found = [(*key, [r[2] for r in same]) for key, same in groupby(rows, key=lambda r: r[:2])]
        yield pd.DataFrame([(a, b, ids[0], ",".join(map(str, ids))) for a, b, ids in found], columns=["a", "b", "first", "ids"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"].tolist(), batch["b"].tolist(), batch["ids"]):
            if key == (a, b):
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of the ids that share a name (a, b), ascending, joined by commas.

    Ids are joined in ranges first, so the task that digests a name with very
    many ids reads few rows, and never holds them together.
    """
    slices = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["a", "b", "conv_id"]
    return (ends.select(*order).repartitionByRange(slices, *order).sortWithinPartitions(*order)
            .mapInPandas(_joined_ids, "a long, b long, first long, ids string")
            .repartition(slices, "a", "b").sortWithinPartitions("a", "b", "first")
            .mapInPandas(_digests, "a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row for each different beginning of conversations, from the empty one on.

    ``turns`` has (conv_id, n, a, b, words), n from 1 without gaps; ``lengths``
    (conv_id, turns) names every conversation, also those without turns.  Gives
    conv_id (the smallest with this beginning), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (words that needn't be handled again, in the
    whole subtree) and ends_sha256 (of the ids of conversations that end here).
    """
    reliable_checkpoints(turns)
    own = turns.select("conv_id", "n", "words", *[F.xxhash64("n", c).alias(c) for c in "ab"],
                       *[F.xxhash64("n", c).alias(f"own_{c}") for c in "ab"])
    named = running(own, "conv_id", ["n"], ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    parent = F.struct(*[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(c) for c in "ab"])
    root = lengths.select("conv_id", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("words"),
                          F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("id"),
                          F.lit(None).cast("struct<a:long,b:long>").alias("parent"))
    members = named.select("conv_id", "n", "words", F.struct("a", "b").alias("id"), parent.alias("parent")).union(root).checkpoint()
    nodes = members.groupBy("id").agg(F.min("conv_id").alias("conv_id"), F.max("n").alias("depth"), F.max("parent").alias("parent"),
                                      F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"))
    children = nodes.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = (nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumns({"n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"),
                           "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}).checkpoint())
    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    ends = members.join(lengths.withColumnRenamed("turns", "n"), ["conv_id", "n"]).select("id.*", "conv_id")
    digests = id_digests(ends).select(F.struct("a", "b").alias("id"), "ends_sha256")
    above = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(sums, "id").join(digests, "id", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_tree(spark: SparkSession, base: str) -> DataFrame:
    """The tree of shared beginnings of all conversations, after giving blocks of them common starts."""
    reliable_checkpoints(spark)
    turns, lengths = with_shared_starts(numbered_turns(read(spark, base, "conversations")).checkpoint())
    return prefix_tree(turns, lengths)
