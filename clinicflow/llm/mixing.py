"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  As many whole passes over the source as
fit are taken first.  For the rest, each document draws an exponential key
scaled by its quality weight (Efraimidis and Spirakis): sorted by this key,
any first part of the source is a weighted sample without replacement, and the
running sum of sizes says where the budget ends.

Keys come from document ids, so another run makes the same mix.  The running
sum is taken over balanced slices, so one very large source is no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import read
from clinicflow.operators.ids import global_row_number, global_running_sum
from clinicflow.operators.joins import checked_broadcast
from clinicflow.session import reliable_checkpoints

WEIGHTS = (5, 2, 1)
TOTAL = 1.5
MOST = 2
QUALITY = {0: 0.5, 1: 2.0}  # weight of a document by its quality label; 1 without label
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL,
                   most: float = MOST) -> DataFrame:
    """(source, source_size, target, before) for ``sizes`` (source, size).

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``total`` times all words.  No target is above ``most`` times its source's
    size: what is above goes to the other sources by weight, again and again.
    ``before`` is the size of all sources in front.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("last", F.col("source").isNull()).withColumn("name", F.coalesce("source", F.lit(""))))
    ranked = global_row_number(sources, ["last", "name"], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = global_running_sum(ranked.withColumn("weight", weight), ["place"], F.col("source_size"), "upto")
    ranked = ranked.withColumn("most", F.col("source_size") * most).checkpoint()
    all_words, share, full = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:  # words for each unit of weight, raised until no further source is full
        is_full = F.col("most") <= F.col("weight") * share
        n, taken, open_ = ranked.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("most"))),
                                     F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not open_:
            break
        full, share = n, (total * all_words - (taken or 0)) / open_
    return ranked.select("source", "place", "source_size",
                         F.least("most", F.col("weight") * share).cast("double").alias("target"),
                         (F.col("upto") - F.col("source_size")).alias("before"))


def mixed(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL,
          most: float = MOST) -> DataFrame:
    """How often the mix takes each document: (doc_id, size, source_size, target, copies).

    ``docs`` has doc_id, source, size and a positive ``weight``; null sources
    are one source.  The document at which a budget ends is taken if that
    brings the source nearer to its target.
    """
    reliable_checkpoints(docs)
    docs = docs.select("doc_id", "source", "size", "weight").checkpoint()
    targets = source_targets(docs, weights, total, most).checkpoint()
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = (docs.withColumn("key", -F.log(chance) / F.col("weight"))
             .join(checked_broadcast(targets.withColumnRenamed("source", "_source"), targets.count()),
                   F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    summed = global_running_sum(keyed, ["place", "key", "doc_id"], F.col("size"), "upto")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    middle = F.col("upto") - F.col("before") - F.col("size") / 2
    return summed.select("doc_id", "size", "source_size", "target",
                         (passes + F.when(middle < rest, 1).otherwise(0)).cast("int").alias("copies"))


def with_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """(doc_id, source, size, weight) of ``docs``: words in the text, and weight by quality label."""
    labels = read(spark, base, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.coalesce(*[F.when(F.col("quality") == q, w) for q, w in QUALITY.items()], F.lit(1.0))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.select("doc_id", "source", size.alias("size")).join(labels, "doc_id", "left")
            .select("doc_id", "source", "size", weight.alias("weight")))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The words that the mix takes from every document, repeats counted."""
    docs = with_quality(spark, read(spark, base, "documents"), base)
    return mixed(docs).select("doc_id", "size", "source_size", "target",
                              (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mix itself: each document as often as it is taken (rows that repeat a doc_id: all alike)."""
    copies = (mixed(with_quality(spark, docs, base)).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_doc")).agg(F.max("copies").alias("_copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc")))
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy"))
