"""Document fingerprints from closed syncmers of words.

A run of ``RUN`` neighbouring words is an anchor if the word with the smallest
hash is its first or its last one.  That depends on the run alone, not on what
stands around it, so a passage has the same anchors in every document, at the
same distances from each other, and an edit changes only the anchors that it
touches.  About half of all runs are anchors, and of three neighbouring runs at
least one is.  In scripts written without spaces each letter counts as a word.
A text without an anchor, mostly one of fewer than four words, has the hash of
all its words instead.

All of it is Spark SQL: hashes, comparisons and filters over arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import read
from clinicflow.operators.ids import global_row_number

RUN = 4
_SPACE = r"[\x20\x09-\x0D]+"
# Thai, Lao, Burmese and Khmer letters, kana and Chinese characters
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF])"
_MASK = 0xFFFFFFFF


def with_anchors(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the 32-bit anchors of column ``text`` in text order (null text: as if empty).

    A column named ``_words`` is dropped.
    """
    words = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), _UNSPACED, " $1 "), _SPACE)
    steps = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))

    def anchor(first: Column, i: Column) -> Column:
        *inner, last = [F.get("_words", i + j) for j in range(1, RUN)]  # null behind the last word
        at_edge = last.isNotNull() & (F.least(first, last) <= F.least(*inner))
        return F.when(at_edge, F.xxhash64(first, *inner, last).bitwiseAND(F.lit(_MASK)))

    return (steps.withColumn(out, F.array_compact(F.transform("_words", anchor)))
            .withColumn(out, F.when(F.size(out) > 0, F.col(out))
                        .otherwise(F.array(F.xxhash64("_words").bitwiseAND(F.lit(_MASK)))))
            .drop("_words"))


def likeness(a: str, b: str) -> Column:
    """Shared anchors over all anchors of two fingerprints, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def as_text(anchors: str) -> Column:
    return F.array_join(F.transform(anchors, lambda a: F.hex(a)), " ")


def shared_anchors(docs: DataFrame) -> DataFrame:
    """(anchor, doc_id, place): where anchors stand that several documents share.

    ``place`` counts a document's anchors from 0; runs of equal steps in two
    documents show a shared passage.
    """
    placed = with_anchors(docs.select("doc_id", "text"), "text", "anchors").select(
        "doc_id", F.posexplode_outer("anchors").alias("place", "anchor"))  # never empty
    shared = (placed.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a != b").select("anchor"))
    return placed.join(shared, "anchor").select("anchor", "doc_id", "place")


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next larger doc_id (after the last: the first).

    A null doc_id comes first, and documents with the same id are ordered by a
    hash of their text.  Rows with the same id and text are followed alike, by
    the next different row, so every row of ``docs`` (doc_id and text) stays one.

    Only ids and hashes are numbered; each text then moves once to its own key
    and once to its neighbour's.
    """
    # a struct with a null in it equals its like, so that null ids find their followers
    docs = docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"))
    keys = global_row_number(docs.select("key").distinct(), ["key"], "place").checkpoint()
    follower = keys.select(F.col("key").alias("next_key"), F.col("place").alias("next_place"))
    after = F.col("place") % F.lit(keys.count() or 1) + 1
    pairs = keys.join(follower, after == F.col("next_place")).select("key", "next_key")
    # named only after the join, and of the same columns: both sides are one shuffle, which Spark then does once
    own, following = docs.alias("own"), docs.alias("following")
    paired = own.join(pairs.alias("pairs"), F.col("own.key") == F.col("pairs.key"))
    # of repeated rows one is handed on
    repeated = F.lag(F.lit(True)).over(Window.partitionBy("following.key").orderBy("following.key"))
    once = following.withColumn("_repeated", repeated).where("_repeated is null")
    return (paired.join(once, F.col("pairs.next_key") == F.col("following.key"))
            .select("own.key.doc_id", "own.text", F.col("following.text").alias("next_text")))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint, and how it compares with an edited text's and the next document's.

    In the edited text, the second half gave way to the start of the next document.
    Repeated rows and null ids give a row each; a null text counts as an empty one.
    """
    docs = read(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    docs = with_next(docs).withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                              F.substring("next_text", F.lit(1), half)))
    for text, out in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        docs = with_anchors(docs, text, out)
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
                       likeness("own", "changed").alias("near_edited"),
                       likeness("own", "following").alias("near_next"))
