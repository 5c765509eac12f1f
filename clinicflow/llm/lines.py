"""Repeated lines: which lines of each document stay when every line is kept once.

Lines are compared by a 128-bit hash of their key: white space stripped at both
ends, A-Z in lower case.  Hashes are dealt out by range and sorted by hash,
document and place, so the first row of a hash is its first occurrence and all
others are read off in one pass.  A line that a third of all documents hold
spans several ranges; what the earlier ones saw of it is handed to the later
ones, one row for each range.

The result is a map of each document's lines instead of its text: the runs of
lines that stay, ``[begin, end)``, a few numbers however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import read
from clinicflow.session import reliable_checkpoints

SHORTEST = 10
_SPACE = " \t\n\x0b\x0c\r"
_LAST = (1 << 63) - 1
_HASH = ["high", "low"]


def lines_of(text: str) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: str) -> Column:
    return F.translate(F.btrim(F.col(line), F.lit(_SPACE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def repeated_lines(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc, version, line) of every line whose key an earlier document holds.

    ``docs`` has doc (a long that orders documents), version and text.  Keys
    under ``shortest`` characters are never repeated lines.
    """
    reliable_checkpoints(docs)
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*_HASH, "doc", "version", "line"]
    lines = (docs.select("doc", "version", F.posexplode(lines_of("text")).alias("line", "words"))
             .withColumn("key", line_key("words")).where(F.char_length("key") >= shortest)
             .select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc", "version", "line")
             .repartitionByRange(slices, *order).sortWithinPartitions(*order)
             .withColumn("slice", F.spark_partition_id()).checkpoint())
    # only a slice's last hash can go on in the next one
    last = lines.groupBy("slice").agg(F.max(F.struct(*_HASH)).alias("last")).select("last.*").distinct()
    going_on = lines.join(F.broadcast(last), _HASH).groupBy(*_HASH).agg(F.min("doc").alias("earlier"))
    first = F.first("doc").over(Window.partitionBy("slice", *_HASH).orderBy("doc", "version", "line"))
    return (lines.withColumn("first", first).join(F.broadcast(going_on), _HASH, "left")
            .where(F.col("doc") > F.least("first", "earlier")).select("doc", "version", "line"))


def with_line_maps(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept``, the runs of lines that stay, to ``docs`` (doc_id, text).

    A line goes if a document with a smaller doc_id holds its key; within one
    document, repeats stay.  Rows with equal doc_id are one document; rows
    without doc_id are one too, behind all others.  Columns of ``docs`` named
    ``doc``, ``version``, ``gone``, ``n_lines``, ``n_dropped`` or ``kept`` are replaced or dropped.
    """
    docs = docs.drop("doc", "version", "gone", "n_lines", "n_dropped", "kept")
    named = docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "version": F.xxhash64("text")})
    gone = (repeated_lines(named.select("doc", "version", "text"), shortest)
            .groupBy("doc", "version").agg(F.sort_array(F.collect_set("line")).alias("gone")))
    runs = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform("gone", lambda i: i + 1)).alias("begin"),
                        F.concat("gone", F.array("n_lines")).alias("end"))
    return (named.join(gone, ["doc", "version"], "left")
            .withColumns({"gone": F.coalesce("gone", F.array().cast("array<int>")), "n_lines": F.size(lines_of("text"))})
            .withColumns({"n_dropped": F.size("gone"), "kept": F.filter(runs, lambda r: r["begin"] < r["end"])})
            .select(*docs.columns, "n_lines", "n_dropped", "kept"))


def kept_text(text: str, kept: str) -> Column:
    """The lines of ``text`` that the map ``kept`` names, joined again."""
    lines = lines_of(text)
    runs = F.transform(kept, lambda r: F.slice(lines, r["begin"] + 1, r["end"] - r["begin"]))
    return F.array_join(F.flatten(runs), "\n")


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    text = F.when(F.col("n_dropped") > 0, kept_text("text", "kept")).otherwise(F.coalesce("text", F.lit("")))
    return with_line_maps(read(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(text, 256).alias("kept_sha256"))
