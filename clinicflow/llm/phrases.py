"""Phrases of two to four words that stand together more often than their parts.

Every place in a text begins one window: its word and the next three, filled up
with nulls at the end of a piece.  Only these longest windows are counted.  A
shorter phrase is the beginning of some windows, so a ROLLUP over the four
columns sums its count from them, down to the number of all words.

Most windows occur once and can't hold a frequent phrase.  Two passes before
count runs of two, then of three words by hash and keep a table of bits for each,
set for every run that is frequent enough; a window is filled up with nulls from
the first word that completes a rarer run.  The tables have a fixed size.  When
they fill up, fewer windows are cut short and more are counted, but the result
stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import read
from clinicflow.session import reliable_checkpoints

LEAST = 30
LONGEST = 4
TOP = 2000
INSIDE = 80  # percent of a phrase's occurrences inside one longer phrase from which it is no phrase of its own
SCALE = 2_000_000
_BREAK = r"[.,;:!?\x0A-\x0D]"
_SPACE = r"[\x20\x09]+"
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_BITS = 1 << 25


def windows(docs: DataFrame, length: int = LONGEST) -> DataFrame:
    """(lang, w1, w2, ...): the window that begins at each word of ``docs`` (lang, text).

    A null text has no words; a null lang is ``und``.
    """
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split("text", _BREAK)).alias("piece"))
    # most pieces need neither of the slower calls: translate() reads letter by letter, a pattern is built anew each time
    lower = F.when(F.lower("piece") == F.col("piece"), F.col("piece")).otherwise(F.translate(
        "piece", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    spaced = F.when(F.contains("piece", F.lit("\t")) | F.contains("piece", F.lit("  ")),
                    F.regexp_replace("piece", _SPACE, " ")).otherwise(F.col("piece"))
    words = (pieces.withColumn("piece", lower).withColumn("piece", spaced)
             .select("lang", F.split(F.btrim("piece"), " ").alias("words")))
    lead = [F.col("words").alias("w1"), *[F.slice("words", i, F.size("words")).alias(f"w{i}") for i in range(2, length + 1)]]
    # a blank piece gives one empty word; asked for any earlier, the filter would split each piece a second time
    return words.select("lang", F.inline(F.arrays_zip(*lead))).where("w1 != ''")


def _place(words: list[str]) -> Column:
    """The bit of a run of words."""
    return F.pmod(F.xxhash64("lang", *words), F.lit(_BITS))


def cut_windows(docs: DataFrame, length: int, tables: dict[int, Column]) -> DataFrame:
    """The windows of ``docs``, filled up from the first word that completes a rare run.

    ``tables`` has the bits of frequent runs by their number of words.
    """
    def frequent(words: list[str]) -> Column:
        place = _place(words)
        return F.getbit(F.element_at(tables[len(words)], (F.floor(place / 64) + 1).cast("int")), (place % 64).cast("int")) == 1

    cut = windows(docs, length)
    for i in range(1, length):
        whole = F.col(_WORDS[i]).isNotNull() & F.col(_WORDS[i - 1]).isNotNull()
        for size in tables:
            if size <= i + 1:
                whole = whole & frequent(_WORDS[i + 1 - size:i + 1])
        cut = cut.withColumn(_WORDS[i], F.when(whole, F.col(_WORDS[i])))
    return cut


def frequent_runs(docs: DataFrame, length: int, least: int, tables: dict[int, Column]) -> Column:
    """A table of ``_BITS`` bits as one array: set where a run of ``length`` words occurs ``least`` times."""
    words = _WORDS[:length]
    runs = (cut_windows(docs, length, tables).where(F.col(words[-1]).isNotNull())
            .groupBy(F.xxhash64("lang", *words).alias("run")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
            .select(F.pmod("run", F.lit(_BITS)).alias("bit")))
    # one row for each 64 bits, also where none is set
    cells = (runs.selectExpr("bit div 64 as i", "shiftleft(1L, cast(bit % 64 as int)) as bits")
             .union(docs.sparkSession.range(_BITS // 64).selectExpr("id", "0L")).groupBy("i").agg(F.bit_or("bits").alias("bits")))
    return (cells.agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "bits"))), lambda x: x["bits"]).alias("bits"))
            .checkpoint().scalar())


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, words, f) of every phrase of one to four words that occurs ``least`` times, and of the empty phrase.

    The empty phrase, one for each language, has the number of all words.
    """
    reliable_checkpoints(docs)
    tables: dict[int, Column] = {}
    for length in range(2, LONGEST):
        tables[length] = frequent_runs(docs, length, least, tables)
    counted = cut_windows(docs, LONGEST, tables).groupBy("lang", *_WORDS).agg(F.count(F.lit(1)).alias("n"))
    sums = counted.rollup("lang", *_WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # a level's last word is null where the windows were shorter: no phrase of that length
    size = F.lit(LONGEST) - F.bit_count("level")
    words = F.array_compact(F.array(*_WORDS))
    return (sums.withColumns({"size": size, "words": words})
            .where((F.col("size") >= 0) & (F.size("words") == F.col("size")) & ((F.col("f") >= least) | (F.col("size") == 0)))
            .select("lang", "words", "f"))


def _text(words: Column | str) -> Column:
    return F.array_join(words, " ")


def with_weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut into two parts that speaks least for each phrase.

    ``phrases`` has lang, phrase, words and a, its count; ``counts`` the count f of
    every part.  Products take 38 digits, so counts may be of any size.
    """
    each = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    each = each.select("lang", "phrase", "a", "k", _text(F.slice("words", 1, F.col("k"))).alias("left"),
                       _text(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right"))
    for part, out in (("left", "l"), ("right", "r")):
        each = each.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(out)), ["lang", part])
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCALE}) div (l + r)")
    weakest = each.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def parts_of_longer(phrases: DataFrame, inside: int = INSIDE) -> DataFrame:
    """(lang, phrase) of phrases that mostly occur inside one longer phrase of ``phrases``."""
    size = F.size("words")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: _text(F.slice("words", at, n)))))
    longer = (phrases.where(size > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (phrases.join(longer, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("a") * inside)
            .select("lang", "phrase"))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, inside: int = INSIDE) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    ``a`` is the phrase's count, ``l`` and ``r`` those of the two parts, ``n``
    that of all words; the score is high if the parts seldom stand alone.
    Repeated rows count each time; a language without frequent phrases has no row.
    """
    counts = phrase_counts(docs, least).withColumn("phrase", _text("words")).checkpoint()
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("f", "a")
    own = with_weakest_cut(phrases, counts).join(parts_of_longer(phrases, inside), ["lang", "phrase"], "left_anti")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", place).where(F.col("rank") <= top)
    words = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases that stand out in each language of the documents."""
    return collocations(read(spark, base, "documents").select("lang", "text"))
