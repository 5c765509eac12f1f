"""Shards of nearly equal size by histogram sort.

Equal texts stay in one shard.  Groups of them that are large for a cut, at
most a few hundred, are placed first, each in the emptiest shard.  Everything else is
ordered by a hash of its text, then of its id, and fills up the shards: to find
the keys that cut this order, each round counts the exact bytes below a grid of
candidate keys, over all partitions, and looks closer only between the two
candidates around each missing cut.  When every cut is within tolerance, the
rows are exchanged once, by key range.

Only a group for which no shard has room is cut itself.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import read
from clinicflow.operators.ids import global_row_number
from clinicflow.session import reliable_checkpoints

SHARDS = 8
TOLERANCE = 0.01
_BITS = 12  # of the key that one round looks at: 4096 candidates
_KEY = ("key_text", "key_row")


def with_keys(docs: DataFrame) -> DataFrame:
    """Add the two words of the sort key and ``size``: the text's UTF-8 bytes plus one."""
    return docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "key_text": F.coalesce(F.xxhash64("text"), F.lit(0)), "key_row": F.xxhash64("doc_id")})


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the 128-bit key as hexadecimal text, which sorts as the key does."""
    # flipping the sign bit makes unsigned text order follow signed order
    words = [F.lpad(F.hex(F.col(c).bitwiseXOR(F.lit(-1 << 63))), 16, "0") for c in _KEY]
    return F.substring(F.concat(*words), 1, bits // 4)


def place_large_groups(rows: DataFrame, share: float, shards: int = SHARDS,
                       tolerance: float = TOLERANCE) -> tuple[dict[int, int], list[float]]:
    """Shards of the large groups of equal texts by ``key_text``, and the bytes that each shard has left.

    ``share`` is the size of a shard.  A group is large above ``tolerance`` of it, so there are at most
    ``shards / tolerance`` of them.  From the largest on, each goes to the
    shard with most room.  One that doesn't fit there is left to be cut.
    """
    groups = rows.groupBy("key_text").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    large = groups.where((F.col("size") > share * tolerance) & (F.col("n") > 1)).collect()
    room, placed = [share] * shards, {}
    for text, size, _ in sorted(large, key=lambda g: (-g["size"], g["key_text"])):
        shard = max(range(shards), key=lambda s: (room[s], -s))
        if size <= room[shard]:
            placed[text] = shard
            room[shard] -= size
    return placed, room


def find_cuts(rows: DataFrame, room: list[float], near: float) -> list[str]:
    """The first keys (hexadecimal, any length) of the second shard and those after it.

    ``rows`` has ``size`` and the key, and fills the ``room`` (bytes) of each
    shard.  A cut is good if the bytes below it are within ``near`` of those
    wanted; otherwise the search goes on down to single rows and takes the
    nearest.
    """
    goal = dict(enumerate(accumulate(room[:-1]), 1))  # bytes wanted below each cut
    cuts: dict[int, str] = {}
    open_ = {"": (0, list(goal))}  # key prefix: bytes below it, cuts to find inside
    for bits in range(_BITS, 129, _BITS):
        if not open_:
            break
        inside = rows if bits == _BITS else rows.where(_prefix(bits - _BITS).isin(list(open_)))
        cells = inside.groupBy(_prefix(bits).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        found = sorted(cells.collect())  # at most 4096 cells for each open cut
        closer: dict[str, tuple[int, list[int]]] = {}
        for prefix, (below, wanted) in open_.items():
            for cell, size, n in found:
                if not cell.startswith(prefix):
                    continue
                for k in [k for k in wanted if below <= goal[k] < below + size]:
                    off = min(goal[k] - below, below + size - goal[k])
                    if off <= near or n == 1 or bits + _BITS > 128:
                        # "g" sorts behind every hexadecimal digit: the cut lies behind this cell
                        cuts[k] = cell if goal[k] - below <= size / 2 else cell + "g"
                    else:
                        closer.setdefault(cell, (below, []))[1].append(k)
                below += size
        open_ = closer
    return [cuts.get(k, "g") for k in goal]  # without a cut: the shards behind it get none of these rows


def with_shards(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard``, from 0, to rows that have ``size`` and the key."""
    sizes = rows.select("size", *_KEY)
    share = (sizes.agg(F.sum("size")).first()[0] or 0) / shards
    placed, room = place_large_groups(sizes, share, shards, tolerance)
    groups = rows.sparkSession.range(1).select(F.explode(F.map_from_arrays(
        F.lit(list(placed)).cast("array<long>"), F.lit(list(placed.values())).cast("array<int>")))
        .alias("key_text", "_placed"))
    groups = F.broadcast(groups)  # at most shards / tolerance rows
    rest = sizes.join(groups, "key_text", "left_anti")
    cuts = find_cuts(rest, room, share * tolerance)
    key = _prefix(128)
    cut = sum((F.when(key >= c, 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")
    return rows.join(groups, "key_text", "left").withColumn("shard", F.coalesce("_placed", cut)).drop("_placed")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> None:
    """Write ``docs`` under ``path``, one folder ``shard=N`` for each shard, in key order.

    A null text counts one byte.  Columns named ``shard``, ``size``,
    ``key_text``, ``key_row`` or ``_placed`` are replaced by this operator's own or dropped.
    """
    keyed = with_keys(docs)
    (with_shards(keyed, shards, tolerance).repartitionByRange("shard", *_KEY)
     .sortWithinPartitions("shard", *_KEY).drop("size", *_KEY).write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document and its place there, counted from 0 without gaps."""
    reliable_checkpoints(spark)
    docs = with_keys(read(spark, base, "documents").select("doc_id", "text"))
    rows = docs.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       *_KEY).checkpoint()
    placed = global_row_number(with_shards(rows), ["shard", *_KEY, "doc_id"], "place")
    before = {r["shard"]: r["place"] for r in placed.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    first = F.lit(0)
    for shard, place in before.items():
        first = F.when(F.col("shard") == shard, place).otherwise(first)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         (F.col("place") - first).cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
