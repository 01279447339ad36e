"""Exact duplicates through an extendible-hash index that is kept as shared files.

Texts are equal when they are the same, byte for byte, after every run of white
space has become one space. Each distinct text has one entry in the index, which
names the row that stays and counts its copies.

The index is cut into buckets by the leading bits of a text's 64-bit hash. A
directory has one slot for every value of those bits; while some bucket holds too
many entries, the directory doubles by taking one more bit, and only overfull
buckets are split, the others keep several slots. A bucket is a range of hashes; one
task owns it and writes all its entries side by side into one file. Different texts
that share a hash are chained: they get places 0, 1, ... under that hash.

Bytes are compared only where two rows share a hash. Which rows those are is told
to the scan by a bit map of fixed size, so most unique texts never leave their
task; copies are folded into one row per task before they are sent, so a text that
a third of all rows repeat costs no task more than others. A map that has filled
up lets more texts through and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.session import work_dir
from billwright.sources.store import write_table

CAPACITY = 1 << 16
MAP_BITS = 26
HOT_SHARE = 1000
_BITMAP = 32768


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    # Single spaces, the usual case, match neither branch.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _slot(depth: int) -> Column:
    """The leading ``depth`` bits of the hash."""
    return (F.shiftrightunsigned("_hash", 64 - depth).cast("int") if depth else F.lit(0)).alias("slot")


def directory(entries: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """(slot, bucket, local_depth) for every slot in use, and the directory's depth.

    ``bucket`` is the first slot of the bucket that the slot belongs to. Entries with one hash cannot be parted, so
    doubling ends at 30 bits at the latest.
    """
    depth = max(-(-entries.count() // capacity) - 1, 0).bit_length()  # fewer slots cannot hold the entries
    while depth < 30 and not entries.groupBy(_slot(depth)).count().where(F.col("count") > capacity).isEmpty():
        depth += 1
    sizes = entries.groupBy(_slot(depth)).count()
    at_depth = sizes.withColumn("local_depth", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"))
    whole = Window.partitionBy("local_depth", "bucket")
    fits = (F.sum("count").over(whole) <= capacity) | (F.col("local_depth") == depth)
    slots = at_depth.withColumn("fits", fits).where("fits").groupBy("slot").agg(
        F.min(F.struct("local_depth", "bucket")).alias("b"))
    return slots.select("slot", "b.bucket", "b.local_depth"), depth


def _shares_hash(repeated: DataFrame, rows: DataFrame, map_bits: int) -> DataFrame:
    """The ``rows`` whose hash may be in ``repeated``: all that are, and few others while the map is not full.

    The map has 2**``map_bits`` bits in pieces of 4 KB, whatever the size of the tables.
    """
    cell = F.pmod("_hash", F.lit(1 << map_bits))
    piece = F.call_function("div", cell, F.lit(_BITMAP)).alias("_piece")
    place = (cell % _BITMAP).cast("int")
    pieces = repeated.select(piece, place.alias("_place")).groupBy("_piece").agg(
        F.bitmap_construct_agg("_place").alias("_map"))
    byte = F.conv(F.hex(F.substring("_map", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, place % 8).bitwiseAND(F.lit(1)) == 1
    return rows.withColumn("_piece", piece).join(F.broadcast(pieces), "_piece").where(is_set).drop("_piece", "_map")


def _compare_bytes(documents: DataFrame, repeated: DataFrame, text: str, map_bits: int) -> DataFrame:
    """(_hash, _digest, _place): the distinct texts of every repeated hash, in a chain ordered by digest."""
    keyed = documents.select(normalised(F.col(text)).alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    texts = _shares_hash(repeated, keyed, map_bits).groupBy("_hash", "_text").agg(F.lit(1).alias("_one"))
    chains = texts.select("_hash", F.unhex(F.sha2("_text", 256)).alias("_digest"))
    order = Window.partitionBy("_hash").orderBy("_digest")
    unlike = F.lag("_digest").over(order).eqNullSafe(F.col("_digest"))
    return chains.select(
        "_hash", "_digest", (F.row_number().over(order) - 1).alias("_place"),
        F.when(unlike, F.raise_error(F.lit("different texts share a hash and a SHA-256 digest"))).cast("boolean").alias("_clash"))


def find_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                    map_bits: int = MAP_BITS, index: str | None = None) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256, bucket, place) for every row of ``documents``.

    Of equal texts the row with the smallest key stays, and exactly one where rows repeat that key; a NULL key comes
    last. NULL texts are empty texts. ``text_sha256`` is the digest of the normalised text, ``bucket`` and ``place`` say
    where the index has it. The index is written to ``index``, a new folder, as ``directory`` and ``entries``; by
    default it goes to the session's work folder. Other columns of ``documents`` are not read.
    """
    spark = documents.sparkSession
    folder = index or work_dir(spark, "text-index")
    rows = documents.select(F.col(key).alias("_id"), normalised(F.col(text)).alias("_text")).select(
        "_id", F.xxhash64("_text").alias("_hash"), F.unhex(F.sha2("_text", 256)).alias("_digest"),
        F.monotonically_increasing_id().alias("_row"))
    rows = write_table(rows, f"{folder}/rows")
    classes = rows.groupBy("_hash", "_digest").agg(
        F.min(F.struct(F.col("_id").isNull().alias("_unnamed"), "_id", "_row")).alias("_first"), F.count(F.lit(1)).alias("_size"))
    classes = write_table(classes.select("_hash", "_digest", "_first._id", "_first._row", "_size"), f"{folder}/classes")
    repeated = classes.groupBy("_hash").agg(F.sum("_size").alias("_rows")).where("_rows > 1").select("_hash")
    compared = _compare_bytes(documents, repeated, text, map_bits).where("_clash IS NULL").drop("_clash")
    slots, depth = directory(classes, capacity)
    slots = write_table(slots, f"{folder}/directory")
    entries = classes.join(compared, ["_hash", "_digest"], "left").withColumn("slot", _slot(depth)).join(slots, "slot")
    entries = entries.select("bucket", "_hash", F.coalesce("_place", F.lit(0)).alias("_place"), "_digest",
                             F.col("_id").alias("_keep"), F.col("_row").alias("_keep_row"), "_size")
    entries = write_table(entries.repartition("bucket").sortWithinPartitions("bucket", "_hash", "_place"), f"{folder}/entries")
    return _placed(rows, entries).select(
        F.col("_id").alias(key), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_keep_row")).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"),
        "bucket", F.col("_place").alias("place"))


def _placed(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Each row beside its entry. Texts that hold more than one in ``HOT_SHARE`` of all rows are joined without a shuffle."""
    least = rows.count() // HOT_SHARE + 1
    hot = F.broadcast(entries.where(F.col("_size") > least))  # fewer than HOT_SHARE entries
    same = ["_hash", "_digest"]
    return rows.join(hot, same).unionByName(
        rows.join(hot, same, "left_anti").join(entries.where(F.col("_size") <= least), same))
