"""Exact duplicates: an extendible hash index of repeated texts, kept on shared files.

Texts are equal when they are identical without their white space.  Every text has a
64-bit key, and a directory divides the range of keys into buckets by their
first bits.  It doubles while a bucket holds too many texts, which splits only that
bucket.  Texts whose keys meet are chained and compared byte by byte.  Other
texts are never moved: a small table of bits, one of which stands for each repeated
key, holds them back where they are read.

Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.plans.checkpoints import shared_checkpoint_dir

#: Texts that a bucket may hold before it is split.
BUCKET_TEXTS = 1_000_000
#: The directory never looks at more than this many first bits of a key.
DIRECTORY_BITS = 16
#: Rows of the table of repeated keys, each with 64 bits; this bounds what is broadcast.
FILTER_ROWS = 1 << 20
#: Groups with more than this part of all documents are looked up by broadcast; there are fewer of them than this.
HOT_PART = 1000

_BLANKS = " \t\n\x0b\f\r"


def _filter_row() -> Column:
    return F.shiftrightunsigned("key", 6) % FILTER_ROWS


def text_key(bare: str) -> Column:
    """The 64-bit key of the text in column ``bare``."""
    return F.xxhash64(bare)


def _with_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text without white space, its key and the code points of the whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), _BLANKS, text)
    rows = docs.select(F.col("doc_id").cast("long"), bare.alias("bare"), F.char_length(text).alias("points"))
    return rows.withColumn("key", text_key("bare"))


def bucket_directory(keys: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """``cell, depth, bucket`` for the first bits of ``keys (key, texts)``: which bucket holds which range of keys.

    ``bucket`` is the first ``depth`` bits of its keys.  The directory starts with one
    bucket and doubles as long as one holds more than ``bucket_texts`` texts.
    """
    cell = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)
    directory = keys.groupBy(cell.alias("cell")).agg(F.sum("texts").alias("texts")).withColumn("depth", F.lit(0)).checkpoint()
    slot = F.expr(f"shiftright(cell, {DIRECTORY_BITS} - depth)")
    for depth in range(DIRECTORY_BITS):
        overfull = directory.where(F.col("depth") == depth).groupBy(slot.alias("slot")).agg(F.sum("texts").alias("held")).where(F.col("held") > bucket_texts)
        if overfull.isEmpty():
            break
        split = directory.withColumn("slot", slot).join(overfull, "slot", "left")
        deeper = (F.col("depth") == depth) & F.col("held").isNotNull()
        directory = split.select("cell", "texts", (F.col("depth") + deeper.cast("int")).alias("depth")).checkpoint()
    return directory.select("cell", "depth", slot.alias("bucket"))


def compare_texts(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Groups of equal texts among those whose key is in ``repeated (key)``: ``key, digest, keep_id, group_size``.

    The texts of one key are told apart by their bytes, so a key that different texts
    share gives a chain of groups.  Copies are combined before they are moved.
    """
    bits = repeated.groupBy(_filter_row().alias("row")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
    texts = _with_key(docs).withColumn("row", _filter_row()).join(F.broadcast(bits), "row").where(F.expr("getbit(bits, cast(key & 63 as int)) = 1"))
    groups = texts.groupBy("key", "bare").agg(F.min(F.struct(-F.col("points"), "doc_id")).alias("first"), F.count("*").alias("group_size"))
    return groups.where("group_size > 1").select("key", F.unhex(F.sha2("bare", 256)).alias("digest"), F.col("first.doc_id").alias("keep_id"), "group_size")


def write_index(docs: DataFrame, entries: DataFrame, folder: str, bucket_texts: int = BUCKET_TEXTS) -> None:
    """Write the groups of equal texts in ``docs`` to a new ``folder``, one subfolder for each bucket, in order of their keys."""
    repeated = entries.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1").select("key", F.lit(1).alias("texts")).checkpoint()
    directory = bucket_directory(repeated, bucket_texts)
    groups = compare_texts(docs, repeated).withColumn("cell", F.shiftrightunsigned("key", 64 - DIRECTORY_BITS))
    placed = groups.join(F.broadcast(directory), "cell").drop("cell")
    placed.repartitionByRange("depth", "bucket", "key").sortWithinPartitions("depth", "bucket", "key").write.partitionBy("depth", "bucket").parquet(folder)


def exact_duplicates(docs: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, the row with the most code points stays, then that with the
    smallest ``doc_id``.  A null text counts as empty, and all empty texts are equal.
    A null ``doc_id`` comes before any other.  Repeated rows are copies of each other;
    if their ``doc_id`` stays, ``kept`` is true for each.
    """
    folder = f"{shared_checkpoint_dir(docs.sparkSession)}/exact-{uuid.uuid4().hex}"
    entries = _with_key(docs).select("doc_id", "key", F.unhex(F.sha2("bare", 256)).alias("digest"))
    entries.write.parquet(f"{folder}/entries")
    entries = docs.sparkSession.read.parquet(f"{folder}/entries")
    write_index(docs, entries, f"{folder}/index", bucket_texts)
    schema = "key long, digest binary, keep_id long, group_size long"
    index = docs.sparkSession.read.schema(schema).parquet(f"{folder}/index")
    # Rows of a very large group find it by broadcast, so that they never gather in one task.
    least = entries.count() // HOT_PART
    hot, other = F.broadcast(index.where(F.col("group_size") > least)), index.where(F.col("group_size") <= least)
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    found = entries.join(hot, ["key", "digest"]).select(columns)
    rest = entries.join(hot, ["key", "digest"], "left_anti").join(other, ["key", "digest"], "left").select(columns)
    alone = F.col("group_size").isNull()
    return found.union(rest).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
