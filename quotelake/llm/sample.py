"""Labelled texts for training: all of them, or bounded samples."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.plans.checkpoints import shared_checkpoint_dir

#: Rows of the table of bits that tells labelled documents from most others, each with 64 bits; this bounds what is broadcast.
FILTER_ROWS = 1 << 20


def labelled_texts(docs: DataFrame, label: str, labels: DataFrame, *also: str) -> DataFrame:
    """All texts of ``docs (doc_id, text)`` with a value in ``labels (doc_id)``, whole, as ``hash``, ``text``, ``label`` and the columns ``also``.

    A text that several documents share is taken once for each label.  The result is stored in
    the shared work folder.  A table of bits holds back most texts without a label, so
    that they are not moved to find the labels of the others.
    """
    spark = docs.sparkSession
    folder = f"{shared_checkpoint_dir(spark)}/labelled-{uuid.uuid4().hex}"
    texts = docs.where(F.length("text") > 0).select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *also).withColumn("hash", F.xxhash64("text"))
    known = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").cast("long"), label)
    chosen = texts.select("doc_id", "hash").join(known, "doc_id").groupBy("hash", label).agg(F.min("doc_id").alias("doc_id")).checkpoint()
    key = F.xxhash64("doc_id")
    row, bit = F.shiftrightunsigned(key, 6) % FILTER_ROWS, key.bitwiseAND(F.lit(63)).cast("int")
    bits = chosen.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    likely = texts.withColumn("_row", row).join(F.broadcast(bits), "_row").where(F.getbit("_bits", bit) == 1)
    # Repeated rows of a document already lie together after the join.
    once = likely.join(chosen, ["doc_id", "hash"]).groupBy("doc_id", "hash", label).agg(*[F.min(c).alias(c) for c in ("text", *also)])
    once.select("hash", "text", label, *also).write.parquet(folder)
    return spark.read.parquet(folder)


def labelled_sample(docs: DataFrame, label: str, per_label: int, *also: str, labels: DataFrame | None = None) -> pd.DataFrame:
    """Up to ``per_label`` different texts of each value of ``label``, whole, as ``text``, ``label`` and the columns ``also``.

    The label is a column of ``docs (text)``, or of ``labels (doc_id)`` if that is given.  Those
    texts with the smallest hashes are taken, each once however many copies it has,
    so the sample is the same for every partitioning.  Hashes are all that is moved to choose
    them, and the chosen texts are then read by a second scan.  ``label`` must have few
    values: all texts taken come to the driver.  Null labels and null or empty texts teach nothing.
    """
    shared_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.length("text") > 0).withColumn("text", F.col("text").cast("string")).withColumn("_hash", F.xxhash64("text"))
    known = texts.select("_hash", label) if labels is None else texts.select("doc_id", "_hash").join(labels.select("doc_id", label), "doc_id")
    known = known.where(F.col(label).isNotNull()).select("_hash", F.col(label).alias("_label")).distinct().checkpoint()
    # Hashes are even over their range: twice the share that is wanted of it surely holds enough.
    shares = known.groupBy("_label").agg((2.0 * per_label / F.count("*")).alias("_share"))
    known = known.join(F.broadcast(shares), "_label").where(F.col("_hash") / 2.0**64 + 0.5 < F.col("_share")).drop("_share")
    place = F.row_number().over(Window.partitionBy("_label").orderBy("_hash"))
    chosen = known.withColumn("_place", place).where(F.col("_place") <= per_label).drop("_place")
    found = texts.join(F.broadcast(chosen), "_hash").groupBy("_label", "_hash").agg(F.min("text").alias("text"), *[F.min(c).alias(c) for c in also])
    return found.select("text", F.col("_label").alias(label), *also).toPandas().sort_values([label, "text"], ignore_index=True)
