"""Near-duplicate documents: bottom-k sketches, inverted lists, exact confirmation.

1. Every document becomes its set of word shingles, hashed by one function.
   Documents with equal sets form a class, named by its smallest ``doc_id``.
2. The smallest hashes of a set are its sketch.  Inverted lists of neighbouring
   retained values bring together classes that overlap: one value alone may
   be a phrase of countless unrelated texts, two neighbours rarely are.  In each
   list all members meet the same few pivots, so a list of a million costs a
   few million rows, not their square.
3. The union sketch of two classes estimates their similarity and drops pairs
   that are far apart.  What remains splits the classes into families.
   Where a list holds a passage of unrelated texts, its pivots say nothing about
   its other members.  These meet again in lists of their rarest retained values,
   which miss no pair that the estimate would let through.
4. The full sets of each family are compared exactly, which gives the links.
   A family larger than :data:`FAMILY_TEXTS` is first compared in parts that
   all hold the same pivots.  That joins most of it, and every text outside the
   largest group then meets the whole family, in blocks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components, release_finished_steps
from quotelake.llm.rows import slices
from quotelake.llm.text import hashed_words, mix
from quotelake.plans.checkpoints import broadcast_if_small, shared_checkpoint_dir

SKETCH = 64
#: Retained values of a sketch that are posted to inverted lists; of pairs at similarity 0.8 about two in a million share no two neighbours.
LISTED = 20
#: Bit masks that give each inverted list its pivots: the members whose masked ids are smallest.
PIVOT_MASKS = (0, 0x5555_5555_5555, 0x3333_3333_3333, 0x7FFF_FFFF_FFFF)
#: Members of a list of rare values that all meet each other; the members of a longer one become one family.
PAIRED = 32
#: How far below the threshold an estimated similarity may lie: over four standard errors of a 64-value sketch.
MARGIN = 0.3
#: Texts and words that one task compares exactly.
FAMILY_TEXTS, FAMILY_WORDS = 4096, 4_000_000
_ROTATION = 0x9E3779B97F4A7C15


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts of fewer words are one shingle, without words none."""
    words = hashed_words(column)
    hashes, first = words.hashes, words.first
    factors = [np.uint64(pow(_ROTATION, i + 1, 1 << 64)) for i in range(size)]
    full = max(0, len(hashes) - size + 1)
    shingles = np.zeros(full, np.uint64)
    for i, factor in enumerate(factors):
        shingles += hashes[i : i + full] * factor
    shingles = mix(shingles)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(shingles[a : b - size + 1]))
        elif b > a:
            whole = sum((int(h) * int(f) for h, f in zip(hashes[a:b], factors, strict=False)), b - a)
            out.append(mix(np.array([whole % (1 << 64)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, sketch`` per row; the key is null without words or without an id."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = shingle_sets(batch.column(1), size)
            named = batch.column(0).is_valid().to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(
                        [blake2b(s.tobytes(), digest_size=16).digest() if len(s) and n else None for s, n in zip(sets, named, strict=True)],
                        pa.binary(),
                    ),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "sketch"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sketched, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def posted_values(classes: DataFrame, threshold: float) -> DataFrame:
    """``(id, value)``: the inverted lists that each class is posted to."""
    # similar sets have long runs of common values; below two thirds they may have none, and single values are posted
    first, key = (2, "xxhash64(sketch[i], value)") if threshold > 2 / 3 else (1, "value")
    keys = F.expr(f"transform(slice(sketch, {first}, {LISTED}), (value, i) -> {key})")
    return classes.select("id", F.explode(keys).alias("value"))


def list_pivots(posted: DataFrame) -> DataFrame:
    """``value, members, pivots``: the size of each inverted list, and the members that all others meet."""
    masked = [F.min(F.col("id").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)) for m in PIVOT_MASKS]
    return posted.groupBy("value").agg(F.count("*").alias("members"), F.array_distinct(F.array(*masked)).alias("pivots"))


def candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of list members and pivots whose estimated similarity comes near the threshold."""
    posted = posted_values(classes, threshold)
    pivots = list_pivots(posted).where("members > 1").select("value", "pivots", F.explode("pivots").alias("pivot"))
    met = (
        posted.join(pivots, "value")
        .where("pivot < id or (pivot > id and not array_contains(pivots, id))")
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        .distinct()
    )
    return estimated_near(met, classes, threshold)


def estimated_near(met: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` of ``met`` whose union sketch comes near the threshold."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), "both"))
    return (
        met.join(classes.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .withColumn("both", union)
        .where(shared >= (threshold - MARGIN) * F.size("both"))
        .select("a", "b")
    )


def unsettled_classes(classes: DataFrame, families: DataFrame, threshold: float) -> DataFrame:
    """``id, family, sketch`` of the classes in lists that hold several families and two or more members besides the pivots."""
    posted = posted_values(classes, threshold)
    long = list_pivots(posted).where("members > size(pivots) + 1").select("value")
    placed = posted.join(broadcast_if_small(long), "value").join(families, "id", "left")
    placed = placed.select("id", "value", F.coalesce("family", "id").alias("family")).checkpoint()
    mixed = placed.groupBy("value").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    unsettled = placed.join(mixed, "value", "left_semi").select("id", "family").distinct()
    return classes.select("id", "sketch").join(unsettled, "id").checkpoint()


def pairs_by_rare_values(unsettled: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` that bring together all of ``unsettled (id, family, sketch)`` whose estimate comes near the threshold.

    With all values in one order, two sketches that share at least a share ``s`` of
    their values also share one of the first ``n - ceil(s * n) + 1`` of each.  The
    rarest values come first, so most lists are short and all their members meet.
    A list that stays long joins its members to one family, which is compared exactly.
    """
    values = unsettled.select("id", "family", F.explode("sketch").alias("value"))
    ordered = values.join(values.groupBy("value").count(), "value").groupBy("id", "family").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("ordered"))
    # rounded down a little, as the product may lie just above a whole number
    first = F.size("ordered") - F.ceil(F.size("ordered") * (threshold - MARGIN) - 1e-9).cast("int") + 1
    listed = ordered.select("id", "family", F.explode(F.slice("ordered", 1, F.least(first, F.size("ordered")))).alias("rare"))
    listed = listed.where("rare.count > 1").select("id", "family", F.col("rare.value").alias("value")).checkpoint()
    lists = listed.groupBy("value").agg(F.count("*").alias("members"), F.min("id").alias("least"), F.min("family").alias("low"), F.max("family").alias("high")).where("low < high").checkpoint()
    short = listed.join(lists.where(F.col("members") <= PAIRED).select("value"), "value")
    other = short.select("value", F.col("id").alias("b"), F.col("family").alias("other"))
    met = short.withColumnRenamed("id", "a").join(other, "value").where("a < b and family <> other").select("a", "b").distinct()
    joined = listed.join(lists.where(F.col("members") > PAIRED).select("value", "least"), "value").where("least < id")
    return estimated_near(met, unsettled, threshold).union(joined.select(F.col("least").alias("a"), F.col("id").alias("b")).distinct())


def candidate_families(classes: DataFrame, threshold: float) -> DataFrame:
    """``(id, family)`` of the classes that may have a link; no link leads out of a family."""
    pairs = candidate_pairs(classes, threshold).checkpoint()
    families = connected_components(pairs).withColumnRenamed("component", "family").checkpoint()
    unsettled = unsettled_classes(classes, families, threshold)
    if unsettled.isEmpty():
        return families
    return connected_components(pairs.union(pairs_by_rare_values(unsettled, threshold))).withColumnRenamed("component", "family")


def linked_groups(sets: list[np.ndarray], percent: int, ids: np.ndarray) -> np.ndarray:
    """For each set the smallest index that links reach; a link is 100 * intersection >= percent * union, or an equal id."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), sizes), count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        a, b = np.searchsorted(column, (start, start + 1024))
        block = np.zeros((n, 1024), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        overlap += block @ block.T
    near = np.empty((n, n), bool)
    for i in range(n):
        common = overlap[i].astype(np.int64)
        near[i] = (100 * common >= percent * (sizes[i] + sizes - common)) | (ids == ids[i])
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            reached = wave = near[i]
            while wave.any():
                wave = near[wave].any(axis=0) & ~reached
                reached = reached | wave
            group[reached] = i
    return group


def exact_links(docs: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the texts of each part of ``placed (id, family, part)``; a lone text is linked to itself."""

    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id").combine_chunks()
        ids = table.column("id").to_numpy()
        group = linked_groups(shingle_sets(table.column("text").chunk(0), size), percent, ids)
        return pa.table({"a": ids, "b": ids[group], "family": table.column("family")})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    return texts.join(broadcast_if_small(placed), "id").groupBy("family", "part").applyInArrow(confirm, "a long, b long, family long").checkpoint()


def _parts(members: str, words: str, share: int = 1) -> Column:
    """Into how many parts texts go so that each holds one ``share``-th of what a task compares."""
    return F.ceil(F.greatest(F.col(members) * share / FAMILY_TEXTS, F.col(words) * share / FAMILY_WORDS)).cast("int")


def _part(parts: str) -> Column:
    return F.expr(f"cast(pmod(xxhash64(id), {parts}) as int)")


def _each(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def confirmed_components(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """``(id, component)`` of the classes that exact links join within ``families (id, family, n_shingles)``."""
    sized = families.groupBy("family").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("words"))
    members = families.join(sized.withColumn("parts", _parts("members", "words")), "family").checkpoint()
    whole = exact_links(docs, members.where("parts = 1").select("id", "family", F.lit(0).alias("part")), size, percent)

    large = members.where("parts > 1")
    pivot = F.expr(f"pmod(xxhash64(id, 1), greatest(1, members div {max(1, FAMILY_TEXTS // 64)})) = 0")
    placed = large.select("id", "family", F.explode(F.when(pivot, _each("parts")).otherwise(F.array(_part("parts")))).alias("part"))
    links = exact_links(docs, placed, size, percent)
    blocks = exact_links(docs, _unjoined_against_all(large, connected_components(links)), size, percent)
    return whole.select(F.col("a").alias("id"), F.col("b").alias("component")).distinct().union(connected_components(links.union(blocks)))


def _unjoined_against_all(large: DataFrame, joined: DataFrame) -> DataFrame:
    """Placement of large families in which every text outside a family's largest group meets all texts of the family.

    A link that is still missing joins two groups, so one of its ends is outside the largest.
    """
    grouped = large.join(joined, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    counted = grouped.groupBy("family", "group").agg(F.count("*").alias("size"))
    largest = counted.groupBy("family").agg(F.max_by("group", F.struct("size", "group")).alias("largest"))
    grouped = grouped.join(largest, "family").withColumn("outside", F.col("group") != F.col("largest")).checkpoint()
    rest = grouped.where("outside").groupBy("family").agg(F.count("*").alias("rest"), F.sum("n_shingles").alias("rest_words"))
    rest = rest.select("family", _parts("rest", "rest_words", 2).alias("blocks"))
    halves = grouped.join(rest, "family").withColumn("halves", _parts("members", "words", 2))
    against = halves.select("id", "family", F.explode(_each("blocks")).alias("block"), _part("halves").alias("half"))
    outside = halves.where("outside").select("id", "family", _part("blocks").alias("block"), F.explode(_each("halves")).alias("half"))
    return against.union(outside).distinct().select("id", "family", F.struct("block", "half").alias("part"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    overlap in at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest ``doc_id`` that links reach, and the
    document of that id is kept.  A document without words is linked to
    nothing and kept.  A row without an id is kept with a null component.
    Repeated rows of one id get equal results.
    """
    shared_checkpoint_dir(docs.sparkSession)
    signed = sketches(docs, shingle_words).checkpoint()
    classes = (
        signed.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    families = candidate_families(classes, percent / 100)
    families = families.join(classes.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id")
    release_finished_steps(docs.sparkSession)
    linked = confirmed_components(docs, families, shingle_words, percent).checkpoint()
    release_finished_steps(docs.sparkSession)
    # These tables grow with the documents: they are joined without a broadcast, which would pass them through the driver.
    signed = signed.drop("sketch")
    copies = signed.where("set_key is not null").join(classes.select("set_key", "id").join(linked, "id", "left"), "set_key")
    others = signed.where("set_key is null").withColumn("id", F.col("doc_id")).join(linked, "id", "left")
    return (
        copies.unionByName(others)
        .withColumn("component_id", F.coalesce("component", "id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, with all its columns.

    Of repeated rows of one ``doc_id`` one stays.  Rows without an id all stay.
    """
    kept = near_duplicates(docs, shingle_words, percent).where("kept and doc_id is not null").select(F.col("doc_id").alias("_kept_id")).distinct()
    named = docs.where("doc_id is not null")
    one = named.join(kept, named["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return one.unionByName(docs.where("doc_id is null"))
