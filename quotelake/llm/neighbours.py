"""Nearest neighbours by inner product, along several space-filling curves.

Vectors are projected to a few dimensions and ordered by Hilbert curves, each
with a projection and shift of its own.  Spark sorts every order and cuts it into blocks of
:data:`BLOCK_ROWS` vectors.  A query is compared with the vectors in a window of blocks around its
own place on each curve, and the best of all windows are ranked together.

How many curves are used and how wide their windows are follows from the vectors: for a
bounded sample of queries the true neighbours are searched among all rows, and the cheapest
choice that covers :data:`RECALL` of them is taken.  Vectors in clusters need narrow
windows, while vectors without any structure need most of a curve.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.manifest import numbered
from quotelake.plans.checkpoints import shared_checkpoint_dir

CURVES = 4
BLOCK_ROWS = 4096
#: The share of the sample's true neighbours that the windows must cover.
RECALL = 0.96
SAMPLE_QUERIES = 256
#: Dimensions and bits of each that a curve orders by.
AXES, BITS = 6, 6
_FOUND = "query_id long, vec_id long, score double"
_FOUND_NAMES = ["query_id", "vec_id", "score"]
log = logging.getLogger(__name__)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position of each cell (rows of coordinates below 2 ** bits) on the Hilbert curve (Skilling's transform)."""
    x = cells.T.astype(np.int64).copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(axes):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            keys = keys << 1 | (x[i] >> level) & 1
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors on one curve, whose projection and shift follow from its number."""
    random = np.random.default_rng(1000 + curve)
    axes = min(AXES, vectors.shape[1])
    basis = np.linalg.qr(random.normal(size=(vectors.shape[1], axes)))[0]
    direction = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = direction @ basis * np.sqrt(vectors.shape[1]) / 6 + 0.5 + random.uniform(-0.1, 0.1, axes)
    return hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pa.RecordBatch:
    """The ``count`` nearest vectors of a block for each query, itself included, ties to the smaller id."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for a in range(0, len(queries), 512):
        # rounded, as equal vectors may differ in the last bits of a matrix product
        scores = np.round(queries[a : a + 512] @ vectors.T, 12)
        for query_id, query, score in zip(query_ids[a : a + 512], queries[a : a + 512], scores, strict=True):
            near = np.arange(len(ids))
            if len(near) > count:
                near = np.flatnonzero(score >= np.partition(score, -count)[-count])
                near = near[np.lexsort((ids[near], -score[near]))][:count]
            found.append((np.full(len(near), query_id), ids[near], (vectors[near] * query).sum(axis=1)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found, strict=True)], names=_FOUND_NAMES)


def _usable(rows: DataFrame) -> DataFrame:
    """Vectors that take part, one for each id: finite, not zero, of the length that most have."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).where("vec_id is not null and vector is not null")
    rows = rows.where(finite & F.exists("vector", lambda v: v != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    # the smallest of an id's vectors, so that the choice doesn't depend on the order of rows
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _on_curves(vectors: DataFrame, curves: int, block_rows: int) -> DataFrame:
    """``vectors (vec_id, vector)`` with ``blocks``, their block on each curve."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch.column(1))
                for curve in range(curves):
                    keys = pa.array(curve_keys(found, curve))
                    yield pa.RecordBatch.from_arrays([pa.array([str(curve)] * len(found)), keys, batch.column(0)], names=["tree", "key", "vec_id"])

    orders = numbered(vectors.select("vec_id", "vector").mapInArrow(keyed, "tree string, key long, vec_id long"), "tree", "key", "vec_id")
    place = F.struct("tree", F.expr(f"cast(position div {block_rows} as int)").alias("block"))
    blocks = orders.groupBy("vec_id").agg(F.sort_array(F.collect_list(place)).alias("places"))
    return vectors.join(blocks.select("vec_id", F.col("places.block").alias("blocks")), "vec_id")


def cheapest_windows(distances: np.ndarray, blocks: int, recall: float = RECALL) -> tuple[int, int]:
    """How many curves to use, and how many blocks on either side of a query's own, at the least cost.

    ``distances`` has the blocks between a query and each true neighbour (rows) on every curve.
    """
    best = (1, blocks)
    for curves in range(1, distances.shape[1] + 1):
        nearest = np.sort(distances[:, :curves].min(axis=1))
        side = int(nearest[max(0, int(np.ceil(recall * len(nearest))) - 1)]) if len(nearest) else 0
        if curves * min(2 * side + 1, blocks) < best[0] * min(2 * best[1] + 1, blocks):
            best = (curves, side)
    return best


def _true_distances(placed: DataFrame, count: int) -> np.ndarray:
    """Blocks between the queries of a bounded sample and their true neighbours, on every curve."""
    sample = placed.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).select("vec_id", "vector", "blocks").collect()
    if not sample:
        return np.zeros((0, CURVES), np.int64)
    asked = placed.sparkSession.sparkContext.broadcast((np.array([r.vec_id for r in sample]), np.array([r.vector for r in sample])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield best_of_block(*asked.value, batch.column(0).to_numpy(), _matrix(batch.column(1)), count)

    true = _ranked(placed.select("vec_id", "vector").mapInArrow(search, _FOUND), count)
    home = {r.vec_id: r.blocks for r in sample}
    found = true.join(placed.select("vec_id", "blocks"), "vec_id").where("vec_id <> query_id").select("query_id", "blocks").collect()
    return np.abs(np.array([np.subtract(r.blocks, home[r.query_id]) for r in found]).reshape(len(found), CURVES))


def _search(placed: DataFrame, curves: int, side: int, blocks: int, count: int) -> DataFrame:
    """The best of every window, from the blocks in order: first a block's vectors, then the queries that meet it."""

    def window(curve: int, side: int) -> Column:
        home = F.col("blocks")[curve]
        near = F.sequence(F.greatest(F.lit(0), home - side), F.least(F.lit(blocks - 1), home + side))
        return F.transform(near, lambda block: F.struct(F.lit(curve).alias("curve"), block.alias("block")))

    own, met = (F.flatten(F.array(*[window(curve, width) for curve in range(curves)])) for width in (0, side))
    rows = placed.select("vec_id", "vector", F.lit(False).alias("asks"), F.explode(own).alias("at"))
    rows = rows.union(placed.where("is_query").select("vec_id", "vector", F.lit(True), F.explode(met)))
    rows = rows.select("at.curve", "at.block", "asks", "vec_id", "vector").repartition("curve", "block").sortWithinPartitions("curve", "block", "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            curve, block, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            if not len(ids):
                continue
            vectors = _matrix(batch.column(4))
            change = np.flatnonzero((curve[1:] != curve[:-1]) | (block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *change], [*change, len(ids)], strict=True):
                if (curve[a], block[a]) != at:
                    at, held = (curve[a], block[a]), []
                if not asks[a]:
                    held.append((ids[a:b], vectors[a:b]))
                elif held:
                    held = [tuple(np.concatenate(part) for part in zip(*held, strict=True))]
                    yield best_of_block(ids[a:b], vectors[a:b], *held[0], count)

    return rows.mapInArrow(compare, _FOUND)


def nearest_neighbours(rows: DataFrame, is_query: Column, count: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``rows (vec_id, embedding)`` where ``is_query`` holds.

    Each query gets ``count`` other vectors of large inner product, nearest first, ties to
    the smaller id.  At least nine tenths of them are its true nearest ones.  Vectors that are null,
    zero, of another length than most, or hold a null or non-finite number take no part.
    Repeated rows count once.  Equal vectors are searched once and share what is found.
    """
    shared_checkpoint_dir(rows.sparkSession)
    vectors = _usable(rows.withColumn("vec_id", F.col("vec_id").cast("long"))).withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    same = [F.xxhash64("vector").alias("hash_a"), F.xxhash64(F.lit(1), "vector").alias("hash_b")]
    vectors = vectors.select("*", *same).checkpoint()
    members = vectors.select("hash_a", "hash_b", "vec_id", "is_query")
    distinct = vectors.groupBy("hash_a", "hash_b").agg(F.min("vec_id").alias("vec_id"), F.min("vector").alias("vector"), F.max("is_query").alias("is_query")).checkpoint()
    placed = _on_curves(distinct.select("vec_id", "vector", "is_query"), CURVES, block_rows).checkpoint()
    blocks = max(1, -(-placed.count() // block_rows))
    curves, side = cheapest_windows(_true_distances(placed, count + 1), blocks)
    log.info("searching %d curves in windows of %d of %d blocks", curves, min(2 * side + 1, blocks), blocks)
    found = _ranked(_search(placed, curves, side, blocks, count + 1), count + 1).select("query_id", "score", F.col("vec_id").alias("found_id"))

    # Each vector found stands for the rows that hold it, of which the first can matter.
    names = distinct.select("hash_a", "hash_b", F.col("vec_id").alias("found_id"))
    place = F.row_number().over(Window.partitionBy("hash_a", "hash_b").orderBy("vec_id"))
    first = members.withColumn("place", place).where(F.col("place") <= count + 1).join(names, ["hash_a", "hash_b"]).select("found_id", "vec_id")
    shared = _ranked(found.join(first, "found_id"), count + 1).select(F.col("query_id").alias("found_id"), "vec_id", "score")
    asking = members.where("is_query").join(names, ["hash_a", "hash_b"]).select("found_id", F.col("vec_id").alias("query_id"))
    answers = asking.join(shared, "found_id").where("vec_id <> query_id")
    return _ranked(answers, count).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
