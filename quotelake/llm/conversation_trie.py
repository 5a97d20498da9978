"""A prefix trie of conversations: which beginnings they share, and how much text sharing them saves.

A node is a distinct sequence of first turns.  Its key is a running digest of those
turns, so texts are read once and never moved.  Nodes that few conversations
share are dealt to tasks in shards, whole subtrees each.  A task visits its nodes
from the deepest level up, and a priority queue that spills to disk hands
every node's totals to its parent.  The totals of the shards' roots then go up
through the few nodes above them in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.spilling_queue import IN_MEMORY, SpillingQueue
from quotelake.plans.checkpoints import shared_checkpoint_dir

#: A node lies above the shards if more than this part of all conversations share it, so each level has fewer such nodes.
TOP_PART = 1000
ROOT = bytes(16)
_ROWS = 5000

_PREFIX = "conv_id long, depth long, key binary, parent binary, points long, is_end boolean"
_NODE = "key binary, parent binary, conv_id long, depth long, n_convs long, points long, n_children long, n_leaves long, saved_tokens long"
_PLACED = f"{_NODE}, parent_conv_id long"


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns, none included, with the key of that beginning.

    ``turns (conv_id, turn, role, text)`` are put in order of ``turn``, null first; null role or text
    counts as empty.  A row whose ``turn``, ``role`` and ``text`` are all null only names its conversation.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            last: tuple | None = None
            for conv_id, _, said, points in _tuples(batches):
                if last is None or last[0] != conv_id:
                    if last is not None:
                        yield (*last, True)
                    last = (conv_id, 0, ROOT, None, 0)
                if said is not None:
                    yield (*last, False)
                    last = (conv_id, last[1] + 1, hashlib.blake2b(last[2] + said, digest_size=16).digest(), last[2], points)
            if last is not None:
                yield (*last, True)

        yield from _batches(rows(), _arrow(_PREFIX))

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    is_turn = F.col("turn").isNotNull() | F.col("role").isNotNull() | F.col("text").isNotNull()
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", F.when(is_turn, said).alias("said"), F.char_length(text).cast("long").alias("points"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said").mapInArrow(walk, _PREFIX)


def _in_shards(paths: DataFrame, top: frozenset[bytes]) -> DataFrame:
    """``paths`` with the key of the highest node below ``top`` on their way as ``shard``, null for nodes of ``top``."""
    shared = paths.sparkSession.sparkContext.broadcast(top)
    ddl = f"shard binary, {_PREFIX}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            shard = None
            for row in _tuples(batches):
                if row[1] == 0 or shard is None:
                    shard = None if row[2] in shared.value else row[2]
                yield (shard, *row)

        yield from _batches(rows(), _arrow(ddl))

    return paths.mapInArrow(place, ddl)


def pass_up(nodes: Iterator[tuple], in_memory: int = IN_MEMORY) -> Iterator[tuple]:
    """Nodes with the totals of their subtrees and their parent's conversation, from nodes sorted by falling depth, then key.

    A node waits in the queue until its parent takes it.  Where the parent isn't among
    ``nodes``, it comes without the parent's conversation.
    """
    queue = SpillingQueue(in_memory)
    for key, parent, conv_id, depth, n_convs, points, n_children, n_leaves, saved in nodes:
        saved += (n_convs - 1) * points
        for parent_label, _, child in queue.up_to((-depth, key)):
            if parent_label != (-depth, key):
                yield (*child, None)
                continue
            n_children, n_leaves, saved = n_children + 1, n_leaves + child[7], saved + child[8]
            yield (*child, conv_id)
        queue.push(((1 - depth, parent or b""), key, (key, parent, conv_id, depth, n_convs, points, n_children, max(n_leaves, 1), saved)))
    for _, _, node in queue:
        yield (*node, None)


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(pass_up(_tuples(batches)), _arrow(_PLACED))


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256`` of ``ends (key, conv_id)``: SHA-256 of each key's ids, ascending and joined by commas.

    Ids are joined where they lie after a sort over all tasks, so a key with very many
    ids sends its last task a few long texts, which are read one after another.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            key, first, ids = None, None, []
            for now, conv_id in _tuples(batches):
                if now != key or len(ids) == _ROWS:
                    if ids:
                        yield key, first, ",".join(ids)
                    key, first, ids = now, conv_id, []
                ids.append(str(conv_id))
            if ids:
                yield key, first, ",".join(ids)

        yield from _batches(rows(), _arrow("key binary, first long, ids string"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            key, sha = None, None
            for now, _, ids in _tuples(batches):
                if now != key:
                    if sha:
                        yield key, sha.hexdigest()
                    key, sha = now, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            if sha:
                yield key, sha.hexdigest()

        yield from _batches(rows(), _arrow("key binary, ends_sha256 string"))

    parts = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(joined, "key binary, first long, ids string")
    return parts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(hashed, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, top_part: int = TOP_PART) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``; see :func:`prefixes`.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` its number of turns,
    ``parent_conv_id`` the ``conv_id`` of the beginning without the last turn (null for the
    empty one), ``n_convs`` the conversations that start so, ``n_children`` the ways they go on and
    ``n_leaves`` the ways they end below it.  ``saved_tokens`` is what
    storing each turn below and including it once saves, in code points.
    ``ends_sha256`` is the digest of the ids of the conversations that end here.  Rows without
    ``conv_id`` are left out; turns of equal number are put in the order of their digests.
    """
    shared_checkpoint_dir(turns.sparkSession)
    paths = prefixes(turns).checkpoint()
    least = paths.where("depth = 0").count() // top_part
    # At most top_part nodes a level, so their number is bounded by that times the mean length of conversations.
    top = frozenset(bytes(r.key) for r in paths.groupBy("key").count().where(F.col("count") > least).select("key").collect())
    nodes = (
        _in_shards(paths, top)
        .groupBy("shard", "key")
        .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.first("points").alias("points"), F.first("parent").alias("parent"))
        .select("shard", "key", "parent", "conv_id", "depth", "n_convs", "points", *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
        .checkpoint()
    )
    columns = [c.split()[0] for c in _NODE.split(", ")]
    order = [F.col("depth").desc(), F.col("key")]
    below = nodes.where("shard is not null").repartition("shard").select(columns).sortWithinPartitions(*order).mapInArrow(_pass_up, _PLACED).checkpoint()
    roots = below.where("parent_conv_id is null and parent is not null")
    totals = roots.groupBy(F.col("parent").alias("key")).agg(*[f.alias(c) for f, c in ((F.count("*"), "_children"), (F.sum("n_leaves"), "_leaves"), (F.sum("saved_tokens"), "_saved"))])
    above = nodes.where("shard is null").join(totals, "key", "left")
    above = above.withColumns({"n_children": F.coalesce("_children", "n_children"), "n_leaves": F.coalesce("_leaves", "n_leaves"), "saved_tokens": F.coalesce("_saved", "saved_tokens")})
    above = above.select(columns).repartition(1).sortWithinPartitions(*order).mapInArrow(_pass_up, _PLACED).checkpoint()
    parents = F.broadcast(above.select(F.col("key").alias("parent"), F.col("conv_id").alias("_conv_id")))
    placed = above.union(below.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv_id")).select(above.columns))
    ends = digest_of_ends(paths.where("is_end").select("key", "conv_id"))
    return placed.join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
