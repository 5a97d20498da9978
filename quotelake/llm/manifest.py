"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves of one tree for each group (such as a source), and the groups'
roots are the leaves of a last tree.  A node is the digest of up to three children.

Trees are cut into shards of 3^:data:`SHARD_LEVELS` leaves, which Spark deals to tasks.
In a shard, nodes are visited in the order of their labels (level, position): a
priority queue delivers the digests of children to their parent.  The roots of
the shards are the leaves of a smaller tree, which is treated alike until one
node is left.  Then a sweep in reverse order delivers the end of each proof
from parents to children, down to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.spilling_queue import SpillingQueue
from quotelake.plans.checkpoints import broadcast_if_small, shared_checkpoint_dir

FAN = 3
SHARD_LEVELS = 7
_ROWS = 2000

#: Siblings on the way from a node to its root, level by level: those on its left and those on its right, joined.
Proof = tuple[tuple[str, str], ...]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """The leaf of a row: SHA-256 of its values as text, each after its size in bytes and a colon; null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: str, proof: Proof) -> str:
    """The root that ``leaf`` and the siblings of ``proof`` give."""
    for left, right in proof:
        leaf = digest(f"{left}{leaf}{right}")
    return leaf


def climb(leaves: Iterator[str], levels: int) -> Iterator[tuple[tuple[int, int], list[str]]]:
    """Every inner node of a shard in the order of their labels, with its children's digests; the last one is the shard's root."""
    queue = SpillingQueue()
    count = 0
    for leaf in leaves:
        queue.push(((1, count // FAN), count, leaf))
        count += 1
    for level in range(1, levels + 1):
        count = -(-count // FAN)
        for position in range(count):
            children = [child for _, _, child in queue.up_to((level, position))]
            yield (level, position), children
            if level < levels:
                queue.push(((level + 1, position // FAN), position, digest("".join(children))))


def descend(nodes: list[tuple[tuple[int, int], list[str]]], above: Proof) -> Iterator[tuple[int, Proof]]:
    """The proof of each leaf of a shard, from the last to the first; ``above`` is that of the shard's root."""
    queue = SpillingQueue()
    queue.push(((-nodes[-1][0][0], -nodes[-1][0][1]), above))
    for (level, position), children in reversed(nodes):
        ((_, proof),) = queue.up_to((-level, -position))
        for i in reversed(range(len(children))):
            own = (("".join(children[:i]), "".join(children[i + 1 :])), *proof)
            if level == 1:
                yield position * FAN + i, own
            else:
                queue.push(((1 - level, -(position * FAN + i)), own))


def _levels(size: int, most: int) -> int:
    """Levels of a shard in a tree of ``size`` leaves: ``most`` where the tree has several shards."""
    levels = 0
    while levels < most and FAN**levels < size:
        levels += 1
    return levels


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one shard after another, each bounded by its number of leaves."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (rows[0]["tree"], rows[0]["shard"]) != (row["tree"], row["shard"]):
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def numbered(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """``nodes`` with their ``position`` in their tree and its ``size``, without gathering a tree in one task."""
    shared_checkpoint_dir(nodes.sparkSession)
    at = F.monotonically_increasing_id()
    spread = nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("_at", at).checkpoint()
    part = F.shiftright("_at", 33)
    counts = spread.groupBy(F.col(tree).alias("_tree"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_tree")
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    starts = broadcast_if_small(counts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size")))
    rows = spread.join(starts, F.col(tree).eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
    return rows.withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_tree", "_part", "_shift")


def _dealt(nodes: DataFrame) -> DataFrame:
    """Whole shards in each task, one behind the other, each in order of positions."""
    return nodes.repartition("tree", "shard").sortWithinPartitions("tree", "shard", "position")


def _shard(shard_levels: int) -> Column:
    return F.expr(f"position div {FAN**shard_levels}").alias("shard")


_NODE = "tree string, position long, size long, digest string"
_NODE_ARROW = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
_PROOF = "array<struct<left string, right string>>"
_PROVED = f"tree string, position long, proof {_PROOF}"
_PROVED_ARROW = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("proof", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))])
_CHECKED = "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string"
_CHECKED_ARROW = pa.schema([("tree", pa.string()), ("doc_id", pa.int64()), ("leaf", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string())])


def shard_roots(nodes: DataFrame, shard_levels: int) -> DataFrame:
    """The root of every shard of ``nodes (tree, position, size, digest)``, as the nodes of smaller trees."""

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def roots() -> Iterator[dict]:
            for rows in _shards(batches):
                top = rows[0]["digest"]
                for _, children in climb((row["digest"] for row in rows), _levels(rows[0]["size"], shard_levels)):
                    top = digest("".join(children))
                yield {"tree": rows[0]["tree"], "position": rows[0]["shard"], "size": -(-rows[0]["size"] // FAN**shard_levels), "digest": top}

        yield from _batches(roots(), _NODE_ARROW)

    return _dealt(nodes.select("tree", "position", "size", "digest", _shard(shard_levels))).mapInArrow(up, _NODE).checkpoint()


def climb_trees(nodes: DataFrame, shard_levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their shards, the roots of the shards of those, and so on until each tree has one node."""
    tables = [nodes]
    while len(tables) == 1 or not tables[-1].where("size > 1").isEmpty():
        tables.append(shard_roots(tables[-1], shard_levels))
    return tables


def deliver(nodes: DataFrame, above: DataFrame, shard_levels: int, give: Callable[[dict, Proof], dict] | None = None, schema: pa.Schema = _PROVED_ARROW, ddl: str = _PROVED) -> DataFrame:
    """What ``give`` makes of every row of ``nodes`` and its proof, from the proofs of the shards' roots in ``above (tree, position, proof)``."""
    give = give or (lambda row, proof: {"tree": row["tree"], "position": row["position"], "proof": as_rows(proof)})

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def proofs() -> Iterator[dict]:
            for head, *rows in _shards(batches):
                proof = tuple((step["left"], step["right"]) for step in head["proof"])
                inner = list(climb((row["digest"] for row in rows), _levels(rows[0]["size"], shard_levels)))
                for i, own in descend(inner, proof) if inner else [(0, proof)]:
                    yield give(rows[i], own)

        yield from _batches(proofs(), schema)

    # The proof of a shard's root comes before the shard's nodes.
    heads = above.select("tree", F.col("position").alias("shard"), F.lit(-1).cast("long").alias("position"), "proof")
    return _dealt(nodes.select("*", _shard(shard_levels)).unionByName(heads, allowMissingColumns=True)).mapInArrow(down, ddl)


def as_rows(proof: Proof) -> list[dict]:
    return [{"left": left, "right": right} for left, right in proof]


def manifest(rows: DataFrame, shard_levels: int = SHARD_LEVELS) -> DataFrame:
    """Proofs for ``rows (doc_id, source, leaf, received_leaf)``: one tree for each source, and one over the sources.

    Leaves come in order of ``doc_id``, nulls first and ties by digest; sources in order of
    their bytes, null first.  ``received_leaf`` is the digest of the row as somebody else
    holds it.  Per row: ``doc_id, leaf, subroot, root, proof_sha256`` (the digest of all
    siblings up to the root), ``folded_root`` (what the received row and the siblings give)
    and ``verified`` (whether that is the root).  Repeated rows are leaves of their own.
    """

    def under_source(row: dict, proof: Proof) -> dict:
        return {"tree": row["source_tree"], "position": 0, "proof": as_rows(proof)}

    def checked(row: dict, proof: Proof) -> dict:
        siblings = digest("".join(left + right for left, right in proof))
        return {"tree": row["tree"], "doc_id": row["doc_id"], "leaf": row["digest"], "proof_sha256": siblings, "folded_root": fold(row["received_leaf"], proof)}

    # A source's tree is named by its value behind a letter, so that null has a name of its own.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col("doc_id").cast("long"), F.col("leaf").alias("digest"), "received_leaf")
    in_sources = climb_trees(numbered(leaves, "tree", "doc_id", "digest"), shard_levels)
    subroots = in_sources.pop()
    sources = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest"), "tree", "source_tree")
    over_sources = climb_trees(sources, shard_levels)
    top = over_sources.pop()
    root = top.first()
    proofs = top.select("tree", "position", F.array().cast(_PROOF).alias("proof"))
    for nodes in reversed(over_sources):
        proofs = deliver(nodes, proofs, shard_levels, under_source if nodes is sources else None)
    for nodes in reversed(in_sources[1:]):
        proofs = deliver(nodes, proofs, shard_levels)
    found = deliver(in_sources[0], proofs, shard_levels, checked, _CHECKED_ARROW, _CHECKED)
    found = found.join(broadcast_if_small(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
    found = found.withColumn("root", F.lit(root.digest if root else None).cast("string"))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
