"""The trie of conversations, the dataset manifest and exact duplicates, each against a plain version, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from quotelake.llm import exact_dedup
from quotelake.llm.conversation_trie import pass_up, prefix_trie
from quotelake.llm.manifest import manifest, row_digest
from quotelake.llm.spilling_queue import SpillingQueue


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_a_queue_that_spills_keeps_the_order():
    random.seed(3)
    queue, held, got = SpillingQueue(in_memory=7), [], []
    for label in range(400):
        for _ in range(random.randint(0, 5)):
            message = (random.randint(label, label + 60), random.random())
            queue.push(message)
            held.append(message)
        got += list(queue.up_to(label))
        assert all(m[0] > label for m in held if m not in set(got))
    assert got + list(queue) == sorted(held)


# ------------------------------------------------------------ conversations


def _plain_trie(turns):
    said = {}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            said.setdefault(conv_id, []).extend([] if turn is role is text is None else [(role or "", text or "")])
    members, children = {}, {}
    for conv_id in sorted(said):
        for depth in range(len(said[conv_id]) + 1):
            members.setdefault(tuple(said[conv_id][:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(said[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node], sha(ends)))
    return sorted(rows, key=lambda r: r[:2])


def _turns():
    """A hot opening, a conversation of many turns, equal and turnless conversations, and nulls."""
    random.seed(4)
    say = lambda: (random.choice(["user", "bot", None]), random.choice(["yes", "no", "é", "", None]))
    turns = [(c, t, *say()) for c in range(1, 60) for t in range(1, random.randint(1, 6))]
    turns += [(c, 0, "user", "hello") for c in range(1, 40)]
    turns += [(70, t, "user", "again") for t in range(300)] + [(c, None, "user", "hello") for c in (71, 72, -5)]
    return turns + [(80, None, None, None), (None, 1, "user", "lost")]


@pytest.mark.parametrize("top_part", [1, 8, 1000])
def test_trie_equals_a_plain_one(spark, top_part):
    turns = spark.createDataFrame(_turns(), "conv_id long, turn int, role string, text string").withColumn("key", F.lit("clash"))
    assert sorted(map(tuple, prefix_trie(turns, top_part).collect())) == _plain_trie(_turns())


def test_subtree_totals_survive_a_small_memory():
    nodes = [(bytes([i]), bytes([i // 2]), i, i.bit_length(), 2, 1, 0, 0, 0) for i in range(1, 128)]
    nodes.sort(key=lambda n: (-n[3], n[0]))
    top = {n[2]: n for n in pass_up(iter(nodes), in_memory=3)}
    assert top[1][6:9] == (2, 64, 127) and top[5][9] == 2 and len(top) == 127


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


# ------------------------------------------------------------ manifest


def _plain_tree(leaves):
    """The root of ``leaves`` and each one's siblings on the way to it."""
    proofs, under, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [(level[a : a + 3], under[a : a + 3]) for a in range(0, len(level), 3)]
        for run, below in runs:
            for i, members in enumerate(below):
                for leaf in members:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
        level, under = [sha(*run) for run, _ in runs], [sum(below, []) for _, below in runs]
    return level[0], proofs


@pytest.mark.parametrize("shard_levels", [1, 2, 9])
def test_manifest_equals_plain_trees(spark, shard_levels):
    rows = [(i, f"s{i % 40}" if i % 3 else "a", f"text {i}", f"text {i}" if i % 2 else "other") for i in range(150)]
    rows += [(500, None, "é", "é"), (501, "A", None, None), (502, "é", "", None)]
    text = lambda t: "-" if t is None else f"{len(t.encode())}:{t}"
    leaf = lambda i, t: sha(text(str(i)), text(t))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _plain_tree([leaf(r[0], r[2]) for r in rows if r[1] == s]) for s in sources}
    root, over = _plain_tree([trees[s][0] for s in sources])
    want = []
    for source, above in zip(sources, over, strict=True):
        for (doc_id, _, kept, received), below in zip([r for r in rows if r[1] == source], trees[source][1], strict=True):
            folded = leaf(doc_id, received)
            for left, right in below + above:
                folded = sha(left, folded, right)
            want.append((doc_id, leaf(doc_id, kept), trees[source][0], root, sha(*(a + b for a, b in below + above)), folded, kept == received))
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, received string").repartition(5)
    given = table.select("doc_id", "source", row_digest("doc_id", "text").alias("leaf"), row_digest("doc_id", "received").alias("received_leaf"), F.lit("clash").alias("tree"))
    assert sorted(map(tuple, manifest(given, shard_levels).collect())) == sorted(want)


def test_manifest_of_odd_rows(spark):
    columns = "doc_id long, source string, leaf string, received_leaf string"
    assert manifest(spark.createDataFrame([], columns)).collect() == []
    alone = manifest(spark.createDataFrame([(None, None, "x", "x")], columns)).collect()
    assert [tuple(r) for r in alone] == [(None, "x", "x", "x", sha(""), "x", True)]
    twice = manifest(spark.createDataFrame([(1, "a", "x", "x")] * 2, columns)).collect()
    assert [r.root for r in twice] == [sha("x", "x")] * 2 and all(r.verified for r in twice)


# ------------------------------------------------------------ exact duplicates


def _plain_groups(docs):
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    rows = []
    for bare, members in groups.items():
        keep = min(members)[1]
        rows += [(doc_id, keep, len(members), doc_id == keep, sha(bare)) for _, doc_id in members]
    return sorted(rows)


def _copies():
    random.seed(6)
    spaced = lambda text: "".join(c + random.choice(["", "", " ", "\n", "\t\x0b\x0c\r"]) for c in text)
    docs = [(i, spaced(random.choice(["one text", "é other", "third", "", " ", f"text {i}"]))) for i in range(300)]
    return [*docs, (300, None), (301, " \n"), (302, "long " * 100_000), (303, "long" * 100_000)]


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_duplicates_equal_plain_groups(spark, monkeypatch, colliding):
    monkeypatch.setattr(exact_dedup, "HOT_PART", 20)
    if colliding:
        # Few keys for many texts: chains of different texts, whose bytes must tell them apart.
        monkeypatch.setattr(exact_dedup, "text_key", lambda bare: F.xxhash64(bare).bitwiseAND(F.lit(-(1 << 61))))
    docs = spark.createDataFrame(_copies(), "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("key", "digest", "bare", "bits")})
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, bucket_texts=2).collect())) == _plain_groups(_copies())


def test_overfull_buckets_are_split_and_others_stay(spark):
    keys = [(i << 44, 1) for i in range(40)] + [(-(1 << 63), 1)]
    directory = exact_dedup.bucket_directory(spark.createDataFrame(keys, "key long, texts long"), bucket_texts=16)
    held = {}
    for row in directory.collect():
        held.setdefault((row.depth, row.bucket), []).append(row.cell)
    assert held.pop((1, 1)) == [1 << 15]
    assert all(len(cells) <= 16 or depth == exact_dedup.DIRECTORY_BITS for (depth, _), cells in held.items())


def test_repeated_rows_and_null_ids_are_copies(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (3, "ab"), (None, "q")], "doc_id long, text string")
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [(0, 0, 1, True), (2, 2, 3, True), (2, 2, 3, True), (3, 2, 3, False)]
