"""Prefix trie of conversations: which beginnings are shared, by how many, and what sharing saves.

Each task inserts its conversations into a z-fast trie.  A node of that trie stands for a
whole stretch of turns without a branch and is found under the hash of one prefix, the one
whose length in that stretch has the most trailing zero bits.  A fat binary search over
these lengths finds where a conversation leaves the trie in a logarithmic number of lookups.
The stretches are then expanded, so each task sends one row per prefix that it has seen, and
Spark adds up the rows of all tasks.

Prefixes are known by 128-bit hashes of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cabflow.llm.words import mix

#: Prefixes held by a task before it sends them on and starts a new trie.
MOST_PREFIXES = 500_000
#: Nodes with more than this share of all nodes as children are joined by broadcast; there are fewer than 1,000.
LARGE_SHARE = 0.001
#: Characters of a list of ids that is hashed in one piece.
CHUNK = 1 << 20

#: The prefix without turns.
ROOT = bytes(16)
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def two_fattest(a: int, b: int) -> int:
    """The number in (a, b] that is divisible by the largest power of two."""
    return b & (-1 << ((a ^ b).bit_length() - 1))


class ZFastTrie:
    """Compacted trie of prefix hashes; ``keys[16 * d:16 * d + 16]`` is a conversation's prefix of d turns."""

    def __init__(self):
        self.end, self.parent, self.keys, self.words = [0], [-1], [ROOT], [()]
        self.handles: dict[bytes, int] = {}
        self.first: dict[bytes, int] = {}
        self.members: list[list[int]] = [[]]
        self.size = 1

    def _place(self, node: int) -> None:
        """File a node under its handle and under its first prefix."""
        above = self.end[self.parent[node]]
        for index, depth in ((self.handles, two_fattest(above, self.end[node])), (self.first, above + 1)):
            index[self.keys[node][16 * depth:16 * depth + 16]] = node

    def _add(self, parent: int, end: int, keys: bytes, words) -> int:
        self.end.append(end)
        self.parent.append(parent)
        self.keys.append(keys)
        self.words.append(words)
        self.members.append([])
        self._place(len(self.end) - 1)
        return len(self.end) - 1

    def locate(self, keys: bytes) -> int:
        """The deepest node whose whole prefix the conversation has, by fat binary search."""
        node, low, high = 0, 0, len(keys) // 16 - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(keys[16 * depth:16 * depth + 16])
            end = 16 * self.end[found] if found is not None else 0
            if found is not None and self.keys[found][end:end + 16] == keys[end:end + 16]:
                node, low = found, self.end[found]
            else:
                high = depth - 1
        return node

    def insert(self, conv_id: int, keys: bytes, words) -> None:
        """Add a conversation where it leaves the trie."""
        length = len(keys) // 16 - 1
        node = self.locate(keys)
        if self.end[node] < length:
            start = self.end[node] + 1
            below = self.first.get(keys[16 * start:16 * start + 16])
            if below is not None:
                # The conversation ends or branches off within this stretch: divide it there.
                other, low, high = self.keys[below], start, min(self.end[below], length)
                while low < high:
                    middle = (low + high + 1) // 2
                    if other[16 * middle:16 * middle + 16] == keys[16 * middle:16 * middle + 16]:
                        low = middle
                    else:
                        high = middle - 1
                node = self._add(node, low, other, self.words[below])
                self.parent[below] = node
                self._place(below)
            if self.end[node] < length:
                self.size += length - self.end[node]
                node = self._add(node, length, keys, words)
        self.members[node].append(conv_id)

    def bottom_up(self) -> list[int]:
        """All nodes, each before its parent."""
        return sorted(range(len(self.end)), key=self.end.__getitem__, reverse=True)


def _tries(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[ZFastTrie, dict]]:
    """Tries of a task's conversations, with the further columns of each conversation."""
    trie, more = ZFastTrie(), {}
    for batch in batches:
        others = [c.to_pylist() for c in batch.columns[3:]]
        for k, (conv_id, keys, words) in enumerate(zip(*[c.to_pylist() for c in batch.columns[:3]])):
            trie.insert(conv_id, keys, np.frombuffer(words, np.int32))
            more[conv_id] = tuple(c[k] for c in others)
        if trie.size > most:
            yield trie, more
            trie, more = ZFastTrie(), {}
    if more:
        yield trie, more


def _count_prefixes(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Per prefix: node, parent, depth, smallest member and members."""
    for trie, _ in _tries(batches, most):
        count, least = [len(m) for m in trie.members], [min(m, default=None) for m in trie.members]
        rows = []
        for node in trie.bottom_up():
            up, keys = trie.parent[node], trie.keys[node]
            if up >= 0:
                count[up] += count[node]
                least[up] = least[node] if least[up] is None else min(least[up], least[node])
            for depth in range(trie.end[up] + 1 if up >= 0 else 0, trie.end[node] + 1):
                rows.append((keys[16 * depth:16 * depth + 16], keys[16 * depth - 16:16 * depth] if depth else None,
                             depth, least[node], count[node]))
        yield _record(rows, ["node", "parent", "depth", "conv_id", "n_convs"], [pa.binary(), pa.binary()] + [pa.int64()] * 3)


def _add_subtrees(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Per prefix: the part of this task's conversations in its leaves and saved words.

    A conversation is the smallest member of its prefixes from depth ``owned`` on.  It counts
    the leaf at its end, and takes off each of its own prefixes once, so that only copies count.
    """
    for trie, more in _tries(batches, most):
        count, leaves = [len(m) for m in trie.members], [sum(more[c][1] for c in m) for m in trie.members]
        least = [min(m, default=None) for m in trie.members]
        saved, rows = [0] * len(count), []
        for node in trie.bottom_up():
            up, keys, total = trie.parent[node], trie.keys[node], saved[node]
            owned = more[least[node]][0]
            for depth in range(trie.end[node], trie.end[up] if up >= 0 else -1, -1):
                if depth:
                    total += (count[node] - (owned is not None and depth >= owned)) * int(trie.words[node][depth - 1])
                rows.append((keys[16 * depth:16 * depth + 16], leaves[node], total))
            if up >= 0:
                count[up] += count[node]
                leaves[up] += leaves[node]
                saved[up] += total
                least[up] = least[node] if least[up] is None else min(least[up], least[node])
        yield _record(rows, ["node", "n_leaves", "saved_tokens"], [pa.binary(), pa.int64(), pa.int64()])


def _record(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation to one row per conversation: conv_id, hashes of all prefixes, words per turn."""
    def paths(ids, a, b, words, turns):
        begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        ends = np.append(begins[1:], len(ids))
        out = []
        for low, high in zip(begins.tolist(), ends.tolist()):
            low += int((~turns[low:high]).sum())
            keys = np.zeros((high - low + 1, 2), np.uint64)
            place = np.arange(1, high - low + 1, dtype=np.uint64)
            for k, (hashes, base) in enumerate(zip((a, b), _BASES)):
                powers = np.cumprod(np.full(high - low, base, np.uint64))
                keys[1:, k] = mix(np.cumsum(mix(hashes[low:high]) * powers) + place)
            out.append((int(ids[high - 1] if high > low else ids[low - 1]), keys.tobytes(), words[low:high].astype(np.int32).tobytes()))
        return _record(out, ["conv_id", "keys", "words"], [pa.int64(), pa.binary(), pa.binary()])

    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        part = [batch.column(0).to_numpy(), *[batch.column(k).to_numpy().view(np.uint64) for k in (1, 2)],
                batch.column(3).to_numpy(), batch.column(4).to_numpy(zero_copy_only=False)]
        if not len(part[0]):
            continue
        # The last conversation may go on in the next batch.
        last = int(np.searchsorted(part[0], part[0][-1]))
        if last or (waiting and waiting[-1][0][-1] != part[0][0]):
            done = [*waiting, [c[:last] for c in part]]
            yield paths(*[np.concatenate(c) for c in zip(*done)])
            waiting = []
        waiting.append([c[last:] for c in part])
    if waiting:
        yield paths(*[np.concatenate(c) for c in zip(*waiting)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows to comma-joined lists of at most about CHUNK characters."""
    node, ids, size = None, [], 0
    for batch in batches:
        for key, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
            if ids and (key != node or size > CHUNK):
                yield _record([(node, ids[0], ",".join(map(str, ids)))], ["node", "first", "ids"], [pa.binary(), pa.int64(), pa.string()])
                ids, size = [], 0
            node = key
            ids.append(conv_id)
            size += 12
    if ids:
        yield _record([(node, ids[0], ",".join(map(str, ids)))], ["node", "first", "ids"], [pa.binary(), pa.int64(), pa.string()])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, read chunk by chunk."""
    node, digest, rows = None, None, []
    for batch in batches:
        for key, ids in zip(*[batch.column(k).to_pylist() for k in (0, 2)]):
            if key != node:
                if node is not None:
                    rows.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _record(rows, ["node", "ends_sha256"], [pa.binary(), pa.string()])
        rows = []
    if node is not None:
        yield _record([(node, digest.hexdigest())], ["node", "ends_sha256"], [pa.binary(), pa.string()])


def build_trie(turns: DataFrame, without_turns: DataFrame | None = None,
               most_prefixes: int = MOST_PREFIXES) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are read in order of turn
    (null first, ties by role and text), and null roles and texts count as empty.  Rows without
    conv_id belong to no conversation and are left out.  ``without_turns`` has the conv_id of
    conversations that have no turn; they count at the root.  No conversations give no rows.
    ``most_prefixes`` bounds the trie that a task holds; the result does not depend on it.

    Returns conv_id (the smallest conversation that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (both of the whole subtree) and ends_sha256 (of the
    ids of the conversations that end here).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"), F.lit(True).alias("is_turn"), "turn", role.alias("role"),
        F.xxhash64(text).alias("tie"))
    if without_turns is not None:
        nothing = F.lit(0).cast("bigint")
        rows = rows.unionByName(without_turns.select(
            F.col("conv_id").cast("bigint"), nothing.alias("a"), nothing.alias("b"), F.lit(0).alias("words"), F.lit(False).alias("is_turn"),
            F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), nothing.alias("tie")))
    paths = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "tie")
             .select("conv_id", "a", "b", "words", "is_turn").mapInArrow(_read_paths, "conv_id long, keys binary, words binary").checkpoint())

    found = paths.mapInArrow(partial(_count_prefixes, most=most_prefixes), "node binary, parent binary, depth long, conv_id long, n_convs long")
    nodes = found.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                      F.sum("n_convs").alias("n_convs")).checkpoint()
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    # Each conversation is the smallest member of its prefixes from some depth on.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max(F.col("n_children") == 0).cast("int").alias("leaf"))
    sums = (paths.join(owners, "conv_id", "left").select("conv_id", "keys", "words", "owned", F.coalesce("leaf", F.lit(0)).alias("leaf"))
            .mapInArrow(partial(_add_subtrees, most=most_prefixes), "node binary, n_leaves long, saved_tokens long")
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    ends = paths.select(F.substring("keys", -16, 16).alias("node"), "conv_id")
    lists = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(_chunks, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
             .mapInArrow(_hash_lists, "node binary, ends_sha256 string"))

    total = nodes.count()
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.col("n_children") > LARGE_SHARE * total
    few = F.broadcast(parents.where(large).drop("n_children"))
    mine = nodes.select("node", "parent")
    above = mine.join(few, "parent").unionByName(
        mine.join(few.select("parent"), "parent", "left_anti").join(parents.where(~large).drop("n_children"), "parent"))
    return (nodes.join(above.drop("parent"), "node", "left").join(sums, "node").join(lists, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
