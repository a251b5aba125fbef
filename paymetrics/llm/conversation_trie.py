"""A trie of conversations: which turns they share from their start, and what storing those once would save.

Each task inserts its conversations into a z-fast trie, a compacted trie whose edges hold runs of
turns.  A hash table finds an edge by its handle: the prefix whose length, within the edge, is
divisible by the largest power of two.  So a binary search over lengths finds where a conversation
leaves the trie in a few lookups, however long it is.  The edges are then expanded to one row per
turn, and Spark adds up what the tasks found for the same turn.

A prefix is known by a 128-bit hash that chains its turns' roles and texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymetrics.session import new_work_dir

from .blocks import columns

#: The prefix without turns.
ROOT = bytes(16)
#: Turns that a task's trie holds before it is written out and begun anew.
MOST_TURNS = 1 << 18


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


def prefixes(turns: Iterable[tuple[str, str]]) -> list[bytes]:
    """The hash of every prefix, the empty one first."""
    found = [ROOT]
    for role, text in turns:
        name = role.encode()
        found.append(blake2b(b"%b%d:%b%b" % (found[-1], len(name), name, text.encode()), digest_size=16).digest())
    return found


class Edge:
    """A run of turns, from depth ``start`` to depth ``end`` of the conversation whose prefixes are ``ids``."""

    __slots__ = ("start", "end", "ids", "sizes", "parent", "convs", "ends", "first")

    def __init__(self, start: int, end: int, ids: list[bytes], sizes: list[int], parent: Edge | None):
        self.start, self.end, self.ids, self.sizes, self.parent = start, end, ids, sizes, parent
        self.convs = self.ends = 0
        self.first: Any = None

    def count(self, conversations: int, first: Any) -> None:
        self.convs += conversations
        if first is not None:
            self.first = first if self.first is None else min(self.first, first)


class ZFastTrie:
    """Conversations by their prefixes; ``sizes`` are the bytes of each turn's text, with 0 for the root."""

    def __init__(self):
        self.root = Edge(0, 0, [ROOT], [0], None)
        self.handles: dict[bytes, Edge] = {}
        self.tops: dict[bytes, Edge] = {}
        self.turns = 0

    def _enter(self, edge: Edge) -> Edge:
        self.handles[edge.ids[two_fattest(edge.start - 1, edge.end)]] = self.tops[edge.ids[edge.start]] = edge
        return edge

    def leave(self, ids: list[bytes]) -> Edge:
        """The deepest edge that the conversation follows to its end."""
        edge, low, high = self.root, 0, len(ids) - 1
        while low < high:
            at = two_fattest(low, high)
            found = self.handles.get(ids[at])
            if found is None:
                high = at - 1
            elif found.end < len(ids) and ids[found.end] == found.ids[found.end]:
                edge, low = found, found.end
            else:
                return found.parent
        return edge

    def _split(self, edge: Edge, at: int) -> Edge:
        """Cut an edge behind depth ``at``; returns its upper part."""
        del self.handles[edge.ids[two_fattest(edge.start - 1, edge.end)]]
        upper = self._enter(Edge(edge.start, at, edge.ids, edge.sizes, edge.parent))
        edge.start, edge.parent = at + 1, upper
        self._enter(edge)
        return upper

    def insert(self, ids: list[bytes], sizes: list[int], name: Any) -> None:
        """Add one conversation; the smallest ``name`` on an edge stands for it."""
        edge, last = self.leave(ids), len(ids) - 1
        if edge.end < last:
            beside = self.tops.get(ids[edge.end + 1])
            if beside is not None:
                low, high = beside.start, min(beside.end, last)
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if ids[middle] == beside.ids[middle] else (low, middle - 1)
                edge = self._split(beside, low)
            if edge.end < last:
                edge = self._enter(Edge(edge.end + 1, last, ids, sizes, edge))
                self.turns += last
        edge.ends += 1
        edge.count(1, name)

    def nodes(self) -> Iterator[tuple]:
        """One row per turn: prefix, parent's prefix, depth, bytes, conversations, those that end there, smallest name."""
        edges = sorted({id(edge): edge for edge in (self.root, *self.tops.values())}.values(), key=lambda edge: -edge.end)
        for edge in edges:
            if edge.parent:
                edge.parent.count(edge.convs, edge.first)
        for edge in edges:
            for depth in range(edge.start, edge.end + 1):
                above = edge.ids[depth - 1] if depth else None
                yield edge.ids[depth], above, depth, edge.sizes[depth], edge.convs, edge.ends if depth == edge.end else 0, *edge.first


@dataclass
class ConversationTrie:
    """``nodes``: one row per distinct prefix; ``ends``: conv_id and the node_id where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def collect_turns(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: conv_id and messages (array of role and text), by turn.

    A null turn comes first, a null role or text becomes empty; equal turns follow by role and text.
    """
    named = columns(turns, conv_id=conv_id, turn=turn, role=role, text=text)
    filled = F.struct(F.col("turn"), *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
    ordered = F.sort_array(F.collect_list(filled))  # nulls first
    return named.groupBy("conv_id").agg(F.transform(ordered, lambda one: F.struct(one["role"], one["text"])).alias("messages"))


def build_trie(conversations: DataFrame, *, conv_id: str = "conv_id", messages: str = "messages") -> ConversationTrie:
    """Build the trie of all conversations, given as an array of messages with role and text.

    Nodes have node_id, parent_id (binary), depth, conv_id (the smallest that starts so),
    parent_conv_id, n_convs, n_ends (conversations without a further turn), n_children, n_leaves
    (childless nodes below it, itself included) and saved_bytes: what the texts of its subtree take
    beyond one copy each.  The root has depth 0 and no parent.

    Null messages count as none, null roles and texts as empty.  Conversations without a conv_id are
    left out; rows with the same one count each.  An empty table has no nodes, not even the root.
    """
    folder = new_work_dir(conversations.sparkSession, "trie")
    kind = conversations.schema[conv_id].dataType.simpleString()

    def hash_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [[(one["role"] or "", one["text"] or "") for one in filter(None, row or ())] for row in batch.column("messages").to_pylist()]
            ids = list(map(prefixes, turns))
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"),
                "ids": pa.array(ids, pa.list_(pa.binary())),
                "sizes": pa.array([[0, *(len(text.encode()) for _, text in row)] for row in turns], pa.list_(pa.int64())),
                "node_id": pa.array([row[-1] for row in ids], pa.binary()),
            })

    def insert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            for name, ids, sizes, end in zip(*(column.to_pylist() for column in batch.columns)):
                trie.insert(ids, sizes, (name, end))
            if trie.turns > MOST_TURNS:
                yield from write(trie)
                trie = ZFastTrie()
        yield from write(trie)

    def write(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        if trie.root.convs or trie.tops:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*trie.nodes()), fields)], [field.name for field in fields])

    source = columns(conversations, conv_id=conv_id, messages=messages).where("conv_id is not null")
    source.mapInArrow(hash_turns, f"conv_id {kind}, ids array<binary>, sizes array<long>, node_id binary").write.parquet(f"{folder}/paths")
    paths = conversations.sparkSession.read.parquet(f"{folder}/paths")
    fields = [
        pa.field("node_id", pa.binary()), pa.field("parent_id", pa.binary()), *(pa.field(name, pa.int64()) for name in ("depth", "bytes", "n_convs", "n_ends")),
        pa.field("conv_id", pa.string() if kind == "string" else pa.int64()), pa.field("end_id", pa.binary()),
    ]
    found = paths.mapInArrow(insert, f"node_id binary, parent_id binary, depth long, bytes long, n_convs long, n_ends long, conv_id {kind}, end_id binary")
    merged = found.groupBy("node_id", "parent_id", "depth", "bytes").agg(
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min(F.struct("conv_id", "end_id")).alias("first")
    )
    merged.select("*", "first.*").drop("first").write.parquet(f"{folder}/nodes")
    nodes = conversations.sparkSession.read.parquet(f"{folder}/nodes")
    below = _subtrees(nodes, paths)
    parents = nodes.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(below, "node_id").join(parents, "parent_id", "left")
    return ConversationTrie(
        whole.select("node_id", "parent_id", "depth", "conv_id", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes"),
        paths.select("conv_id", "node_id"),
    )


def _subtrees(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Children, leaves and saved bytes of each node's subtree.

    The smallest conversation below a node owns it, so each conversation owns the lower part of its
    path, or nothing.  It gives every node of the path what it owns from there on.  That takes one
    row per turn of the distinct conversations, whatever the depth of the trie.
    """
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    owned = nodes.groupBy("conv_id", F.col("end_id").alias("node_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("depth", saved.alias("saved")))), lambda one: one["saved"]).alias("saved"),
        F.max((F.col("node_id") == F.col("end_id")) & (F.col("n_convs") == F.col("n_ends"))).alias("leaf"),
    )
    owners = paths.drop("sizes").dropDuplicates(["conv_id", "node_id"]).join(owned, ["conv_id", "node_id"]).select("ids", "saved", "leaf")

    def give(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, saved, leaf in zip(*(column.to_pylist() for column in batch.columns)):
                above = len(ids) - len(saved)
                rest = np.cumsum(saved[::-1])[::-1]
                children = np.ones(len(ids), np.int64)
                children[: max(above - 1, 0)] = children[-1] = 0
                yield pa.record_batch({
                    "node_id": pa.array(ids, pa.binary()), "n_children": children, "n_leaves": np.full(len(ids), int(leaf), np.int64),
                    "saved_bytes": np.concatenate([np.full(above, rest[0]), rest]).astype(np.int64),
                })

    given = owners.mapInArrow(give, "node_id binary, n_children long, n_leaves long, saved_bytes long")
    return given.groupBy("node_id").agg(*(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_bytes")))
