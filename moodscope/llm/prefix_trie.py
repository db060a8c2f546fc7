"""The trie of all beginnings that conversations share.

Every turn becomes an id of fixed width, so a conversation is a string of bytes, and
conversations that begin alike are neighbours in the order of these strings. They
are dealt out by that order in slices of bounded size. Each task builds an adaptive radix tree
of its slice: paths without branches are one node, and a node's layout grows
with the number of its children. A byte depth at which a whole turn ends is a node of the result.

A beginning that goes on in the next slice is reported by both. The last string before a
slice and the first one after it tell which beginnings these are, so each slice counts what
no other counts, and sums over the slices are right. So neither a common first turn nor
thousands of equal conversations gather in one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope.sources.io import materialize

# A turn's id: a digest of role and text, then the number of words in the text, all big-endian.
DIGEST_BYTES, COUNT_BYTES = 16, 4
WIDTH = DIGEST_BYTES + COUNT_BYTES
SLICE_CONVERSATIONS = 20_000
# Children up to which a node keeps a sorted list of their bytes, and those up to which it keeps a table of places.
SORTED, PLACED = 16, 48


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn. Roles and texts are told apart by the role's length."""
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(digest, F.unhex(F.lpad(F.hex(words.cast("bigint")), 2 * COUNT_BYTES, "0")))


class Node:
    """A node of an adaptive radix tree. Its path ends at byte ``end`` of ``key``, any string that runs through it."""

    __slots__ = ("key", "end", "ids", "labels", "children")

    def __init__(self, key: bytes, end: int):
        self.key, self.end = key, end
        self.ids: list = []
        self.labels: bytearray | None = bytearray()
        self.children: list = []

    def child(self, label: int) -> Node | None:
        if self.labels is None:
            return self.children[label]
        if len(self.labels) == 256:
            return self.children[self.labels[label] - 1] if self.labels[label] else None
        place = self.labels.find(label)
        return self.children[place] if place >= 0 else None

    def put(self, label: int, node: Node) -> None:
        """Add or replace a child. A full layout makes room for the next larger one."""
        if self.child(label) is not None:
            place = label if self.labels is None else self.labels[label] - 1 if len(self.labels) == 256 else self.labels.find(label)
            self.children[place] = node
            return
        if self.labels is not None and len(self.labels) == SORTED:
            places = bytearray(256)
            for place, known in enumerate(self.labels, 1):
                places[known] = place
            self.labels = places
        if self.labels is not None and len(self.labels) == 256 and len(self.children) == PLACED:
            self.children = [self.child(byte) for byte in range(256)]
            self.labels = None
        if self.labels is None:
            self.children[label] = node
        elif len(self.labels) == 256:
            self.children.append(node)
            self.labels[label] = len(self.children)
        else:
            place = bisect_left(self.labels, label)
            self.labels.insert(place, label)
            self.children.insert(place, node)


def shared_bytes(a: bytes, b: bytes, start: int = 0, end: int | None = None) -> int:
    """Where two strings that agree up to ``start`` first differ, at most ``end``."""
    end = min(len(a), len(b), len(a) if end is None else end)
    while start < end:
        middle = (start + end + 1) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle - 1
    return start


def insert(root: Node, key: bytes, conversation) -> None:
    node = root
    while node.end < len(key):
        below = node.child(key[node.end])
        if below is None:
            below = Node(key, len(key))
            node.put(key[node.end], below)
        else:
            fork = shared_bytes(key, below.key, node.end, below.end)
            if fork < below.end:
                above = Node(key, fork)
                above.put(below.key[fork], below)
                node.put(key[node.end], above)
                below = above
        node = below
    node.ids.append(conversation)


class Part(NamedTuple):
    """What one slice knows of a node. ``open`` nodes may also occur in other slices."""

    node: bytes
    parent: bytes | None
    open: bool
    depth: int
    conv_id: int | None
    parent_conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends: list


def slice_nodes(root: Node, before: bytes | None, after: bytes | None) -> list[Part]:
    """All nodes of one slice's tree, where ``before`` and ``after`` are its neighbours in the order."""
    parts: list[Part] = []
    smallest: dict[bytes, object] = {}

    def common(key: bytes, other: bytes | None) -> int:
        return -1 if other is None else shared_bytes(key, other)

    # Each entry: a node, where its path starts, and the names of the beginnings down to there.
    stack = [(root, 0, hashlib.md5(b"").digest(), None)]
    done: dict[int, tuple] = {}
    while stack:
        node, start, name, names = stack.pop()
        children = [child for child in node.children if child is not None]
        if names is None:
            names = [name]
            for depth in range(start // WIDTH + 1, node.end // WIDTH + 1):
                names.append(hashlib.md5(names[-1] + node.key[(depth - 1) * WIDTH : depth * WIDTH]).digest())
            stack.append((node, start, name, names))
            stack += [(child, node.end, names[-1], None) for child in children]
            continue

        below = [done.pop(id(child)) for child in children]
        n_convs = len(node.ids) + sum(part[0] for part in below)
        first = min([conv for conv in node.ids if conv is not None] + [part[1] for part in below if part[1] is not None], default=None)
        n_children, n_leaves, saved = (sum(part[i] for part in below) for i in (2, 3, 4))
        counted, continued = common(node.key, before), common(node.key, after)
        inner = bool(below)
        top = start // WIDTH + (node is not root)
        for depth in range(node.end // WIDTH, top - 1, -1):
            end = depth * WIDTH
            seen, goes_on = end <= counted, end <= continued
            words = int.from_bytes(node.key[end - COUNT_BYTES : end]) if depth else 0
            n_leaves += not inner and not goes_on
            saved += words * (n_convs - (not seen))
            own = names[depth - start // WIDTH]
            smallest[own] = first
            parts.append(Part(own, names[depth - start // WIDTH - 1] if depth else None, seen or goes_on, depth, first, None,
                              n_convs, n_children, n_leaves, saved, node.ids if end == node.end else []))
            n_children, inner = int(not seen), True
        done[id(node)] = n_convs, first, n_children, n_leaves, saved
    return [part._replace(parent_conv_id=smallest.get(part.parent)) for part in parts]


PART_TYPE = pa.schema([
    ("slice", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()), ("open", pa.bool_()), ("depth", pa.int64()),
    *[(name, pa.int64()) for name in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ends", pa.list_(pa.int64())),
])
PART_COLUMNS = """slice int, node binary, parent binary, open boolean, depth bigint, conv_id bigint, parent_conv_id bigint,
n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>"""
BEFORE, WITHIN, AFTER = range(3)
ROWS_AT_ONCE = 5_000


def build_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all slices in a partition. Rows come by slice, then place, then key, then id."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for number, members in groupby(rows, lambda row: row[0]):
        root, sides = Node(b"", 0), {BEFORE: None, AFTER: None}
        for _, place, key, conversation in members:
            if place == WITHIN:
                insert(root, key, conversation)
            else:
                sides[place] = key
        parts = slice_nodes(root, sides[BEFORE], sides[AFTER])
        for start in range(0, len(parts), ROWS_AT_ONCE):
            columns = zip(*parts[start : start + ROWS_AT_ONCE])
            some = [pa.array(column, field.type) for column, field in zip(columns, list(PART_TYPE)[1:])]
            yield pa.record_batch([pa.array([number] * len(some[0]), pa.int32()), *some], schema=PART_TYPE)


class Trie(NamedTuple):
    """``nodes``: one row per node. ``ends``: the conversations that end at a node, in ascending
    lists, which follow each other in the order of ``slice``."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn",
                slice_conversations: int = SLICE_CONVERSATIONS) -> Trie:
    """The trie of ``turns``, which has ``role`` and ``text``.

    A node is a distinct sequence of first turns; the root is the empty one. Columns: ``node``, its name;
    ``conv_id``, the smallest id among its members, the conversations that begin with it; ``depth``;
    ``parent_conv_id`` (NULL for the root); ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless nodes in
    its subtree, itself included; ``saved_tokens``, the words that storing each node's last turn once saves in its subtree.

    Turns are taken by ``order_column``, NULL first; ties go by the turns' ids, so
    that the tables' order is of no account. A NULL role or text is taken as empty; a row with
    neither only names its conversation, which may so have no turns. Repeated rows are
    turns of their own. Ids are whole numbers; rows with a NULL id form one conversation, which is
    counted but never named. An empty table has no nodes. Further columns are ignored.
    """
    said = F.col("role").isNotNull() | F.col("text").isNotNull()
    named = turn_id(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    placed = F.when(said, F.struct(F.col(order_column).alias("place"), named.alias("id")))
    strings = turns.groupBy(F.col(id_column).cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(placed)).alias("turns"))
    # Bytes become hexadecimal text to be joined.
    key = F.unhex(F.array_join(F.transform("turns", lambda turn: F.hex(turn["id"])), ""))
    strings = materialize(strings.select("conv_id", key.alias("key")))

    slices = max(1, -(-strings.count() // slice_conversations))
    ordered = materialize(strings.repartitionByRange(slices, "key", "conv_id").withColumn("slice", F.spark_partition_id()))
    ends = ordered.groupBy("slice").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    line = Window.orderBy("slice")
    sides = ends.select("slice", F.lag("last").over(line).alias("before"), F.lead("first").over(line).alias("after"))
    sides = sides.select("slice", F.inline(F.array(
        F.struct(F.lit(BEFORE).alias("place"), F.col("before").alias("key")), F.struct(F.lit(AFTER).alias("place"), F.col("after").alias("key")),
    ))).where("key is not null").withColumn("conv_id", F.lit(None).cast("bigint"))
    members = ordered.select("slice", F.lit(WITHIN).alias("place"), "key", "conv_id").unionByName(sides)
    dealt = members.repartition(slices, "slice").sortWithinPartitions("slice", "place", "key", "conv_id")
    parts = materialize(dealt.mapInArrow(build_slices, PART_COLUMNS))

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    opened = materialize(parts.where("open").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums))
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = parts.where("not open").select(*columns, "parent_conv_id").unionByName(
        opened.select(*columns, F.lit(None).cast("bigint").alias("parent_conv_id")))
    parents = opened.select(F.col("node").alias("parent"), F.col("conv_id").alias("opened_conv_id"))
    nodes = nodes.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("opened_conv_id", "parent_conv_id"))
    return Trie(nodes.select("node", "conv_id", "depth", "parent_conv_id", *columns[4:]),
                parts.where(F.size("ends") > 0).select("node", "slice", "ends"))


def digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas. Rows come by node, then slice, so only one list is held at a time."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    found = []
    for node, lists in groupby(rows, lambda row: row[0]):
        digest, comma = hashlib.sha256(), b""
        for _, _, ends in lists:
            digest.update(comma + ",".join(str(conv) for conv in ends if conv is not None).encode())
            comma = b","
        found.append((node, digest.hexdigest()))
        if len(found) == ROWS_AT_ONCE:
            yield pa.record_batch(list(map(pa.array, zip(*found))), ["node", "ends_sha256"])
            found = []
    if found:
        yield pa.record_batch([pa.array([row[0] for row in found], pa.binary()), pa.array([row[1] for row in found])], ["node", "ends_sha256"])


def describe_trie(trie: Trie) -> DataFrame:
    """The nodes, with a digest of the ids that end at each in place of its name."""
    dealt = trie.ends.repartition("node").sortWithinPartitions("node", "slice")
    digests = dealt.mapInArrow(digest_lists, "node binary, ends_sha256 string")
    nodes = trie.nodes.join(digests, "node", "left").drop("node")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
