"""The trie of shared beginnings against plain Python, on turns made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from moodscope.llm.prefix_trie import Node, insert, prefix_trie


def test_tree_keeps_every_string_in_all_layouts():
    random.seed(2)
    keys = [bytes([first, *random.choices(range(4), k=3)]) for first in range(256) for _ in range(2)] + [b"", b"\x01", b"\x01\x02"]
    for wanted in (keys[:8], keys[:40], keys[:90], keys):
        root, held, nodes = Node(b"", 0), Counter(), []
        for number, key in enumerate(wanted):
            insert(root, key, number)
        nodes.append(root)
        while nodes:
            node = nodes.pop()
            held.update({node.key[: node.end]: len(node.ids)} if node.ids else {})
            nodes += [child for child in node.children if child is not None]
        assert held == Counter(wanted)


def described(chats):
    """Rows of the trie of ``{id: turns}``, where a turn's text is as many words as its number says."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in chats.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [other for other in below if not any(more[:-1] == other for more in members if more)]
        saved = sum((len(members[other]) - 1) * other[-1] for other in below if other)
        children = sum(len(other) == len(node) + 1 for other in below)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, sorted(ends.get(node, []))))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_nodes_are_the_same_however_slices_fall(spark, size):
    random.seed(size)
    chats = {conv: tuple(random.choices((1, 2), k=random.randrange(6))) for conv in range(40)}
    chats |= {conv: (1, 2, 1) for conv in range(50, 70)} | {70: (3,) * 60}
    rows = [(conv, place, "user", "w " * words, "x", 1) for conv, turns in chats.items() for place, words in enumerate(turns)]
    rows += [(conv, None, None, None, "x", 1) for conv in chats]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string, key int")
    trie = prefix_trie(turns, slice_conversations=size)
    ends = defaultdict(list)
    for row in sorted(trie.ends.collect(), key=lambda row: row.slice):
        ends[bytes(row.node)] += row.ends
    found = [(*tuple(row)[1:], ends[bytes(row.node)]) for row in trie.nodes.collect()]
    assert sorted(found, key=str) == described(chats)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a"), (1, 1, None, "a"), (1, 1, None, "a"), (2, None, "", "a"), (2, 1, "a", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {tuple(row)[1:] for row in prefix_trie(turns).nodes.collect()}
    assert found == {(1, 0, None, 3, 2, 3, 1), (None, 1, 1, 1, 0, 1, 0), (1, 1, 1, 2, 2, 2, 1), (1, 2, 1, 1, 0, 1, 0), (2, 2, 1, 1, 0, 1, 0)}
    assert prefix_trie(turns.limit(0)).nodes.count() == 0
