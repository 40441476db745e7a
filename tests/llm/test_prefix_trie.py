"""The prefix tree of conversations against one built in memory, turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from nfaudit.llm.prefix_trie import prefix_trie


def plain_tree(conversations):
    """Every node's row, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def rows_of(tree):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in tree.collect())


def table_of(spark, conversations, partitions=4):
    """Invented turns in random order, with columns that the tree doesn't read."""
    rows = [(c, None, None, None, "x", 0) for c in conversations]
    rows += [(c, i, role or None, text or None, "x", 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, place int, role string, text string, path string, depth int").repartition(partitions)


def invented(seed, count, texts, longest):
    draw = random.Random(seed)
    turn = lambda: (draw.choice(("user", "assistant", "")), draw.choice(texts))
    out = {}
    for conv in draw.sample(range(count * 3), count):
        start = draw.choice(list(out.values())) if out and draw.random() < 0.6 else []
        out[conv] = start[:draw.randint(0, longest)] + [turn() for _ in range(draw.randint(0, longest) if draw.random() < 0.7 else 0)]
    return out


@pytest.mark.parametrize("cells", [1, 7, 60, 1 << 19])
def test_tree_equals_one_built_in_memory(spark, cells):
    conversations = invented(cells, 150, ["a", "b", "", "é漢", "ab"], 5)
    conversations |= {-4: [], 9000: [("user", "a")] * 70, 9001: [("user", "a")] * 71}
    conversations |= {1000 + i: [("user", "same"), ("assistant", "again")] for i in range(90)}
    assert rows_of(prefix_trie(table_of(spark, conversations), cells)) == plain_tree(conversations)


def test_tree_of_few_nodes(spark):
    for conversations in ({}, {3: []}, {i: [] for i in range(40)}, {5: [("user", "x")]}, {i: [("user", "x")] * (i % 3) for i in range(30)}):
        expected = plain_tree(conversations)
        assert rows_of(prefix_trie(table_of(spark, conversations), 5)) == expected
    # A role and a text can't be mistaken for another role and text.
    conversations = {1: [("ab", "c")], 2: [("a", "bc")], 3: [("1:a", "bc")]}
    assert rows_of(prefix_trie(table_of(spark, conversations))) == plain_tree(conversations)


def test_turns_without_conversation_and_repeated_places(spark):
    rows = [(None, 0, "user", "lost"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "a")]
    tree = prefix_trie(spark.createDataFrame(rows, "conv_id long, place int, role string, text string"))
    assert rows_of(tree) == plain_tree({1: [("user", "a")] * 2, 2: [("user", "a")] * 2})
