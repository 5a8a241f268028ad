"""The conversation trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from tabsift.llm.conversation_trie import distance_to_end, prefix_trie

# Turns are made up; "node" and "range_" only clash with names used inside.
TURNS = "conv_id long, turn long, role string, text string, node string, range_ int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node],
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(8)
    conversations = {conv: [] for conv in (-7, 5_000)}  # without turns
    for conv in range(-3, 120):
        length = rng.choice([1, 2, 3, 5, 30 if conv == 9 else 4])
        conversations[conv] = [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(length)]
        if conv % 3 == 0:  # a hot conversation
            conversations[conv] = [("user", "hello"), ("assistant", "hello 😀")]
    rows = [
        (conv, None if k == 0 else k, role or None, text or None, "n", 1)
        for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "n", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie(turns, ids).collect()), key=str) == plain_trie(conversations)


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_list_ranking_follows_the_links(spark):
    order = random.Random(1).sample(range(10_000), 700)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long")
    found = {r.arc: r.to_end for r in distance_to_end(links).collect()}
    assert found == {arc: len(order) - k for k, arc in enumerate(order)}
