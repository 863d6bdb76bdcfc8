"""The prefix trie against one built in plain Python. All chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from feedlens.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, node string, shard long"


def plain_trie(held):
    """The expected rows, from each conversation's list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in held.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(held[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found_rows(found):
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted((tuple(r[c] for c in columns) for r in found.collect()), key=repr)


@pytest.fixture(scope="module")
def held():
    """Conversations of many shards: many equal ones, common beginnings, one without turns, and a very long one."""
    rng = random.Random(6)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "é" * 50), ("use", "rhi")]
    ids = [*range(-3, 400), *range(5000, 5200), 10 ** 12]
    chats = {i: rng.choices(turns, k=rng.randint(1, 5)) for i in ids}
    chats |= {i: turns[:2] for i in range(20_000, 26_000, 7)}
    return chats | {7: [], 8: turns * 20}


def test_trie_equals_a_plain_one(spark, held):
    rows = [(c, None if place == 0 else place, role or None, text or None, "own", 1) for c, turns in held.items() for place, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "own", 1)], TURNS)
    members = spark.createDataFrame([(c,) for c in held], "conv_id long")
    assert found_rows(conversations.shared_beginnings(table, members)) == plain_trie({c: held[c] for c in held})


def test_ends_list_every_conversation_once(spark, held):
    rows = [(c, place, role, text, "own", 1) for c, turns in held.items() for place, (role, text) in enumerate(turns)]
    nodes, ends = conversations.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted(i for r in ends.collect() for i in r.ends) == sorted(c for c, turns in held.items() if turns)
    assert nodes.filter("depth = 0").first()["n_convs"] == sum(bool(t) for t in held.values())


def test_no_turns_give_no_nodes(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversations.shared_beginnings(empty).isEmpty()
    alone = conversations.shared_beginnings(empty, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert found_rows(alone) == plain_trie({4: [], 2: []})
