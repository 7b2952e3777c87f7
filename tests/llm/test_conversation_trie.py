"""The trie of conversations against a plain version, on turns made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from fieldbook.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string"


def plain_trie(conversations):
    """``conversations`` maps an id to its list of (role, text)."""
    members = defaultdict(list)
    for i in sorted(conversations):
        for n in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:n])].append(i)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for n in range(len(path) + 1):
            leaves[path[:n]] += children[path] == 0
            saved[path[:n]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
    rows = Counter()
    for path, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows[ids[0], len(path), parent, len(ids), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


def rows_of(conversations):
    return [(i, n, *turn) for i, turns in conversations.items() for n, turn in enumerate(turns)]


@pytest.mark.parametrize("shard_turns", [1 << 15, 40])
def test_equals_plain_version(spark, shard_turns):
    chance = random.Random(shard_turns)
    texts = ["hello", "", "grüß dich", "bye"]
    conversations = {i: [(chance.choice(["user", "assistant"]), chance.choice(texts)) for _ in range(chance.randrange(5))] for i in range(200)}
    conversations |= {i: conversations[7][:2] + [("user", "the same for many")] for i in range(200, 300)}
    conversations[300] = [("user", str(n % 3)) for n in range(2000)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    turns = rows_of(conversations)
    chance.shuffle(turns)
    got = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, shard_turns=shard_turns).collect()
    assert Counter(map(tuple, got)) == plain_trie(conversations)


def test_nulls_repeats_and_order(spark):
    rows = [(1, None, "user", "first"), (1, 2, None, None), (1, 2, None, None), (2, 5, "user", "first"), (2, 9, "", ""), (None, 1, "user", "nobody's")]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    same = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")]}
    assert Counter(map(tuple, got)) == plain_trie(same)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
