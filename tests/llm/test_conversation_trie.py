"""The conversation trie against one built from plain tuples."""

import hashlib
import random

import pytest

from tableprep.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, messages array<struct<role string, text string>>, path int"


def plain(conversations):
    members = {}
    for conv, messages in conversations:
        turns = tuple((role or "", text or "") for role, text in messages or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns) == depth))
    rows = []
    for node, inside in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c, end in sorted(inside) if end)
        above = min(c for c, _ in members[node[:-1]]) if node else None
        rows.append((min(c for c, _ in inside), len(node), above, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_conversations(count):
    """Invented chats of few different turns; a third of them are the same chat."""
    rng = random.Random(5)
    turns = [("user", "Hi"), ("user", "Grüße"), ("assistant", "Hi"), ("", None), (None, ""), ("user", "")]
    same = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye")]
    chats = [(i, same if rng.random() < 0.33 else rng.choices(turns, k=rng.randrange(6))) for i in range(count)]
    return chats + [(count, None), (count + 1, [("user", "x" * 100_000)] * 300)]


@pytest.mark.parametrize("piece", [20_000, 3])
def test_nodes_match_plain_tuples(spark, piece):
    chats = made_up_conversations(150)
    rows = [(*chat, 1) for chat in chats + chats[:20]] + [(None, [("user", "lost")], 2)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), piece)
    assert sorted(map(tuple, got.collect())) == plain(chats)


def test_no_conversations_and_no_turns(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    got = prefix_trie(spark.createDataFrame([(7, [], 0), (4, None, 0)], SCHEMA)).collect()
    assert list(map(tuple, got)) == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,7").hexdigest())]
