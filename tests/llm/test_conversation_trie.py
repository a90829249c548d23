"""The prefix trie against one built from plain dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from offerlens.llm import conversation_trie as ct


def _brute_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[child] for child in children[path])
    return sorted((min(m), len(path), min(members[path[:-1]]) if path else -1, len(m), len(children[path]), leaves[path],
                   saved[path], sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(path)).encode())
                   .hexdigest()) for path, m in members.items())


def _frame(spark, conversations):
    return spark.createDataFrame([(c, turns, "extra") for c, turns in conversations.items()],
                                 "conv_id long, turns array<struct<role: string, text: string>>, key string")


def test_nodes_equal_brute_force_over_several_shards(spark, monkeypatch):
    rng = random.Random(1)
    # Made-up chat turns; few different ones, so that many conversations begin alike.
    turns = [(role, text) for role in ("user", "") for text in ("hello there", "one two three", "")]
    conversations = {rng.randrange(1 << 40): [rng.choice(turns) for _ in range(rng.randint(0, 5))] for _ in range(300)}
    conversations |= {i: [turns[0]] * 60 for i in range(5)}
    monkeypatch.setattr(ct, "BLOCK", 1 << 20)
    found = ct.trie_report(_frame(spark, conversations).repartition(7)).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == _brute_nodes(conversations)


def test_no_conversations_and_one_without_turns(spark):
    assert ct.trie_report(_frame(spark, {1: []}).limit(0)).count() == 0
    assert [tuple(row)[:7] for row in ct.trie_report(_frame(spark, {4: []})).collect()] == [(4, 0, None, 1, 0, 1, 0)]


def test_turns_are_ordered_and_nulls_are_empty(spark):
    # Made-up chat turns, one repeated and one without a number.
    rows = spark.createDataFrame([(1, 2, "user", "b"), (1, 1, None, "a"), (1, None, "user", None), (1, 2, "user", "b")],
                                 "conv_id long, turn int, role string, text string")
    assert [tuple(t) for t in ct.whole_conversations(rows).first().turns] == [
        ("user", ""), ("", "a"), ("user", "b"), ("user", "b")]
