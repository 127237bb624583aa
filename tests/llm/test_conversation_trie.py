"""The prefix trie of made-up conversations against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string"


def all_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, own in members.items():
        for depth in range(len(k) + 1):
            leaves[k[:depth]] += not children[k]
            saved[k[:depth]] += (len(own) - 1) * len(k[-1][1]) if k else 0
    return sorted((min(own), len(k), min(members[k[:-1]]) if k else None, len(own), children[k], leaves[k], saved[k],
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(k)).encode()).hexdigest())
                  for k, own in members.items())


def found(turns) -> list[tuple]:
    return sorted(map(tuple, trie.conversation_trie(turns).collect()))


@pytest.mark.parametrize("stretch", [1000, 3])
def test_nodes_of_short_and_long_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(trie, "STRETCH", stretch)
    rng = random.Random(0)
    conversations = {}
    for c in range(120):
        # Made-up turns; half of the conversations branch off from an earlier one.
        start = conversations[rng.randrange(c)] if c % 2 else []
        own = [(rng.choice(["user", "assistant"]), "é" * rng.randrange(4)) for _ in range(rng.choice([0, 1, 3, 8, 9, 16, 45]))]
        conversations[c] = start[:rng.randrange(len(start) + 1)] + own
    conversations |= {2000 + c: [("user", "hello")] for c in range(1500)}
    rows = [(c, i * 7 - 5, role, text, "unused") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    numbered = trie.number_turns(spark.createDataFrame(rows, SCHEMA))
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint").select(
        "conv_id", *(F.lit(None).cast(t).alias(n) for n, t in (("position", "bigint"), ("role", "string"), ("text", "string"))))
    assert found(numbered.union(named)) == all_prefixes(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "user", "first", ""), (1, 0, None, None, ""), (1, 0, "user", "b", ""), (1, 0, "user", "b", ""), (1, 0, "user", "a", ""),
            (2, -3, "user", "first", ""), (2, 9, "", "", ""), (None, 0, "user", "of no conversation", "")]
    turns = trie.number_turns(spark.createDataFrame(rows, SCHEMA))
    assert found(turns) == all_prefixes({
        1: [("user", "first"), ("", ""), ("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "first"), ("", "")]})


def test_no_conversations(spark):
    assert found(trie.number_turns(spark.createDataFrame([], SCHEMA))) == []
