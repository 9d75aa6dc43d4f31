"""The prefix trie against a plain version that walks every conversation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from nearfield.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute(conversations):
    """The trie of ``{conv_id: [(role, text), ...]}`` as ``{(owner, depth): values}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, below = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * words
        below[node] = leaves, saved
        out[members[node][0], len(node)] = (members[node[:-1]][0] if node else None, len(members[node]),
                                            len(children[node]), leaves, saved,
                                            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
    return out


def found(turns, conversations=None):
    rows = prefix_trie.digest(prefix_trie.build(turns, conversations)).collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
           for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("longest", [5, 30])
def test_random_conversations(spark, longest):
    # Invented turns: few different ones, so that conversations share openings, also past a block's end.
    rng = random.Random(longest)
    conversations = {}
    for conv in range(-20, 100):
        turns = list(rng.choice(list(conversations.values()))) if conversations and rng.random() < 0.8 else []
        turns = turns[:rng.randint(0, longest)]
        while len(turns) < longest and rng.random() < 0.8:
            turns.append((rng.choice(["user", "assistant"]), rng.choice(["", "a", "a b", "b\tc d", "äö ü"])))
        conversations[conv * 700] = turns
    rows = [(conv, k, *turn) for conv, turns in conversations.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations for _ in range(2)], "conv_id bigint")
    assert found(spark.createDataFrame(rows, SCHEMA), ids) == brute(conversations)


def test_odd_rows(spark):
    # Made-up rows: null and repeated turns, null texts, a missing conversation id, more columns.
    rows = [(1, None, None, None), (1, 2, "user", "x"), (1, 2, "user", "x"), (2, 0, "", ""), (2, 5, "user", "x"),
            (None, 0, "user", "x"), (3, 0, "user", "x " * 50_000)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS block", "'q' AS owner", "2 AS node")
    assert found(turns) == brute({1: [("", ""), ("user", "x"), ("user", "x")], 2: [("", ""), ("user", "x")],
                                  3: [("user", "x " * 50_000)]})


def test_no_rows(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == {}
    assert set(found(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,)], "conv_id bigint"))) == {(4, 0)}
