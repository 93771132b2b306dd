"""The prefix trie against one built in memory."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerstar.llm import prefix_trie
from ledgerstar.llm.storage import Workspace

TURNS = "conv_id long, turn long, role string, text string, depth string"


def build_trie(conversations):
    """Figures of every beginning of ``conversations`` (id -> turns), by smallest member and depth."""
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])

    def digest(node):
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        return hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()

    return {
        (min(m), len(node)): (min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node], digest(node))
        for node, m in members.items()
    }


def found_by_spark(spark, conversations, **options):
    rows = [(conv, i, role, text, "clash") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids, Workspace(spark, "trie-test"), **options)
    found = trie.collect()
    nodes = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}
    assert len(nodes) == len(found) and max((r.n_nodes for r in found), default=0) == len(nodes)
    return nodes


@pytest.mark.parametrize("short_list", [20_000, 40])
def test_random_conversations(spark, short_list):
    rnd = random.Random(5)
    texts = ["x", "y z", "", " w  w "]  # made up for the test
    turns = {c * 7_000 - 900_000: [(rnd.choice("ua"), rnd.choice(texts)) for _ in range(rnd.choice([0, 1, 2, 3, 9]))] for c in range(300)}
    assert found_by_spark(spark, turns, short_list=short_list) == build_trie(turns)


def test_copies_and_a_very_long_conversation(spark):
    turns = {c: [("user", "same words here")] for c in range(9_000)}
    turns[20_000] = [("user", "same words here")] + [("assistant", str(i)) for i in range(400)]
    turns[20_001] = [("user", "long " * 50_000)]
    assert found_by_spark(spark, turns) == build_trie(turns)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, 2, "b", "t", None), (1, None, None, None, None), (1, 2, "a", "t", None), (2, None, "", "", None), (None, 1, "a", "t", None)]
    turns = spark.createDataFrame(rows, TURNS)
    trie = prefix_trie.prefix_trie(turns, turns, Workspace(spark, "trie-test"))
    found = {(r.conv_id, r.depth): r.n_convs for r in trie.collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}
    assert prefix_trie.prefix_trie(turns.limit(0), turns.limit(0), Workspace(spark, "trie-test")).collect() == []
