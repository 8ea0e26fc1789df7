"""The tree of shared beginnings against plain dictionaries. All turns here are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from gapatlas.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


@pytest.mark.parametrize("band_height", [1, 3, 32])
def test_totals_of_every_subtree(spark, band_height):
    draw = np.random.default_rng(2)
    said = [("user", "a b"), ("user", "c"), ("assistant", "d e f")]
    conversations = {int(c): [said[i] for i in draw.integers(0, 3 if c % 4 else 1, draw.integers(1, 12))]
                     for c in np.unique(draw.integers(-10 ** 6, 10 ** 6, 150))}
    rows = [(c, t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    conversations |= {5 * 10 ** 6: [], 6 * 10 ** 6: []}
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, band_height).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "late", ""), (1, None, None, None, ""), (2, 0, "", "", ""), (2, 9, "user", "late", ""), (2, 9, "user", "late", ""),
            (None, 0, "user", "of no conversation", ""), (3, 0, "user", "word " * 20_000, None)]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_trie({1: [("", ""), ("user", "late")], 2: [("", ""), ("user", "late"), ("user", "late")], 3: [("user", "word " * 20_000)]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
