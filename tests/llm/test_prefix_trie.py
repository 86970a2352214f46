"""The trie of conversation beginnings against a plain recount."""

import hashlib
import random
from collections import defaultdict

from quarry.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string"


def recount(rows, members=()):
    turns = defaultdict(list, {m: [] for m in members})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    found = defaultdict(list)
    for conv_id in sorted(turns):
        way = tuple(t[1:] for t in sorted(turns[conv_id]))
        for depth in range(len(way) + 1):
            found[way[:depth]].append((conv_id, depth == len(way)))
    children = defaultdict(list)
    for node in found:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(found, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(found[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c, end in found[node] if end)
        out.add((found[node][0][0], len(node), found[node[:-1]][0][0] if node else None, len(found[node]), len(children[node]),
                 leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_beginnings_of_all_lengths(spark):
    # Turns made up for the test: few different ones, so that conversations share beginnings.
    rng = random.Random(2)
    rows = []
    for conv_id in range(-5, 120):
        length = rng.choice([0, 1, 3, 7, 8, 9, 16, 17, 40])
        rows += [(conv_id, turn * 1000, "user", "same" if turn < 20 and conv_id % 3 else rng.choice("ab"), 1, "x") for turn in range(length)]
    rows += [(500, None, None, "null turn", 0, ""), (500, 1, "user", None, 0, ""), (500, 1, "user", None, 0, ""), (500, 1, "", "tie", 0, "")]
    rows += [(501, None, "", "null turn", 0, ""), (None, 1, "user", "no conversation", 0, "")]
    rows += [(502, turn, "user", "é" * (turn % 3), 0, "") for turn in range(9000)]  # longer than a stretch
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = prefix_trie(turns).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == recount(rows)

    members = spark.createDataFrame([(500,), (900,), (901,), (901,), (None,)], "conv_id long")
    assert set(map(tuple, prefix_trie(turns, members.distinct()).collect())) == recount(rows, [500, 900, 901])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
