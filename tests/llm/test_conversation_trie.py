"""The conversation trie against a plain one in memory.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm.conversation_trie import ordered_turns, prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, depth int, parent string"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = {}
    for top, ids in members.items():
        below = [path for path in members if path[:len(top)] == top]
        children = sum(len(path) == len(top) + 1 for path in below)
        leaves = sum(not any(other[:len(path)] == path and other != path for other in below) for path in below)
        saved = sum((len(members[path]) - 1) * len(path[-1][1].split()) for path in below if path)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(top))
        nodes[min(ids), len(top)] = (min(members[top[:-1]]) if top else None, len(ids), children, leaves, saved,
                                     hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("seed", range(30))
def test_subtree_sums_equal_those_added_up_directly(seed):
    rng = random.Random(seed)
    depths = [0]
    for _ in range(rng.randrange(80)):
        depths.append(rng.randint(0, depths[-1] + 1) if rng.random() < 0.5 else depths[-1] + 1)
    values = np.array([[rng.randrange(9), 1] for _ in depths])
    got = subtree_sums(np.array(depths), values)
    for top, depth in enumerate(depths):
        end = next((k for k in range(top + 1, len(depths)) if depths[k] <= depth), len(depths))
        assert got[top].tolist() == values[top:end].sum(0).tolist()


@pytest.mark.parametrize("ranges", [1, 7])
def test_nodes_equal_those_of_a_plain_trie(spark, ranges):
    rng = random.Random(ranges)
    conversations = {k: [("user", f"q{rng.randrange(2)} w w"), *((rng.choice("ab"), "x " * rng.randrange(3)) for _ in range(rng.randrange(6)))]
                     for k in range(60)}
    conversations |= {k: [("user", "hot"), ("b", "é same")] for k in range(100, 180)}  # more than one range holds
    rows = [(k, n, role, text, n, "x") for k, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    turns = turns.union(spark.createDataFrame([(500, [])], turns.schema))
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = prefix_trie(turns).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = _plain(conversations | {500: []})
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_turns_are_put_in_order_with_nulls_first(spark):
    rows = [(1, 5, "b", "late"), (1, None, None, None), (1, 2, "b", "tie"), (1, 2, "a", "tie  two"), (1, 2, "a", "tie  two"), (2, 0, "", "")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.words for r in ordered_turns(conversations).select("conv_id", F.col("turns.words").alias("words")).collect()}
    assert got == {1: [0, 2, 2, 1, 1], 2: [0]}
    same = ordered_turns(conversations).select("conv_id", F.col("turns.digest")[0].alias("d")).collect()
    assert len({r.d for r in same}) == 1  # a null role or text is empty
    assert prefix_trie(ordered_turns(conversations.limit(0))).count() == 0
