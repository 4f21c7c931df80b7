"""Balanced shards against a plain heap over all groups.  All texts are made up for the tests."""

from __future__ import annotations

import heapq
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.llm.sharding import longest_first, numbered, shard_documents

SCHEMA = "doc_id long, text string, shard string, part string, key int"


def _loads(sizes: list[int], shards: int) -> list[int]:
    heap = [(0, k) for k in range(shards)]
    for size in sorted(sizes, reverse=True):
        load, k = heap[0]
        heapq.heapreplace(heap, (load + size, k))
    return sorted(load for load, _ in heap)


@pytest.mark.parametrize("seed", range(40))
def test_bulk_dealing_equals_one_group_at_a_time(seed):
    rng = random.Random(seed)
    shards = rng.randint(1, 9)
    sizes = sorted(rng.sample(range(1, 60), rng.randint(0, 12)), reverse=True)
    counts = [rng.choice([1, 2, 50, rng.randint(1, 300)]) for _ in sizes]
    dealt = longest_first(sizes, counts, shards)
    assert [sum(d) for d in dealt] == counts
    loads = sorted(sum(d[k] * size for d, size in zip(dealt, sizes)) for k in range(shards))
    assert loads == _loads([s for s, c in zip(sizes, counts) for _ in range(c)], shards)


def test_equal_texts_stay_together_and_loads_are_those_of_the_heap(spark):
    rng = random.Random(1)
    texts = [None, "", "é", *("w" * rng.randrange(90) for _ in range(300)), "x" * 5000, *["hot"] * 400]
    rows = [(k, text, "a", None, 1) for k, text in enumerate(texts)] + [(4, texts[4], None, "b", 2)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=4).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t, *_ in rows)
    shard_of, loads, groups = {}, Counter(), Counter()
    for r in got:
        text = rows[r.doc_id][1] or ""
        assert shard_of.setdefault(text, r.shard) == r.shard
        loads[r.shard] += r.size
        groups[text] += r.size
    assert sorted(loads.values()) == _loads(list(groups.values()), 4)
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_of_nothing_and_of_other_groups(spark):
    documents = spark.createDataFrame([(k, str(k), str(k % 3), None, None) for k in range(30)] + [(30, "n", None, None, None)], SCHEMA)
    assert shard_documents(documents.limit(0)).count() == 0
    got = shard_documents(documents, shards=3, together=F.col("shard")).join(documents.select("doc_id", F.col("shard").alias("group")), "doc_id")
    assert got.groupBy("group").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0


def test_numbers_have_no_gaps_across_parts(spark):
    rows = [(k % 2, k % 7, k) for k in range(100)]
    got = numbered(spark.createDataFrame(rows, "by int, part int, id int"), "by", "id", "n").collect()
    for by in (0, 1):
        assert [r.n for r in sorted(got, key=lambda r: (r.part, r.id)) if r.by == by] == list(range(50))
