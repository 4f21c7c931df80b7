"""Roll up a trie of conversations: which beginnings are shared, and what sharing saves.

Spark sorts the conversations by their turns, so all that begin alike are
neighbours, and deals them out in ranges.  A task builds the trie of its range and
sums up every subtree that lies in the range as a whole.  Only the beginnings of a
range's first and last conversation can also occur in another range; their partial
sums are put together afterwards.  A first turn that a third of all conversations
share is thus spread over many tasks.

Subtrees are summed by centroid decomposition: each component of the forest is
split at the node that leaves at most half of it on either side, the total below
that node is added to everything on the path from it to the component's top, and
the parts are split again.  A trie as deep as its longest conversation then takes
no more steps than a flat one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import checkpointed, new_output_dir

_WORD = r"[^ \t\n\x0B\f\r]+"
_COUNTS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODE = f"{_COUNTS}, ends_sha256 string, node binary, parent binary, words long, ends binary, part int"
_BORDER = ("node binary, parent binary, conv_id long, depth long, words long, n_convs long, n_children long, n_leaves long, "
           "saved_tokens long, parent_conv_id long")
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_FIELDS = [field.split()[0] for field in _NODE.split(", ")]


def subtree_sums(depths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node of a forest, the sum of ``values`` over the node and all below it.

    Nodes are in preorder, so a node's subtree is what follows it at greater depth.
    ``values`` has one row per node.
    """
    count = len(depths)
    ends, parents, path = np.full(count, count), np.full(count, -1), []
    for node, depth in enumerate(depths.tolist()):
        while path and depths[path[-1]] >= depth:
            ends[path.pop()] = node
        parents[node] = path[-1] if path else -1
        path.append(node)
    sums = np.zeros_like(values)
    weight = ends - np.arange(count)  # nodes of the component at or below each
    nodes = np.arange(count)
    top = np.maximum.accumulate(np.where(parents < 0, nodes, 0))  # names each node's component
    while len(nodes):
        heavy = nodes[2 * weight[nodes] >= weight[top[nodes]]]  # these form a path from each top
        centroid = np.zeros(count, np.int64)
        np.maximum.at(centroid, top[heavy], heavy)
        middle = centroid[top[nodes]]
        below = (nodes >= middle) & (nodes < ends[middle])
        total = np.zeros_like(values)
        np.add.at(total, middle[below], values[nodes[below]])
        upward = (nodes <= middle) & (ends[nodes] >= ends[middle])
        sums[nodes[upward]] += total[middle[upward]]
        above = upward & (nodes < middle)
        weight[nodes[above]] -= weight[middle[above]]
        # Each child of the centroid is the top of a new component, which follows it.
        start = np.where(below & (parents[nodes] == middle), nodes, -1)
        latest = np.maximum.accumulate(np.where(start >= 0, np.arange(len(nodes)), 0))
        top[nodes[below]] = start[latest][below]
        nodes = nodes[nodes != middle]
        nodes = nodes[np.argsort(top[nodes], kind="stable")]
    return sums


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, in order, each as (place, digest, words).

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A null turn
    comes first; turns with the same number follow role and text.  A null role or text
    is empty.  The digest tells turns of different role or text apart.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    turn = F.struct(place.alias("place"), F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("digest"),
                    F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"))
    return (rows.select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("turn")).alias("turns")))


class _Trie:
    """The trie of some conversations, added in the order of their turns."""

    def __init__(self) -> None:
        self.digests: list[bytes] = [b""]
        self.depths, self.words, self.parents = [0], [0], [-1]
        self.members, self.least, self.ends = [0], [None], [[]]
        self.path = [0]  # from the root to the latest conversation's end
        self.first: list[int] = []

    def add(self, conv_id: int, digests: list[bytes], words: list[int]) -> None:
        common = 0
        while common < min(len(digests), len(self.path) - 1) and self.digests[self.path[common + 1]] == digests[common]:
            common += 1
        del self.path[common + 1:]
        for depth in range(common, len(digests)):
            self.parents.append(self.path[-1])
            self.path.append(len(self.depths))
            for column, value in ((self.digests, digests[depth]), (self.depths, depth + 1), (self.words, words[depth]),
                                  (self.members, 0), (self.least, None), (self.ends, [])):
                column.append(value)
        for node in self.path:
            self.members[node] += 1
            self.least[node] = conv_id if self.least[node] is None else min(conv_id, self.least[node])
        self.ends[self.path[-1]].append(conv_id)
        self.first = self.first or self.path[:]


def _digest_of(ends: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()


def _range_nodes(trie: _Trie, part: int) -> dict[str, list]:
    """The nodes of one range.

    Nodes that other ranges may share have a name, ``node``, and hold only what lies
    in nodes without one; children of such nodes know their ``parent`` by its name.
    """
    names = {}
    for path in (trie.first, trie.path):
        name = b""
        for node in path:
            name = hashlib.md5(name + trie.digests[node]).digest()
            names[node] = name
    count = len(trie.depths)
    parents, members = np.array(trie.parents), np.array(trie.members)
    children = np.bincount(parents[1:], minlength=count)
    inner = np.ones(count, bool)
    inner[list(names)] = False
    own = np.stack([children == 0, (members - 1) * np.array(trie.words)], 1).astype(np.int64) * inner[:, None]
    sums = subtree_sums(np.array(trie.depths), own)
    # A named node counts only what hangs from it directly, so that nothing counts twice.
    hanging = np.flatnonzero(inner & ~inner[parents])
    sums[~inner] = 0
    np.add.at(sums, parents[hanging], sums[hanging])
    children = np.where(inner, children, np.bincount(parents[hanging], minlength=count))
    rows = {name: [] for name in _FIELDS}
    for node in range(count):
        up, name = parents[node], names.get(node)
        row = (trie.least[node], trie.depths[node], trie.least[up] if up >= 0 else None, trie.members[node], int(children[node]),
               *sums[node].tolist(), None if name else _digest_of(trie.ends[node]), name, names.get(up), trie.words[node],
               np.array(trie.ends[node], "<i8").tobytes() if name else None, part)
        for column, value in zip(rows.values(), row):
            column.append(value)
    return rows


def _border_nodes(table: pa.Table) -> pa.Table:
    """Finish the nodes that several ranges may share: one row each per range border and turn."""
    rows = {row["node"]: row for row in table.to_pylist()}
    below: dict[bytes | None, list[bytes]] = {}
    for name, row in rows.items():
        below.setdefault(row["parent"], []).append(name)
    order, waiting = [], below.get(None, [])
    while waiting:
        order.append(waiting.pop())
        waiting += below.get(order[-1], [])
    values = []
    for row in map(rows.get, order):
        row["n_children"] += len(below.get(row["node"], []))
        row["parent_conv_id"] = rows[row["parent"]]["conv_id"] if row["parent"] else None
        values.append((row["n_leaves"] + (row["n_children"] == 0), row["saved_tokens"] + (row["n_convs"] - 1) * row["words"]))
    sums = subtree_sums(np.array([rows[name]["depth"] for name in order]), np.array(values, np.int64))
    for name, (leaves, saved) in zip(order, sums.tolist()):
        rows[name].update(n_leaves=leaves, saved_tokens=saved)
    return pa.Table.from_pylist([rows[name] for name in order], table.schema.append(pa.field("parent_conv_id", pa.int64())))


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversations, whose rows follow each other in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, np.frombuffer(ends, "<i8").tolist())).encode())
        done = [d for d in done if d[0]]
        yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
    if node:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns`` as ``ordered_turns`` returns them,
    each id once; a conversation may have no turns.  A node is named by its smallest
    conversation, ``conv_id``, and its number of turns, ``depth``; ``parent_conv_id``
    names its parent, null for the root.  ``n_convs`` conversations begin like this,
    ``ends_sha256`` digests the ids of those that end here, ``n_leaves`` counts the
    longest beginnings at or below the node, and ``saved_tokens`` the words there that
    need no second copy.  Without conversations there is no node.

    A task holds the digests of one range of conversations, 50 bytes a turn.
    """
    spark = conversations.sparkSession
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
    rows = rows.repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id")
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in _NODE.split(", "))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _Trie()
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digests", "words"))):
                trie.add(*row)
        if trie.first:
            yield pa.RecordBatch.from_pydict(_range_nodes(trie, TaskContext.get().partitionId()), schema)

    path = new_output_dir(spark, "trie")
    rows.mapInArrow(build, _NODE).write.parquet(path)
    nodes = spark.read.parquet(path)
    shared = nodes.filter("node is not null")
    merged = shared.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("words").alias("words"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    border = checkpointed(merged.groupBy().applyInArrow(_border_nodes, _BORDER))
    ends = (shared.filter(F.length("ends") > 0).select("node", "part", "ends").repartition("node")
            .sortWithinPartitions("node", "part").mapInArrow(_digests_of_ends, "node binary, ends_sha256 string"))
    columns = [*_FIELDS[:7], "ends_sha256"]
    whole = nodes.filter("node is null and parent is null").select(columns)
    hanging = nodes.filter("node is null and parent is not null").drop("parent_conv_id").join(
        border.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").select(columns)
    border = border.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return whole.union(hanging).union(border.select(columns))
