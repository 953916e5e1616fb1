"""Which openings conversations share, as a prefix trie with its members, leaves and savings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lutetia.llm.storage import stored

NOTHING_SHA256 = hashlib.sha256().hexdigest()
NODES = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, size long, node binary, parent binary")
SEQUENCES = "turns array<binary>, sizes array<long>, n_convs long, conv_id long, ends_sha256 string"
IDS_PER_CHUNK = 256


class PrefixTree:
    """Ternary search tree over sequences of small integers.

    ``insert`` returns the nodes of a sequence, the root first. A node always has a
    higher number than its parent, so one backward pass over the numbers visits children
    before parents, however deep the tree is.
    """

    def __init__(self) -> None:
        self.key, self.low, self.high, self.first_child, self.parent = [-1], [0], [0], [0], [0]

    def insert(self, sequence: list[int]) -> list[int]:
        key, low, high, first_child = self.key, self.low, self.high, self.first_child
        at, path = 0, [0]
        for wanted in sequence:
            links, link = first_child, at
            while (found := links[link]) and key[found] != wanted:
                links, link = (low if wanted < key[found] else high), found
            if not found:
                found = links[link] = len(key)
                key.append(wanted)
                for column in (low, high, first_child):
                    column.append(0)
                self.parent.append(at)
            at = found
            path.append(at)
        return path


def medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle of each range before its halves; sorted keys then make a balanced tree."""
    ranges = [(0, n)]
    for lo, hi in ranges:
        if lo < hi:
            middle = (lo + hi) // 2
            yield middle
            ranges += [(lo, middle), (middle + 1, hi)]


def _edge_names(turns: list[bytes]) -> list[bytes]:
    """A name for each prefix of a sequence, the same in every task."""
    digest, names = hashlib.sha256(), []
    for turn in [b"", *turns]:
        digest.update(turn)
        names.append(digest.digest())
    return names


def _run_nodes(rows: list[tuple]) -> pa.RecordBatch:
    """The trie nodes of one run of sorted sequences.

    Nodes on the path of the first or last sequence may go on in the runs beside this one.
    Those edge nodes get a name, and hold only what lies below their inner children.
    """
    turns = [row[0] for row in rows]
    codes = np.unique(np.array([t for sequence in turns for t in sequence], object), return_inverse=True)[1].tolist()
    ends = np.cumsum([len(sequence) for sequence in turns]).tolist()
    tree, paths = PrefixTree(), [[]] * len(rows)
    for i in medians_first(len(rows)):
        paths[i] = tree.insert(codes[ends[i] - len(turns[i]):ends[i]])
    n = len(tree.key)
    members, first, size, depth = [0] * n, [None] * n, [0] * n, [0] * n
    ends_sha, names = [NOTHING_SHA256] * n, [None] * n
    for path, (_, sizes, count, conv_id, sha) in zip(paths, rows):
        members[path[-1]], first[path[-1]], ends_sha[path[-1]] = count, conv_id, sha
        for d, (node, length) in enumerate(zip(path[1:], sizes), 1):
            size[node], depth[node] = length, d
    for i in (0, -1):
        for node, name in zip(paths[i], _edge_names(turns[i])):
            names[node] = name
    children, leaves, saved, parent = [0] * n, [0] * n, [0] * n, tree.parent
    for node in range(n - 1, 0, -1):
        up = parent[node]
        members[up] += members[node]
        first[up] = first[node] if first[up] is None else min(first[up], first[node])
        if names[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * size[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    above = [None] + [first[up] for up in parent[1:]]
    parent_name = [None] + [names[up] for up in parent[1:]]
    columns = (depth, above, members, children, leaves, saved, size)
    depth, above, members, children, leaves, saved, size = (pa.array(c, pa.int64()) for c in columns)
    return pa.RecordBatch.from_arrays(
        [depth, pa.array(first, pa.int64()), above, members, children, leaves, saved, pa.array(ends_sha), size,
         pa.array(names, pa.binary()), pa.array(parent_name, pa.binary())],
        names=["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               "ends_sha256", "size", "node", "parent"])


def _shard_nodes(batches: Iterator[pa.RecordBatch], run_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one range shard, run by run."""
    run, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            run.append(row)
            held += len(row[0]) + 1
            if held >= run_turns:
                yield _run_nodes(run)
                run, held = [], 0
    if run:
        yield _run_nodes(run)


def _node_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in NODES.split(", "))])


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the edge nodes from the deepest to the root."""
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: -row["depth"])
    known = {row["node"]: row for row in rows}
    for row in rows:
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
        if up := known.get(row["parent"]):
            up["n_children"] += 1
            up["n_leaves"] += row["n_leaves"]
            up["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = up["conv_id"]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_node_schema())


def _distinct_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from its chunks of conversation ids, which arrive in order."""
    now = None

    def closed() -> pa.RecordBatch:
        turns, sizes, count, least, digest = now[1:]
        return pa.RecordBatch.from_arrays(
            [pa.array([turns], pa.list_(pa.binary())), pa.array([sizes], pa.list_(pa.int64())), pa.array([count]),
             pa.array([least]), pa.array([digest.hexdigest()])],
            names=["turns", "sizes", "n_convs", "conv_id", "ends_sha256"])

    done = []
    for batch in batches:
        for key, turns, sizes, ids in zip(*(column.to_pylist() for column in batch.columns)):
            text = ",".join(map(str, ids)).encode()
            if now and now[0] == key:
                now[3] += len(ids)
                now[5].update(b"," + text)
                continue
            if now:
                done.append(closed())
            now = [key, turns, sizes, len(ids), ids[0], hashlib.sha256(text)]
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if now:
        yield closed()


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None,
                          run_turns: int = 500_000) -> DataFrame:
    """One row per distinct opening of the conversations in ``conv_id, turn, role, text``.

    A node of depth ``d`` is a distinct sequence of the first ``d`` turns, compared by role
    and text; the root has depth 0. Its members are the conversations that start with it:

    * ``conv_id`` the smallest member, ``parent_conv_id`` that of the node one turn shorter
    * ``n_convs`` members, ``n_children`` longer nodes by one turn, ``n_leaves`` childless nodes below or itself
    * ``saved_tokens`` characters that need no second reading when each node's last turn is read once
      for all members, summed over the node and everything below
    * ``ends_sha256`` SHA-256 of the comma-joined ascending ids of members that end here

    Turns are ordered by ``turn``, null first; equal numbers by the turns' hashes. A null role or
    text counts as empty. Repeated rows are repeated turns. Rows without ``conv_id`` are left out.
    ``conversations`` may name further ``conv_id`` values; those without turns end at the root. An
    empty input gives no rows, and other columns are ignored.

    Turns are compared by hashes, so texts are never shuffled. Equal conversations become one
    sequence before the sequences are sorted into range shards, and each shard builds its trees
    from runs of about ``run_turns`` turns. Only the nodes at the edges of runs meet in one task: two
    conversations' worth per run. One conversation's hashes must fit in a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    mark = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"), 256)), 1, 16)
    found = turns.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn").cast("long"), mark.alias("mark"), F.char_length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        found = found.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = found.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select("conv_id", F.col("said.mark").alias("turns"), F.col("said.size").alias("sizes"))
    key = F.unhex(F.sha2(F.array_join(F.transform("turns", F.hex), "").cast("binary"), 256))
    chunks = whole.groupBy(key.alias("key"), F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(
        F.first("turns").alias("turns"), F.first("sizes").alias("sizes"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    sequences = chunks.repartition("key").sortWithinPartitions("key", "chunk").select(
        "key", "turns", "sizes", "ids").mapInArrow(_distinct_sequences, SEQUENCES)
    nodes = stored(sequences.repartitionByRange("turns").sortWithinPartitions("turns").mapInArrow(
        lambda batches: _shard_nodes(batches, run_turns), NODES), "prefix-nodes")
    edges = nodes.filter("node is not null").groupBy("depth", "size", "node", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NOTHING_SHA256, F.col("ends_sha256"))),
                   F.lit(NOTHING_SHA256)).alias("ends_sha256"))
    edges = stored(edges.select(*nodes.columns).coalesce(1).mapInArrow(_join_edges, NODES), "prefix-edges")
    inner = nodes.filter("node is null")
    tops = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inner.filter("parent is null").select(result).unionAll(
        inner.filter("parent is not null").drop("parent_conv_id").join(tops, "parent").select(result)).unionAll(
        edges.select(result))
