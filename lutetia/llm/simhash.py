"""Near-duplicate groups of documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lutetia.llm.components import components
from lutetia.llm.storage import stored

BITS = 64
CHUNK_ROWS = 200_000
FRONTIER = 1_000_000


def simhash(text: bytes | None, shingle: int, seed: int = 42) -> int:
    """Fingerprint of one UTF-8 text: a bit is 1 if it is set in over half the shingle hashes.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with fewer
    words than ``shingle`` is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(g), seed) for g in grams], "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i:i + (1 << 16)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle: int) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text.cast("binary"))


def close_pairs(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, budget: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values that differ in at most ``budget`` bits, by binary trie self-join.

    ``values`` holds one trie for each range ``lo:hi``, sorted and without repeats. A trie
    node is a range of values with a common prefix. All pairs of nodes go down together,
    bit by bit; a pair that parts at a bit has one more differing bit, and is dropped when
    it has more than ``budget``. Long lists of pairs are followed in slices.
    """
    none = np.zeros(len(lo), np.int8)
    waiting = [(BITS - 1, np.stack([lo, hi, lo, hi]), none)]
    below = {}
    while waiting:
        bit, nodes, errors = waiting.pop()
        if bit < 0:
            yield nodes[0], nodes[2]
            continue
        if bit not in below:
            set_ = (values >> np.uint64(bit)) & np.uint64(1)
            below[bit] = np.concatenate([[0], np.cumsum(set_.astype(np.int64))])
        ones = below[bit]
        a, b, c, d = nodes
        m, n = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        other = a != c
        children = [(a, m, c, n, errors), (m, b, n, d, errors), (a, m, n, d, errors + 1),
                    tuple(x[other] for x in (m, b, c, n, errors + 1))]
        a, b, c, d, errors = (np.concatenate(x) for x in zip(*children))
        kept = (a < b) & (c < d) & (errors <= budget) & ~((a == c) & (b - a == 1))
        nodes, errors = np.stack([a, b, c, d])[:, kept], errors[kept]
        for i in range(0, len(errors), FRONTIER):
            waiting.append((bit - 1, nodes[:, i:i + FRONTIER], errors[i:i + FRONTIER]))


def join_roots(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of ``i`` and ``j`` in place; a group's root is its smallest index."""
    while len(i):
        a, b = roots[i], roots[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = up


def close_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``fingerprints`` has one row ``node, fingerprint`` for each fingerprint. It is cut into
    ``max_bits + 2`` blocks, of which close fingerprints share at least two: each pair of
    blocks makes a bucket key, and each bucket is searched as a trie. Within a task the
    pairs are merged to one link per node, so dense groups do not give all their pairs.
    """
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]

    def links(nodes: np.ndarray, values: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(nodes)))
        lo = starts[sizes > 1]
        roots = np.arange(len(nodes))
        if len(lo):
            for i, j in close_pairs(values, lo, lo + sizes[sizes > 1], max_bits):
                join_roots(roots, i, j)
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[roots[linked]])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                done, held = split(held)
                rows = sum(b.num_rows for b in held)
                if done is not None:
                    yield links(*done)
        if rows:
            yield links(*columns(held)[:3])

    def columns(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held)
        band, key, value, node = (table.column(c).to_numpy() for c in ("band", "key", "fingerprint", "node"))
        new = np.flatnonzero((band[1:] != band[:-1]) | (key[1:] != key[:-1])) + 1
        return node, value.view(np.uint64), np.concatenate([[0], new]), table

    def split(held: list[pa.RecordBatch]):
        """The whole buckets, and the rows of the last one, which may go on."""
        node, value, starts, table = columns(held)
        cut = int(starts[-1])
        if not cut:
            return None, table.combine_chunks().to_batches()
        return (node[:cut], value[:cut], starts[:-1]), table.slice(cut).to_batches()

    keyed = fingerprints.select("node", "fingerprint", F.posexplode(
        F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("band", "key"))
    # Unsigned order: flipping the sign bit sorts signed values as the trie needs them.
    order = F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)))
    return (keyed.repartition("band", "key").sortWithinPartitions("band", "key", order)
            .mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents over chains of fingerprints that differ in at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint`` (signed 64-bit) and ``component_id``, the smallest
    doc_id of the group, for each row of ``docs``. Null texts count as empty, and empty
    texts link to each other. Repeated rows are returned as often as they occur. A row
    without doc_id links to nothing and has no component. Other columns are ignored.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long"),
                                simhash_column(F.col("text"), shingle).alias("fingerprint")), "simhash")
    nodes = stored(prints.filter("doc_id is not null").groupBy("fingerprint")
                   .agg(F.min("doc_id").alias("node")), "simhash-nodes")
    groups = components(close_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id.

    All columns stay. Of rows that share a kept doc_id one remains, from the group that it leads; rows
    without doc_id stay.
    """
    groups = stored(near_duplicates(docs, shingle, max_bits).filter("doc_id is not null"), "simhash-groups")
    heads = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.expr("doc_id = component_id")).alias("leads"))
    once = heads.filter("leads and rows = 1").select("doc_id")
    # Rows with a repeated doc_id can lie in different groups, so their fingerprints tell which of them lead.
    often = (groups.filter("doc_id = component_id").join(heads.filter("leads and rows > 1"), "doc_id", "left_semi")
             .select("doc_id", "fingerprint").distinct())
    single = docs.join(once, "doc_id", "left_semi").unionByName(docs.filter("doc_id is null"))
    if often.isEmpty():
        return single
    repeated = docs.join(often.select("doc_id").distinct(), "doc_id", "left_semi").select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        simhash_column(F.col("text"), shingle).alias("fingerprint"))
    leading = repeated.join(often, ["doc_id", "fingerprint"]).dropDuplicates(["doc_id"]).select("row.*")
    return single.unionByName(leading)
