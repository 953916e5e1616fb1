"""Nearest vectors by cosine, with an 8-bit block product that proves which pairs need an exact score."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lutetia.llm.storage import stored

BLOCK = "dim int, block long, ids binary, vectors binary"
PAIR_SLICE = 100_000


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, embedding`` in double precision; null, zero and non-finite vectors are left out.

    Of rows with one vec_id the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def fewest_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows left when each distinct vector keeps its ``most`` smallest ids; the others lose every tie to them."""
    _, group = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(),
                         return_inverse=True)
    order = np.lexsort((ids, group))
    first = np.searchsorted(group[order], group[order])
    return np.sort(order[np.arange(len(order)) - first < most])


def to_blocks(vectors: DataFrame, rows: int, copies: int | None) -> DataFrame:
    """Matrices of up to ``rows`` vectors of one length, with their ids."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes = lists.value_lengths().to_numpy()
            flat, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
            for dim in np.unique(sizes):
                at = np.flatnonzero(sizes == dim)
                matrix = flat[(ends[at] - dim)[:, None] + np.arange(dim)]
                own = ids[at]
                if copies:
                    kept = fewest_copies(own, matrix, copies)
                    own, matrix = own[kept], matrix[kept]
                for i in range(0, len(own), rows):
                    yield pa.RecordBatch.from_pylist([{"dim": int(dim), "block": int(own[i]), "ids": own[i:i + rows].tobytes(),
                                                       "vectors": matrix[i:i + rows].tobytes()}],
                                                     pa.schema([("dim", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    return vectors.mapInArrow(blocks, BLOCK)


def quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales, and the length of what rounding lost."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale)
    return whole.astype(np.int8), scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The exact ``k`` nearest of one block of vectors to each query: query ids, vector ids and cosines.

    The integer product gives each cosine up to a known error. Only pairs that can still be
    among the ``k`` nearest are computed again from the original vectors.
    """
    a, a_scale, a_error = quantize(queries)
    b, b_scale, b_error = quantize(vectors)
    # Sums of 8-bit products stay below 2**24 for up to 1040 components, where single precision is exact.
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    near = (a.astype(kind) @ b.astype(kind).T).astype(np.float64) * a_scale[:, None] * b_scale
    error = a_error[:, None] + (1 + a_error[:, None]) * b_error + 1e-9
    near[query_ids[:, None] == ids] = -np.inf
    low = near - error
    floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    i, j = np.nonzero((near + error >= floor[:, None]) & np.isfinite(near))
    a_norm, b_norm = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (queries, vectors))
    score = np.concatenate([np.empty(0)] + [
        np.einsum("ij,ij->i", queries[i[s:s + PAIR_SLICE]], vectors[j[s:s + PAIR_SLICE]])
        / (a_norm[i[s:s + PAIR_SLICE]] * b_norm[j[s:s + PAIR_SLICE]]) for s in range(0, len(i), PAIR_SLICE)])
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    top = np.arange(len(i)) - np.searchsorted(i, i) < k
    return query_ids[i[top]], ids[j[top]], score[top]


def nearest_vectors(table: DataFrame, is_query, k: int = 5, rows: int = 4096) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``vec_id, embedding`` that meets ``is_query``.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller vec_id. All
    other vectors of the same length are candidates. Both sides are cut into blocks; each block
    of queries is sent to every group of candidate blocks, and each pair of blocks is one tile.
    """
    vectors = stored(usable_vectors(table), "vectors")
    groups = vectors.count() // (8 * rows) + 1
    candidates = to_blocks(vectors, rows, k + 1).withColumn("part", F.pmod(F.xxhash64("block"), F.lit(groups)))
    queries = to_blocks(vectors.filter(is_query), rows // 4, None).select(
        "dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, query_ids, left, ids, right in zip(*(c.to_pylist() for c in batch.columns)):
                found = best_of_tile(np.frombuffer(query_ids, np.int64), np.frombuffer(left).reshape(-1, dim),
                                     np.frombuffer(ids, np.int64), np.frombuffer(right).reshape(-1, dim), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    tiles = queries.join(candidates, ["dim", "part"]).select("dim", "query_ids", "queries", "ids", "vectors")
    found = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
