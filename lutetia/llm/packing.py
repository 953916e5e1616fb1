"""Best-fit packing of tokenized documents into training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lutetia.llm.tokens import encoder, slices

PIECES = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class Capacity(NamedTuple):
    """What one sequence can hold: tokens, pieces, and attention cost (the sum of squared piece lengths)."""

    tokens: int = 1024
    pieces: int = 1024
    attention: int = 1024 * 1024


def best_fit(lengths: np.ndarray, capacity: Capacity, weights: tuple[float, ...] = (1.0, 1.0, 1.0)
             ) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by vector best fit in descending length.

    A piece needs a vector of (tokens, one piece, attention cost). Among the open
    sequences whose free room covers it in every component, it goes to the one that
    is left with the smallest weighted norm of free room. Sequences with equal room
    are kept as one class, so a step places all pieces of one length in a class.
    """
    full = np.array(capacity, float)
    scale = np.array(weights) / full
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    sizes, first = np.unique(-lengths[order], return_index=True)
    room, members, opened = np.empty((0, 3)), [], 0
    for size, items in zip(-sizes, np.split(order, first[1:])):
        need = np.array([size, 1, size * size], float)
        if (need > full).any():
            raise ValueError(f"a piece of {size} tokens exceeds the capacity of a sequence")
        while len(items):
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits):
                k = fits[np.argmin((((room[fits] - need) * scale) ** 2).sum(axis=1))]
                free, bins = room[k].copy(), members[k]
            else:
                k, free, bins = -1, full, None
            each = int((free // need).min())
            used = -(-len(items) // each)
            if bins is None:
                bins, opened = np.arange(opened, opened + used), opened + used
            used = min(used, len(bins))
            now, items = items[: used * each], items[used * each:]
            slot = np.arange(len(now))
            sequence[now] = bins[slot // each]
            offset[now] = full[0] - free[0] + slot % each * size
            last = len(now) - (used - 1) * each
            left = [(free - each * need, bins[: used - 1]), (free - last * need, bins[used - 1: used])]
            if k >= 0:
                members[k] = bins[used:]
                if not len(members[k]):
                    room[k] = -1
            left = [(r, b) for r, b in left if len(b) and r.min() > 0]
            if left:
                room = np.vstack([room, *[r for r, _ in left]])
                members += [b for _, b in left]
        if len(room) > 64 and (open_ := room[:, 0] > 0).sum() < len(room) // 2:
            room, members = room[open_], [m for m, o in zip(members, open_) if o]
    return sequence, offset


def _cut(n: int, most: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; only the first can be shorter than ``most``."""
    first = n % most or most
    return [(0, first)] + [(i, most) for i in range(first, n, most)]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: Capacity = Capacity(),
                   block_tokens: int = 16_000_000) -> DataFrame:
    """Tokenize ``doc_id, text`` and pack every document into sequences.

    Returns one row per piece: its span in the document (``start``, ``length``), its
    place (``sequence_id``, ``offset``) and its ``ids`` (unsigned 32-bit, little-endian).
    Each task packs blocks of about ``block_tokens`` tokens of its own partition, so
    nothing is shuffled and at most the last sequence of a block stays part-filled.

    A null or empty text is a document of its end token alone. Repeated rows are packed
    as often as they occur, null ids included. Other columns are ignored; an empty table
    gives no rows.
    """
    most = min(capacity.tokens, int(capacity.attention ** 0.5))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end_id).encode
        base, block, held = TaskContext.get().partitionId() << 36, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal base
            spans = [(doc, k, start, n, ids) for doc, ids in block
                     for k, (start, n) in enumerate(_cut(len(ids) // 4, most))]
            sequence, offset = best_fit(np.array([s[3] for s in spans]), capacity)
            for i in range(0, len(spans), 4096):
                part = spans[i:i + 4096]
                doc, piece, start, length, _ = zip(*part)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(base + sequence[i:i + 4096]),
                    pa.array(offset[i:i + 4096]),
                    pa.array([ids[4 * s:4 * (s + n)] for _, _, s, n, ids in part], pa.binary())],
                    names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])
            base += int(sequence.max()) + 1

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts):
                found = encode(texts[a:b])
                block += zip(keys[a:b], found)
                held += sum(map(len, found)) // 4
                if held >= block_tokens:
                    yield from packed()
                    block, held = [], 0
        if block:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
