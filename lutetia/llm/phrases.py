"""Phrases whose words occur together more often than apart, per language."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lutetia.llm.storage import stored
from lutetia.session import new_work_path

PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = re.compile(b"[" + PIECE_BREAKS + b"]")
COUNTS = "lang string, phrase string, size int, since int, n long"
BLOCK_BYTES = 1_000_000
ROWS_AT_ONCE = 1000
BITMAP_BITS = 1 << 15
# A phrase is sent once by each task that meets it, so tasks read much text each.
TASK_BYTES = 1 << 27
# Odd factors and letter values of two independent word hashes.
FACTORS = [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93]
LETTERS = np.random.default_rng(7).integers(0, 1 << 64, (2, 256), np.uint64)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def _word_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int) -> np.ndarray:
    """A polynomial hash of each word from running sums over all letters of a block."""
    if kind not in _powers or len(_powers[kind][0]) < len(letters):
        n = max(len(letters), BLOCK_BYTES)
        _powers[kind] = tuple(np.cumprod(np.full(n, f, np.uint64)) for f in (FACTORS[kind], pow(FACTORS[kind], -1, 1 << 64)))
    up, down = _powers[kind]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(LETTERS[kind][letters] * up[:len(letters)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def _word_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A small number for each distinct word of a block, by both hashes."""
    codes, distinct = pd.factorize(first)
    seen = np.empty(len(distinct), np.uint64)
    seen[codes] = second
    if (seen[codes] != second).any():
        return np.unique(np.stack([first, second], 1), axis=0, return_inverse=True)[1].ravel()
    return codes


def blocks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts joined by line ends, in blocks that are only cut between pieces."""
    held, size = [], 0
    for text in texts:
        while len(text) > BLOCK_BYTES and (cut := BREAK.search(text, BLOCK_BYTES)):
            yield text[:cut.start()]
            text = text[cut.end():]
        held.append(text)
        size += len(text) + 1
        if size > BLOCK_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


class Words(NamedTuple):
    """The words of a block: where they start and end, the piece that holds them, and a mark for each."""

    block: bytes
    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    marks: np.ndarray

    def together(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each one on lie in one piece."""
        return self.piece[:len(self.piece) - size + 1] == self.piece[size - 1:]

    def extend(self, marks: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Marks of the phrases of ``size`` words at some words, from the marks of phrases one word shorter."""
        return _mixed(marks[at] * np.uint64(FACTORS[1]) + self.marks[at + size - 1])


def read_words(block: bytes, lang: str) -> Words:
    block = block.lower().replace(b"\t", b" ")
    letters = np.frombuffer(block, np.uint8)
    breaks = np.isin(letters, np.frombuffer(PIECE_BREAKS, np.uint8))
    inside = np.concatenate([[False], ~breaks & (letters != 32), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    marks = _mixed(_word_hashes(letters, starts, ends, 0) + np.uint64(zlib.crc32(lang.encode())))
    return Words(block, letters, starts, ends, np.cumsum(breaks, dtype=np.int32)[starts], marks)


def phrase_marks(langs: list[str], phrases: list[bytes]) -> np.ndarray:
    """The mark of each phrase, as ``Words.extend`` gives it in a text."""
    out = np.zeros(len(phrases), np.uint64)
    for lang in set(langs):
        own = np.array([i for i, other in enumerate(langs) if other == lang])
        words = read_words(b"\n".join(phrases[i] for i in own), lang)
        first, sizes = np.unique(words.piece, return_index=True, return_counts=True)[1:]
        marks = words.marks[first]
        for size in range(2, sizes.max() + 1):
            longer = np.flatnonzero(sizes >= size)
            marks[longer] = _mixed(marks[longer] * np.uint64(FACTORS[1]) + words.marks[first[longer] + size - 1])
        out[own] = marks
    return out


def _cells(marks: np.ndarray, cells: int) -> np.ndarray:
    return marks >> np.uint64(65 - cells.bit_length())


def tally(words: Words, counts: np.ndarray, most: int, longest: int) -> None:
    """Add the phrases of up to ``longest`` words to the counts of their cells, which stop at ``most``."""
    marks = words.marks
    for size in range(1, longest + 1):
        if size > 1:
            at = np.flatnonzero(words.together(size))
            marks, known = np.zeros(len(marks), np.uint64), marks
            marks[at] = words.extend(known, at, size)
            cells = _cells(marks[at], len(counts))
        else:
            cells = _cells(marks, len(counts))
        cells = np.sort(cells.astype(np.uint32))
        edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
        if len(cells):
            cells = cells[edges[:-1]]
            counts[cells] = np.minimum(counts[cells] + np.diff(edges), most)


def count_block(words: Words, cells: np.ndarray, step: int, shards: int, longest: int
                ) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
    """Size, phrases, first steps and counts of the phrases that this step counts.

    A cell is 0 if its phrases are too rare, 1 if one may be common, and ``1 + n`` once a phrase had
    enough occurrences after step ``n``. A longer phrase is counted from the step after both of its
    shorter parts got there, over as many steps as there are shards. A part that shares its cell
    with an older phrase got there no earlier than the step after it was first counted itself.
    """
    block, letters, starts, ends, _, marks = words
    total = len(marks)
    codes = None
    length = np.concatenate([[0], np.cumsum(ends - starts)])

    def counted(at: np.ndarray, size: int, since: np.ndarray):
        nonlocal codes
        if codes is None:
            codes = _word_codes(words.marks, _word_hashes(letters, starts, ends, 1))
        ids = codes[at]
        for k in range(1, size):
            ids = pd.factorize(ids * (total + 1) + codes[at + k])[0]
        n = np.bincount(ids)
        some = np.zeros(len(n), np.int64)
        some[ids] = np.arange(len(at))
        some = some[n > 0]
        place = at[some]
        begin, end = starts[place], ends[place + size - 1]
        plain = end - begin == length[place + size] - length[place] + size - 1
        phrases = [block[a:b] if simple else b" ".join(filter(None, block[a:b].split(b" ")))
                   for a, b, simple in zip(begin.tolist(), end.tolist(), plain.tolist())]
        return size, phrases, since[some], n[n > 0]

    found = cells[_cells(marks, len(cells))]
    if step <= shards:
        yield 0, [b""], np.ones(1, np.int32), np.array([total])
        at = np.flatnonzero(found)
        yield counted(at, 1, np.ones(len(at), np.int32))
    for size in range(2, min(longest, total) + 1):
        last = total - size + 1
        at = np.flatnonzero((found[:last] > 1) & (found[1:last + 1] > 1) & words.together(size))
        since = np.maximum(found[at], found[at + 1])
        at, since = at[since <= step], since[since <= step]
        longer = words.extend(marks, at, size)
        own = cells[_cells(longer, len(cells))]
        live = (since > step - shards) & (own > 0)
        if live.any():
            yield counted(at[live], size, since[live].astype(np.int32))
        marks, found = np.zeros(total, np.uint64), np.zeros(total, np.uint8)
        marks[at], found[at] = longer, np.where(own > 1, np.maximum(own, since + 1), own)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts.setdefault(lang, []).append(text)
        for lang, found in texts.items():
            for block in blocks(found):
                words = read_words(block, lang)
                if len(words.marks):
                    yield lang, words


def _may_be_common(docs: DataFrame, size: int, least: int, longest: int) -> np.ndarray:
    """Filter cells that hold at least ``least`` occurrences of phrases of up to ``longest`` words.

    Every task counts into cells of its own, and the counts of all tasks are added up part by part.
    """
    most, part = min(least, 255), min(size, BITMAP_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for _, words in _by_language(batches):
            tally(words, counts, most, longest)
        for i in range(0, size, part):
            cells = counts[i:i + part]
            if cells.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([zlib.compress(cells, 1)])],
                                                 names=["part", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(part, np.int64)
        for batch in batches:
            for cells in batch.column("cells").to_pylist():
                total += np.frombuffer(zlib.decompress(cells), np.uint8)
        yield pa.RecordBatch.from_arrays([batch.column("part")[:1], pa.array([np.packbits(total >= most).tobytes()])],
                                         names=["part", "cells"])

    found = np.zeros(size, np.uint8)
    parts = docs.select("lang", F.col("text").cast("binary")).mapInArrow(count, "part long, cells binary")
    for i, cells in parts.groupBy("part").applyInArrow(add, "part long, cells binary").collect():
        found[i:i + part] = np.unpackbits(np.frombuffer(cells, np.uint8))[:part]
    return found


def _scan(docs: DataFrame, cells: Broadcast, step: int, shards: int, longest: int) -> DataFrame:
    """Counts of this step's phrases in one shard of ``lang, text``, added up per block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            for size, phrases, since, n in count_block(words, cells.value, step, shards, longest):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n)), pa.array(phrases, pa.string()), pa.array(np.full(len(n), size, np.int32)),
                     pa.array(since), pa.array(n)],
                    names=["lang", "phrase", "size", "since", "n"])

    return docs.select("lang", F.col("text").cast("binary")).mapInArrow(count, COUNTS)


def _note_common(counts: DataFrame, cells: np.ndarray, step: int, least: int, longest: int) -> int:
    """Note the step in the filter cells of phrases that have ``least`` occurrences by now.

    Returns the last step from which phrases that hold one of them can be counted.

    The cells come as bitmaps, so their size is bounded by the filter, not by the phrases.
    """
    size = len(cells)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _cells(phrase_marks(*(batch.column(i).to_pylist() for i in range(2))), size)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), batch.column(2)], names=["cell", "since"])

    common = counts.filter((F.col("n") >= least) & F.col("size").between(1, longest - 1))
    cell = F.col("cell")
    maps = common.select("lang", F.col("phrase").cast("binary"), "since").mapInArrow(find, "cell long, since int").groupBy(
        F.floor(cell / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(cell % BITMAP_BITS).alias("cells"), F.max("since").alias("since"))
    last = 0
    for part, found, since in maps.collect():
        at = np.flatnonzero(np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little")) + part * BITMAP_BITS
        cells[at[cells[at] <= 1]] = step + 1
        last = max(last, since + 1, int(cells[at].max()))
    return last


def count_phrases(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = 2, filter_bits: int = 25) -> DataFrame:
    """``lang, phrase, size, n`` of every phrase with ``least`` occurrences; size 0 counts all words of a language.

    Dynamic itemset counting: the corpus is dealt into ``shards`` that are scanned in turn,
    again and again. Single words are counted from the start. A longer phrase joins as soon as
    both of its parts that are one word shorter have occurred often enough, and leaves after it has
    been counted in every shard once. Phrases of all lengths so share each scan.

    Which phrases to count is read from a filter that is sent to every task. A first scan adds up all
    phrases that share a cell of it, so that rare ones are never listed. The filter has a cell for each
    16 bytes of text, but at most ``2 ** filter_bits``. Phrases that share a cell are counted needlessly or
    too early at worst, so the filter's size changes the work, not the result.
    """
    lang, text = F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit(""))
    spark, folder, seen = docs.sparkSession, new_work_path(docs.sparkSession, "phrase-shards"), Observation()
    docs.select(lang.alias("lang"), text.alias("text"), (F.monotonically_increasing_id() % shards).cast("int").alias("shard")
                ).observe(seen, F.sum(F.octet_length("text")).alias("letters")).write.partitionBy("shard").parquet(folder)
    dealt = spark.read.schema("lang string, text string, shard int").parquet(folder)
    letters, cores = seen.get["letters"] or 0, spark.sparkContext.defaultParallelism
    size = 1 << min(filter_bits, max(12, (letters // 16).bit_length()))
    cells = _may_be_common(dealt.coalesce(max(cores, letters // TASK_BYTES)), size, least, longest)
    step, last, open_, done = 0, 0, None, []
    while step < shards or last > step - shards + 1:
        step += 1
        known = spark.sparkContext.broadcast(cells)
        shard = dealt.filter(F.col("shard") == (step - 1) % shards).coalesce(max(cores, letters // shards // TASK_BYTES))
        counts = _scan(shard, known, step, shards, longest)
        if open_ is not None:
            counts = counts.unionAll(open_)
        counts = stored(counts.groupBy("lang", "phrase", "size", "since").agg(F.sum("n").alias("n")).select(
            "lang", "phrase", "size", "since", "n"), "phrase-counts")
        known.destroy()
        last = max(last, _note_common(counts, cells, step, least, longest))
        complete = F.col("since") <= step - shards + 1
        done.append(counts.filter(complete & ((F.col("n") >= least) | (F.col("size") == 0))))
        open_ = counts.filter(~complete)
    return reduce(DataFrame.unionAll, done).select("lang", "phrase", "size", "n")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, most: int = 2000, absorbed: int = 80,
                 shards: int = 2, filter_bits: int = 25) -> DataFrame:
    """The ``most`` strongest phrases of each language in ``lang, text``.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and pieces into words
    at spaces and tabs. A phrase of two to ``longest`` words with ``a >= least`` occurrences is cut in two
    where that gives the lowest score ``floor(2000000 * a / (l + r))``; ``l`` and ``r`` count its parts.
    A phrase is dropped if a longer one holds it and has at least ``absorbed`` percent of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` words in the language, best score first, then
    more occurrences, then the phrase's bytes. A null language is ``und``, a null text is empty; repeated rows
    count each time, other columns are ignored, and an empty table gives no rows. Texts of any length are
    read whole. Shards and filter only change the work, see ``count_phrases``.
    """
    counts = count_phrases(docs, least, longest, shards, filter_bits)
    total = counts.filter("size = 0").select("lang", F.col("n").alias("total"))
    common = stored(counts.filter("size > 0"), "common-phrases")
    phrases = common.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(common.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.filter("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("start"))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("k")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {absorbed} * cast(a as decimal(20, 0))"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
