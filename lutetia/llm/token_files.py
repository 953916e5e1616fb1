"""Token ids of a corpus as Arrow files of equal-length sequences."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lutetia.llm.tokens import encoder, slices
from lutetia.session import new_work_path

INDEX = "doc_id long, file string, part int, first long, n_tokens long"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if ":" in path else (pafs.LocalFileSystem(), path)


class SequenceFile:
    """Random access to one token file, without copying where the file is local.

    Each record batch holds sequences of ``length`` ids and a mask that is false on padding.
    """

    def __init__(self, path: str):
        fs, name = _open(path)
        source = pa.memory_map(name) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(name)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.rows = int(self.reader.schema.metadata[b"rows"])
        self._batch: tuple[int, np.ndarray | None] = (-1, None)

    def _ids(self, batch: int) -> np.ndarray:
        if self._batch[0] != batch:
            self._batch = batch, self.reader.get_batch(batch).column("ids").flatten().to_numpy(zero_copy_only=True)
        return self._batch[1]

    def sequence(self, i: int) -> np.ndarray:
        """The ids of sequence ``i``, a view of the file."""
        at = i % self.rows * self.length
        return self._ids(i // self.rows)[at:at + self.length]

    def mask(self, i: int) -> np.ndarray:
        return self.reader.get_batch(i // self.rows).column("mask")[i % self.rows].values.to_numpy(zero_copy_only=False)

    def span(self, first: int, n: int) -> np.ndarray:
        """``n`` ids from place ``first`` of the file's token stream."""
        size, out = self.rows * self.length, []
        while n:
            part = self._ids(first // size)[first % size:first % size + n]
            out.append(part)
            first, n = first + len(part), n - len(part)
        return np.concatenate(out) if len(out) != 1 else out[0]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, length: int = 1024,
                      rows: int = 256) -> DataFrame:
    """Encode ``doc_id, text`` in ascending doc_id order into Arrow files below ``folder``.

    Each task sorts a range of ids and writes one file in the Arrow file format: batches of
    ``rows`` sequences, each a fixed-size list of ``length`` ids with its mask. Ids take 16 bits
    if the vocabulary allows. Documents follow each other without gaps, closed by ``end_id``; only
    the end of a file is padded. ``folder/index`` gets one row per document with its file and place.
    A repeated task writes a file of a new name, and the index names the files that count.

    Null texts count as empty. Rows with equal doc_id follow each other by text, null ids come first.
    An empty table gives an empty index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer, end_id), TaskContext.get().partitionId()
        kind = pa.uint16() if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else pa.uint32()
        schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))],
                           metadata={"rows": str(rows)})
        path, size = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.arrow", rows * length
        writer, held, waiting, at = None, [], 0, 0

        def put(last: bool) -> None:
            nonlocal held, waiting
            ids = np.concatenate(held)
            end = len(ids) if last else len(ids) // size * size
            for i in range(0, end, size):
                piece = ids[i:i + size]
                pad = -len(piece) % length
                mask = np.arange(len(piece) + pad) < len(piece)
                piece = pa.array(np.pad(piece, (0, pad)))
                writer.write_batch(pa.RecordBatch.from_arrays(
                    [pa.FixedSizeListArray.from_arrays(x, length) for x in (piece, pa.array(mask))], schema=schema))
            held, waiting = [ids[end:]], len(ids) - end

        stream = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                fs, name = _open(path)
                fs.create_dir(name.rpartition("/")[0], recursive=True)
                stream = fs.open_output_stream(name)
                writer = pa.ipc.new_file(stream, schema)
            keys, texts, counts = batch.column(0), batch.column(1).to_pylist(), []
            for a, b in slices(texts):
                for ids in encode.encode(texts[a:b]):
                    counts.append(len(ids) // 4)
                    held.append(np.frombuffer(ids, "<u4").astype(kind.to_pandas_dtype()))
                    waiting += counts[-1]
                if waiting >= size:
                    put(last=False)
            counts = np.array(counts, np.int64)
            first = at + np.cumsum(counts) - counts
            at += int(counts.sum())
            yield pa.RecordBatch.from_arrays([keys, pa.array([path] * len(keys)), pa.array([part] * len(keys), pa.int32()),
                                              pa.array(first), pa.array(counts)],
                                             names=["doc_id", "file", "part", "first", "n_tokens"])
        if writer is not None:
            put(last=True)
            writer.close()
            stream.close()

    spark = docs.sparkSession
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, INDEX).write.parquet(f"{folder}/index"))
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document, read from the files that ``index`` names.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned 32-bit, little-endian.
    """
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row per file, so this window stays small however many documents there are.
    base = files.select(F.col("part").alias("of"), (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part, found = batch.slice(i, 512), []
                for name, first, n in zip(*(part.column(k).to_pylist() for k in (1, 2, 3))):
                    if name != path:
                        path, file = name, SequenceFile(name)
                    found.append(file.span(first, n).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(4), part.column(3), pa.array(found, pa.binary())],
                                                 names=["doc_id", "start", "n_tokens", "ids"])

    return (index.join(base, F.col("part") == F.col("of"))
            .select("doc_id", "file", "first", "n_tokens", (F.col("base") + F.col("first")).alias("start"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def encode_corpus(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs`` below the session's shared folder and read them back."""
    return read_token_files(write_token_files(docs, new_work_path(spark, "tokens"), tokenizer, end_id))
