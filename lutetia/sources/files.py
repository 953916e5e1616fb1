"""File-system steps through Spark's Hadoop client, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Full paths of what lies directly in a folder."""
    fs, p = _fs(spark, path)
    return [status.getPath().toString() for status in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    if not fs.rename(p, q):
        raise OSError(f"could not move {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def concatenate(spark: SparkSession, parts: str, target: str, header: str) -> None:
    """Stream the part files of a folder into one file, in name order, after a header."""
    fs, folder = _fs(spark, parts)
    names = sorted(status.getPath().toString() for status in fs.listStatus(folder))
    jvm = spark.sparkContext._jvm
    _, path = _fs(spark, target)
    out = fs.create(path, True)
    try:
        out.write(bytearray(header.encode("utf-8")))
        for name in names:
            if name.rsplit("/", 1)[-1].startswith("part-"):
                part = fs.open(jvm.org.apache.hadoop.fs.Path(name))
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, 1 << 16, False)
                finally:
                    part.close()
    finally:
        out.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isFile())
