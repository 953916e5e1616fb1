"""History tables kept by day, so that a change writes only the days it touches.

A version of a history names the folders that hold each day. The next version writes new folders
for the days that change and goes on naming the old ones for all other days. Stored files are never
altered: readers of an earlier version keep it, and a change that stops half-way leaves it as it was.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lutetia.sources import files

DAY = "utc_day"


class Day(NamedTuple):
    """The folders that hold a day, and their number of rows."""

    folders: list[str]
    rows: int


class History(NamedTuple):
    """One version of a history: its columns and its days, by date; rows without a time lie under 'none'."""

    schema: StructType
    days: dict[str, Day]


def day_of(time: Column) -> Column:
    """The UTC day of a time as text, whatever the time zone of the session."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time.cast("timestamp")) / 86_400).cast("int"))
    return F.coalesce(day.cast("string"), F.lit("none"))


def rows_per_day(rows: DataFrame) -> dict[str, int]:
    counts = rows.groupBy(day_of(F.col("created_at")).alias(DAY)).agg(F.count(F.lit(1)).alias("rows"))
    return {r[DAY]: r["rows"] for r in counts.collect()}


def read(spark: SparkSession, history: History, days: list[str] | None = None) -> DataFrame:
    """The rows of a version, or of some of its days."""
    folders = [folder for day in (history.days if days is None else days) for folder in history.days[day].folders]
    if not folders:
        return spark.createDataFrame([], history.schema)
    return spark.read.schema(history.schema).parquet(*folders)


def append(history: History, rows: DataFrame, folder: str) -> History:
    """The next version with more rows; they are written to the new ``folder``, and nothing else is.

    Rows are spread by day. A day with very many rows is split over several tasks.
    """
    spark = rows.sparkSession
    rows = rows.select([F.col(f.name).cast(f.dataType) for f in history.schema])
    rows.withColumn(DAY, day_of(F.col("created_at"))).hint("rebalance", DAY).write.partitionBy(DAY).parquet(folder)
    written = {path.rsplit(f"{DAY}=", 1)[1]: path for path in files.children(spark, folder) if f"/{DAY}=" in path}
    new = History(history.schema, {day: Day([path], 0) for day, path in written.items()})
    counts, days = rows_per_day(read(spark, new)), dict(history.days)
    for day, path in written.items():
        known = days.get(day, Day([], 0))
        days[day] = Day([*known.folders, path], known.rows + counts[day])
    return History(history.schema, days)


def keep(spark: SparkSession, history: History, kept: Callable[[DataFrame], DataFrame], folder: str) -> History:
    """The next version with only the rows that the filter ``kept`` leaves.

    The filter first runs over the columns it needs, to count what is left of each day. Days that lose
    nothing keep their files, days that lose everything are no longer named, and only the others are
    written, to the new ``folder``. The filter must decide the same way both times.
    """
    left = rows_per_day(kept(read(spark, history)))
    same = {day: stored for day, stored in history.days.items() if left.get(day) == stored.rows}
    changed = [day for day in history.days if day in left and day not in same]
    untouched = History(history.schema, same)
    return append(untouched, kept(read(spark, history, changed)), folder) if changed else untouched


def save(spark: SparkSession, history: History, path: str) -> None:
    """Write which folders make up a version, as one line of JSON."""
    files.write_text(spark, path, json.dumps({"schema": history.schema.jsonValue(), "days": history.days}))


def load(spark: SparkSession, path: str) -> History:
    saved = json.loads(spark.read.text(path).first()[0])
    return History(StructType.fromJson(saved["schema"]), {day: Day(*stored) for day, stored in saved["days"].items()})
