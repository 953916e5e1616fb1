"""Sinks: ordered CSV export, the typed sales table and a relational database round trip."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lutetia.operators.sales import SALES_COLUMNS, type_sales
from lutetia.sources import files


def export_csv(ordered: DataFrame, path: str) -> str:
    """Write one CSV file with a header, in the frame's sort order, dates as yyyy-MM-dd.

    A global sort range-partitions the rows, so the tasks write parts that follow each
    other in name order. The file system client then streams the parts into one file.
    """
    spark, parts = ordered.sparkSession, f"{path}.parts"
    ordered.write.option("dateFormat", "yyyy-MM-dd").csv(parts)
    files.concatenate(spark, parts, path, header=",".join(ordered.columns) + "\n")
    return path


# A sale's id is its year, 40 bits of its content digest, then its place among sales of the year that share them.
DIGEST_BITS, PLACE_BITS = 40, 9


def load_sales(clean: DataFrame, table_path: str, loaded_at) -> dict[str, int]:
    """Append typed sales to a table partitioned by sale year; returns the counts ``loaded`` and ``rejected``.

    Whether a sale is already loaded is decided by its content digest, column ``mark``, within
    its year, so a rerun, also after a stop mid-way, appends nothing twice. Stored rows keep their ids.
    Of the stored table only the years of the delivery are read, since ids of different years cannot meet.
    """
    spark = clean.sparkSession
    typed, rejected = type_sales(clean, loaded_at)
    digest = F.conv(F.substring("mark", 1, DIGEST_BITS // 4), 16, 10).cast("long")
    typed = typed.withColumn("slot", F.shiftleft(F.col("sale_year").cast("long"), DIGEST_BITS) + digest)
    if files.exists(spark, table_path):
        years = [r["sale_year"] for r in typed.select("sale_year").distinct().collect()]
        present = spark.read.schema("id long, mark string, sale_year int").parquet(table_path).where(F.col("sale_year").isin(years))
        typed = typed.join(present.select("sale_year", "mark"), ["sale_year", "mark"], "left_anti")
        taken = present.groupBy(F.shiftright("id", PLACE_BITS).alias("slot")).agg(
            (F.max("id") % (1 << PLACE_BITS) + 1).alias("taken"))
        typed = typed.join(taken, "slot", "left")
    else:
        typed = typed.withColumn("taken", F.lit(0).cast("long"))
    place = F.row_number().over(Window.partitionBy("slot").orderBy("mark")) - 1 + F.coalesce("taken", F.lit(0))
    loaded = Observation()
    rows = typed.select((F.shiftleft("slot", PLACE_BITS) + place).alias("id"), *SALES_COLUMNS, "loaded_at", "mark")
    (rows.observe(loaded, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").partitionBy("sale_year").parquet(table_path))
    return {"loaded": loaded.get["rows"], "rejected": rejected.count()}


def write_layer(table: DataFrame, path: str, year: str | None = None) -> DataFrame:
    """Write a cleaned table, in folders by ``year`` if given, and return the stored rows."""
    writer = table.write.partitionBy(year) if year else table.write
    writer.parquet(path)
    return read_layer(table, path)


def read_layer(table: DataFrame, path: str) -> DataFrame:
    """The stored rows of a layer that was written with the columns of ``table``."""
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def derby_url(name: str | None = None) -> str:
    """An in-memory embedded database private to this process (no server, no port)."""
    return f"jdbc:derby:memory:{name or 'db' + uuid.uuid4().hex[:8]};create=true"


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"

def append_listings(listings: DataFrame, url: str, table: str = "listings") -> None:
    typed = listings.select(
        "card_id", "source", "property_type", F.round("price", 2).cast("decimal(12,2)").alias("price"),
        F.round("surface", 2).cast("decimal(10,2)").alias("surface"), "rooms", "postcode",
        F.round("unit_price", 2).cast("decimal(12,2)").alias("unit_price"),
        F.col("scraped_at").cast("timestamp").alias("scraped_at"))
    (typed.write.format("jdbc").option("url", url).option("driver", DERBY_DRIVER).option("dbtable", table)
     .mode("append").save())


def listings_per_source(spark: SparkSession, url: str, table: str = "listings", partitions: int = 4) -> DataFrame:
    """Run the per-site count in the database and read the result back in parallel partitions.

    A site's smallest card id, modulo ``partitions``, says which of them reads it.
    """
    site = 'CAST("source" AS VARCHAR(128))'
    query = f'(SELECT {site} AS source, COUNT(*) AS listings, MOD(MIN("card_id"), {partitions}) AS part FROM {table} GROUP BY {site}) c'
    read = (spark.read.format("jdbc").option("url", url).option("driver", DERBY_DRIVER).option("dbtable", query)
            .option("partitionColumn", "part").option("lowerBound", 0).option("upperBound", partitions)
            .option("numPartitions", partitions).load())
    return read.select(F.col("SOURCE").alias("source"), F.col("LISTINGS").cast("long").alias("listings"))
