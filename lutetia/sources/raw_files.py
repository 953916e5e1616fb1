"""Readers of the raw files as delivered: yearly sales CSV files and stored retail census documents."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lutetia.operators.retail import FOOD_SHOPS, LARGE_STORES, SPECIALIST_SHOPS
from lutetia.sources.tables import RAW_SALES_FIELDS

RETAIL_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()), T.StructField("captured_at", T.TimestampType()),
    T.StructField("departement_commune", T.IntegerType()),
    T.StructField("libelle_de_commune", T.ArrayType(T.StringType())), T.StructField("population_2010", T.LongType()),
    T.StructField("geo_point_2d", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
    *[T.StructField(name, T.IntegerType()) for name in LARGE_STORES + FOOD_SHOPS + SPECIALIST_SHOPS],
])


def read_sales_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Deed lines of yearly CSV files, plain or gzip-compressed, every column as text.

    ``paths`` maps the name kept as ``source_file`` to the file, or to a folder of its parts.
    Columns are matched by header name, trimmed and lower-cased, in any order. Empty fields
    and columns that a file lacks are null. Line breaks inside quotes are kept.
    """
    def one(name: str, path: str) -> DataFrame:
        lines = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
        places = {c.strip().lower(): c for c in lines.columns}
        fields = [F.nullif(F.col(f"`{places[f]}`"), F.lit("")) if f in places else F.lit(None).cast("string")
                  for f in RAW_SALES_FIELDS[:-1]]
        return lines.select(*[c.alias(f) for c, f in zip(fields, RAW_SALES_FIELDS)], F.lit(name).alias("source_file"))

    return reduce(DataFrame.unionByName, [one(name, path) for name, path in sorted(paths.items())])


def read_retail_files(spark: SparkSession, path: str) -> DataFrame:
    """District records of stored JSON documents: a list under ``data.results``, under ``results``, or by itself.

    Entries that are no objects are skipped; a document without any record fails the job.
    """
    text = spark.read.text(path, wholetext=True).select(F.parse_json("value").alias("doc"), F.input_file_name().alias("file"))
    lists = [F.try_variant_get("doc", place, "array<variant>") for place in ("$.data.results", "$.results", "$")]
    records = F.filter(F.coalesce(*lists), lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    checked = text.select(F.when(F.size(records) > 0, records).otherwise(
        F.raise_error(F.concat(F.lit("no retail record in "), "file"))).alias("records"))
    return checked.select(F.explode("records").alias("r")).select(
        F.from_json(F.to_json("r"), RETAIL_SCHEMA).alias("r")).select("r.*")
