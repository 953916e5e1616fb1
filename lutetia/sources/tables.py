"""Declared schemas of the raw inputs and a reader for a folder of Parquet tables.

Raw sales lines and scraped cards are read with an all-text schema, as they come
from CSV exports and web pages; every typed value is derived by the cleaning jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Field names of one line of the yearly open-data sales files, all read as text.
RAW_SALES_FIELDS = [
    "id_mutation", "date_mutation", "numero_disposition", "nature_mutation", "valeur_fonciere",
    "adresse_numero", "adresse_nom_voie", "code_postal", "code_commune", "nom_commune",
    "code_departement", "id_parcelle", "type_local", "surface_reelle_bati",
    "nombre_pieces_principales", "longitude", "latitude", "source_file",
]
RAW_SALES_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RAW_SALES_FIELDS])

# The eight text fields every listing feed must carry, then the raw card layout.
LISTING_TEXT_FIELDS = ["type", "prix", "surface", "nb_pieces", "localisation", "details", "prix_m2"]
LISTING_REQUIRED_FIELDS = ["type", "prix", "surface", "nb_pieces", "localisation", "details", "source", "prix_m2"]
RAW_LISTING_SCHEMA = T.StructType(
    [T.StructField("card_id", T.LongType()), T.StructField("source", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in LISTING_TEXT_FIELDS]
    + [T.StructField("date_scraping", T.TimestampNTZType())]
)

# Schemas that are declared on read so that a drifting file fails early.
DECLARED = {
    "dvf_raw": RAW_SALES_SCHEMA,
    "listing_raw": RAW_LISTING_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder, with its declared schema if it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))
