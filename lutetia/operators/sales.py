"""Recorded sales: from raw deed lines to the typed sales table.

Raw lines are text. Cleaning keeps Paris apartment sales, reads numbers only
from plain decimal text, applies the inclusive scope bounds, derives year, month,
unit price and district, and removes lines equal in every output column. Lines of
one deed stay separate: each divides the deed price by its own surface.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lutetia.functions.numbers import plain_number

SALES_COLUMNS = [
    "sale_id", "sale_date", "sale_year", "sale_month", "price", "unit_price", "surface", "rooms",
    "property_type", "postcode", "district", "commune", "street", "lon", "lat",
]

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class SalesRules:
    """Scope and bounds of the cleaned sales (all bounds inclusive)."""

    department: str = "75"
    nature: str = "Vente"
    property_type: str = "Appartement"
    surface_min: float = 9.0
    surface_max: float = 300.0
    price_min: float = 50_000.0
    price_max: float = 5_000_000.0
    unit_price_min: float = 3_000.0
    unit_price_max: float = 25_000.0
    postcode_prefix: str = "75"


def clean_sales(raw: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Typed, scoped, bounded and deduplicated apartment sales (15 columns)."""
    scoped = raw.where(
        (F.col("code_departement") == rules.department)
        & (F.col("nature_mutation") == rules.nature)
        & (F.col("type_local") == rules.property_type)
    )
    typed = scoped.select(
        F.col("id_mutation").alias("sale_id"),
        F.when(F.col("date_mutation").rlike(ISO_DATE),
               F.try_to_date("date_mutation", "yyyy-MM-dd")).alias("sale_date"),
        plain_number("valeur_fonciere").alias("price"),
        plain_number("surface_reelle_bati").alias("surface"),
        plain_number("nombre_pieces_principales").alias("rooms_value"),
        plain_number("code_postal").alias("postcode_value"),
        plain_number("longitude").alias("lon"),
        plain_number("latitude").alias("lat"),
        F.col("type_local").alias("property_type"),
        F.col("nom_commune").alias("commune"),
        F.col("adresse_nom_voie").alias("street"),
    )
    bounded = typed.where(
        F.col("price").isNotNull() & F.col("surface").isNotNull()
        & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & (F.col("rooms_value") > 0)
        & F.col("surface").between(rules.surface_min, rules.surface_max)
        & F.col("price").between(rules.price_min, rules.price_max)
    )
    postcode = F.floor("postcode_value").cast("bigint").cast("string")
    derived = bounded.select(
        "sale_id", "sale_date",
        F.year("sale_date").alias("sale_year"),
        F.month("sale_date").alias("sale_month"),
        "price",
        (F.col("price") / F.col("surface")).alias("unit_price"),
        "surface",
        F.floor("rooms_value").cast("int").alias("rooms"),
        "property_type",
        postcode.alias("postcode"),
        F.substring(postcode, -2, 2).cast("int").alias("district"),
        "commune", "street", "lon", "lat",
    )
    return derived.where(
        F.col("unit_price").between(rules.unit_price_min, rules.unit_price_max)
        & F.col("postcode").startswith(rules.postcode_prefix)
    ).distinct()


# DuckDB statement of the cleaned sales over the raw table ``dvf_raw``.
CLEAN_SALES_SQL = r"""
select distinct * from (
  select sale_id, sale_date, cast(year(sale_date) as integer) as sale_year,
         cast(month(sale_date) as integer) as sale_month, price, price / surface as unit_price,
         surface, cast(floor(rooms_value) as integer) as rooms, property_type,
         cast(cast(floor(postcode_value) as bigint) as varchar) as postcode,
         cast(right(cast(cast(floor(postcode_value) as bigint) as varchar), 2) as integer) as district,
         commune, street, lon, lat
  from (
    select id_mutation as sale_id,
           case when regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then cast(try_strptime(date_mutation, '%Y-%m-%d') as date) end as sale_date,
           case when regexp_full_match(valeur_fonciere, '[+-]?[0-9]+(\.[0-9]+)?') then cast(valeur_fonciere as double) end as price,
           case when regexp_full_match(surface_reelle_bati, '[+-]?[0-9]+(\.[0-9]+)?') then cast(surface_reelle_bati as double) end as surface,
           case when regexp_full_match(nombre_pieces_principales, '[+-]?[0-9]+(\.[0-9]+)?') then cast(nombre_pieces_principales as double) end as rooms_value,
           case when regexp_full_match(code_postal, '[+-]?[0-9]+(\.[0-9]+)?') then cast(code_postal as double) end as postcode_value,
           case when regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') then cast(longitude as double) end as lon,
           case when regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') then cast(latitude as double) end as lat,
           type_local as property_type, nom_commune as commune, adresse_nom_voie as street
    from dvf_raw
    where code_departement = '75' and nature_mutation = 'Vente' and type_local = 'Appartement'
  ) t
  where price is not null and surface is not null and lat is not null and lon is not null
    and rooms_value > 0 and surface between 9 and 300 and price between 50000 and 5000000
) s
where unit_price between 3000 and 25000 and starts_with(postcode, '75')
"""


def with_sales(sql: str) -> str:
    """Prefix a statement over ``sales`` with the cleaned-sales definition."""
    body = sql.lstrip()
    if body[:5].lower() == "with ":
        return f"with sales as ({CLEAN_SALES_SQL}),\n{body[5:]}"
    return f"with sales as ({CLEAN_SALES_SQL})\n{body}"


LOADED_SCHEMA = {
    "price": T.DecimalType(12, 2), "unit_price": T.DecimalType(10, 2), "surface": T.DecimalType(10, 2),
    "lon": T.DecimalType(10, 6), "lat": T.DecimalType(10, 6),
}


def content_mark(df: DataFrame) -> Column:
    """A 256-bit digest of a sale row's content: stable across runs and partitionings."""
    content = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in SALES_COLUMNS])
    return F.sha2(content, 256)


def type_sales(clean: DataFrame, loaded_at) -> tuple[DataFrame, DataFrame]:
    """Split cleaned sales into rows to load (typed, with content digest and load time) and rejected rows.

    A row with any null column breaks the table's NOT NULL constraint and is rejected.
    """
    complete = F.lit(True)
    for c in SALES_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    flagged = clean.withColumn("_ok", complete)
    rejected = flagged.where(~F.col("_ok")).drop("_ok")
    kept = flagged.where(F.col("_ok")).drop("_ok")
    typed = kept.select(
        content_mark(kept).alias("mark"),
        *[F.round(F.col(c), LOADED_SCHEMA[c].scale).cast(LOADED_SCHEMA[c]).alias(c) if c in LOADED_SCHEMA
          else F.col(c) for c in SALES_COLUMNS],
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )
    return typed, rejected
