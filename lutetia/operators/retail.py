"""Retail census per district: source choice, snapshot, densities and rank-based scores.

The census has one record per district (twenty rows), so the rank windows over
all districts are bounded by the number of districts, not by the data volume.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lutetia.sources import files

# Shop-count columns of the census, by family.
LARGE_STORES = ["hypermarche", "supermarche", "grande_surface_de_bricolage"]
FOOD_SHOPS = ["superette", "epicerie", "boulangerie", "boucherie_charcuterie", "produits_surgeles", "poissonnerie"]
SPECIALIST_SHOPS = [
    "librairie_papeterie_journaux", "magasin_de_vetements", "magasin_d_equipements_du_foyer", "magasin_de_chaussures",
    "magasin_d_electromenager_et_de_mat_audio_video", "magasin_de_meubles",
    "magasin_d_articles_de_sports_et_de_loisirs", "magasin_de_revetements_murs_et_sols",
    "droguerie_quincaillerie_bricolage", "parfumerie", "horlogerie_bijouterie", "fleuriste", "magasin_d_optique",
    "station_service",
]
# Origins of the census in order of preference.
ORIGIN_PRIORITY = ["live", "cache", "snapshot"]
# Weights of the family scores in the district score, in hundredths.
SCORE_WEIGHTS = {"food_score": 45, "specialist_score": 35, "large_score": 20}


def choose_retail_source(records: DataFrame, priority: list[str] = ORIGIN_PRIORITY) -> DataFrame:
    """All rows of the first origin in ``priority`` that has any row; empty when none has."""
    rank = F.array_position(F.array(*[F.lit(o) for o in priority]), F.col("origin"))
    ranked = records.withColumn("_rank", rank).where(F.col("_rank") > 0)
    best = ranked.agg(F.min("_rank").alias("_rank"))
    return ranked.join(F.broadcast(best), "_rank", "left_semi").drop("_rank")


def _total(cols: list[str]) -> Column:
    expr = F.lit(0).cast("long")
    for c in cols:
        expr = expr + F.coalesce(F.col(c).cast("long"), F.lit(0))
    return expr


def district_name(district: Column) -> Column:
    suffix = F.when(district == 1, F.lit("er")).otherwise(F.lit("e"))
    return F.concat(F.lit("Paris "), district.cast("string"), suffix, F.lit(" Arrondissement"))


def retail_density(chosen: DataFrame) -> DataFrame:
    """Family totals and densities per 10,000 inhabitants (1 place; null for no population).

    Records of one district that differ are merged: each count is the largest one known.
    """
    counts = ["population_2010", *LARGE_STORES, *FOOD_SHOPS, *SPECIALIST_SHOPS]
    records = chosen.groupBy("departement_commune").agg(
        F.max("libelle_de_commune").alias("libelle_de_commune"), *[F.max(c).alias(c) for c in counts])
    district = (F.col("departement_commune") - 75100).cast("int")
    base = records.select(
        district.alias("district"),
        F.coalesce(F.try_element_at("libelle_de_commune", F.lit(1)), district_name(district)).alias("name"),
        F.col("population_2010").cast("long").alias("population"),
        _total(LARGE_STORES).alias("large"), _total(FOOD_SHOPS).alias("food"),
        _total(SPECIALIST_SHOPS).alias("specialist"),
        _total(LARGE_STORES + FOOD_SHOPS + SPECIALIST_SHOPS).alias("total"))
    pop = F.col("population")

    def density(c: str) -> Column:
        return F.when(pop > 0, F.round(F.col(c) * F.lit(10_000.0) / pop, 1)).alias(f"{c}_density")

    return base.select("district", "name", "population", "large", "food", "specialist", "total",
                       density("large"), density("food"), density("specialist"), density("total"))


def _ranked(df: DataFrame, value: str) -> tuple[Column, Column]:
    """Mean ascending rank of a value among all rows (null as 0), and its score from 4 to 10."""
    v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    ties = F.count(F.lit(1)).over(Window.partitionBy(v))
    rows = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    rank = F.rank().over(Window.orderBy(v)) + (ties - 1) / 2.0
    score = F.when(rows == 1, F.lit(10.0)).otherwise(F.round(4.0 + 6.0 * (rank - 1) / (rows - 1), 1))
    return rank, score


def rank_scores(df: DataFrame, value: str = "food_density", key: str = "district") -> DataFrame:
    """Scores 4-10 from the mean ascending rank of ``value`` (null as 0); a single row scores 10."""
    rank, score = _ranked(df, value)
    return df.select(key, F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value"),
                     rank.alias("avg_rank"), score.alias("score"))


def district_scores(density: DataFrame, district: int | None = None) -> DataFrame:
    """Weighted district score from the food, specialist and large-store scores, rounded half-up exactly."""
    parts = {name: _ranked(density, name.replace("score", "density"))[1] for name in SCORE_WEIGHTS}
    scored = density.select("district", "name", *[part.alias(name) for name, part in parts.items()])
    tenths = sum(F.round(F.col(name) * 10).cast("long") * weight for name, weight in SCORE_WEIGHTS.items())
    score = F.round(tenths.cast("decimal(20,0)") / F.lit(1000), 1).cast("double")
    out = scored.select("district", "name", "food_score", "specialist_score", "large_score", score.alias("score"))
    if district is not None:
        out = out.where(F.col("district") == district)
    return out.orderBy("district")


def district_label(district: Column) -> Column:
    return F.when(district == 1, F.lit("1er")).otherwise(F.concat(district.cast("string"), F.lit("e")))


def write_snapshot(chosen: DataFrame, path: str) -> DataFrame:
    """Write the chosen census as a JSON snapshot with its origin and record count.

    An empty input is an error and writes nothing. The snapshot is written to a new
    folder and moved into place only when complete; a previous snapshot is kept
    under a new name until then.
    """
    spark = chosen.sparkSession
    records = chosen.distinct()
    if records.limit(1).count() == 0:
        raise ValueError("refusing to write an empty retail snapshot")
    counted = records.withColumn("snapshot_origin", F.col("origin")).withColumn(
        "record_count", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
    counted.write.mode("errorifexists").json(staging)
    if files.exists(spark, path):
        files.rename(spark, path, f"{path}.previous-{uuid.uuid4().hex[:8]}")
    files.rename(spark, staging, path)
    return spark.read.schema(counted.schema).json(path)
