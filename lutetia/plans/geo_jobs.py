"""Address and neighbourhood jobs over a data folder: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.operators import geo, market, retail
from lutetia.plans.inputs import sales_of
from lutetia.plans.retail_jobs import chosen_retail
from lutetia.sources.tables import read_table


def lookups_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "address_lookups")


def resolve_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return geo.resolve_addresses(lookups_of(spark, root))


def normalize_stop_areas_job(spark: SparkSession, root: str) -> DataFrame:
    return geo.normalize_stop_areas(lookups_of(spark, root))


def merge_stop_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return geo.merge_stop_lines(geo.normalize_stop_areas(lookups_of(spark, root)))


def classify_amenities_job(spark: SparkSession, root: str) -> DataFrame:
    return geo.classify_amenities(read_table(spark, root, "osm_elements"))


def pairs_of(spark: SparkSession, root: str) -> DataFrame:
    lookups = lookups_of(spark, root)
    exact = geo.resolve_addresses(lookups).where(F.col("status") == "exact")
    places = geo.places_for_join(geo.merge_stop_lines(geo.normalize_stop_areas(lookups)),
                                 geo.classify_amenities(read_table(spark, root, "osm_elements")))
    return geo.radius_join(exact, places)


def radius_join_job(spark: SparkSession, root: str) -> DataFrame:
    return pairs_of(spark, root)


def proximity_totals_job(spark: SparkSession, root: str) -> DataFrame:
    lookups = lookups_of(spark, root)
    return geo.proximity_totals(geo.resolve_addresses(lookups), lookups, pairs_of(spark, root))


def neighbourhood_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return geo.neighbourhood_digest(pairs_of(spark, root))


def address_neighbourhood_report_job(spark: SparkSession, root: str) -> DataFrame:
    lookups = lookups_of(spark, root)
    resolved = geo.resolve_addresses(lookups)
    pairs = pairs_of(spark, root)
    totals = geo.proximity_totals(resolved, lookups, pairs)
    nearest = geo.neighbourhood_digest(pairs, k=1).where(F.col("category") == "transport").select(
        "lookup_id", F.col("name").alias("nearest_stop"), F.col("distance_m").alias("nearest_stop_m"))
    scores = retail.district_scores(retail.retail_density(chosen_retail(spark, root))).select(
        "district", F.col("score").alias("retail_score"))
    medians = market.sales_by_district(sales_of(spark, root)).select(
        "district", F.col("median_unit_price").alias("district_median_unit_price"))
    out = (resolved.select("lookup_id", "status", "district")
           .join(totals.drop("errors"), "lookup_id", "left")
           .join(nearest, "lookup_id", "left")
           .join(scores, "district", "left")
           .join(medians, "district", "left"))
    return out.select("lookup_id", "status", "district", "transports", "shops", "education", "health",
                      "nearest_stop", "nearest_stop_m", "retail_score", "district_median_unit_price")


def sales_near_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return geo.sales_near_addresses(geo.resolve_addresses(lookups_of(spark, root)), sales_of(spark, root))
