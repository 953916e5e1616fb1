"""Retail, district map and market report jobs over a data folder: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lutetia.operators import listing_market, market, retail
from lutetia.plans.inputs import listings_of, sales_of
from lutetia.session import new_work_path
from lutetia.sources.tables import read_table


def chosen_retail(spark: SparkSession, root: str) -> DataFrame:
    return retail.choose_retail_source(read_table(spark, root, "retail_records"))


def choose_retail_source_job(spark: SparkSession, root: str) -> DataFrame:
    return chosen_retail(spark, root)


def snapshot_retail_records_job(spark: SparkSession, root: str) -> DataFrame:
    return retail.write_snapshot(chosen_retail(spark, root), new_work_path(spark, "retail-snapshot"))


def retail_density_job(spark: SparkSession, root: str) -> DataFrame:
    return retail.retail_density(chosen_retail(spark, root))


def rank_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return retail.rank_scores(retail.retail_density(chosen_retail(spark, root)), "food_density")


def district_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return retail.district_scores(retail.retail_density(chosen_retail(spark, root)))


def district_map_layer(shapes: DataFrame, sales: DataFrame) -> DataFrame:
    """Every district outline with label, median unit price, sale count and the range of medians."""
    stats = market.sales_by_district(sales).select("district", "median_unit_price", "sales")
    joined = shapes.join(stats, shapes["c_ar"] == stats["district"], "left")
    w = Window.partitionBy(F.lit(1))
    return joined.select(
        "c_ar", retail.district_label(F.col("c_ar")).alias("label"), "geometry", "median_unit_price",
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.min("median_unit_price").over(w).alias("median_min"),
        F.max("median_unit_price").over(w).alias("median_max"),
    ).orderBy("c_ar")


def district_map_layer_job(spark: SparkSession, root: str) -> DataFrame:
    return district_map_layer(read_table(spark, root, "district_shapes"), sales_of(spark, root))


def district_market_report(shapes: DataFrame, sales: DataFrame, listings: DataFrame, density: DataFrame) -> DataFrame:
    sold = market.sales_by_district(sales).select("district", "sales", F.col("median_unit_price").alias("sold_median"))
    asking = listing_market.listings_by_district(listings).select(
        "district", "listings", F.col("median_unit_price").alias("asking_median"))
    scores = retail.district_scores(density).select("district", F.col("score").alias("retail_score"))
    base = shapes.select(F.col("c_ar").alias("district"))
    out = base.join(sold, "district", "left").join(asking, "district", "left").join(scores, "district", "left")
    premium = F.when(F.col("sold_median").isNotNull() & F.col("asking_median").isNotNull(),
                     100 * (F.col("asking_median") - F.col("sold_median")) / F.col("sold_median"))
    return out.select(
        "district", retail.district_label(F.col("district")).alias("label"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"), "sold_median",
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"), "asking_median",
        premium.alias("premium_pct"), "retail_score",
    ).orderBy("district")


def district_market_report_job(spark: SparkSession, root: str) -> DataFrame:
    return district_market_report(read_table(spark, root, "district_shapes"), sales_of(spark, root),
                                   listings_of(spark, root), retail.retail_density(chosen_retail(spark, root)))
