"""Statistics over published listings: facets, summary, per district and site, histogram, pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lutetia.functions.quantiles import exact_median
from lutetia.operators.filters import ListingFilter, filter_listings
from lutetia.operators.listings import with_district


def listing_facets(listings: DataFrame) -> DataFrame:
    d = with_district(listings)
    return d.agg(
        F.min("surface").alias("surface_min"), F.max("surface").alias("surface_max"),
        F.array_sort(F.collect_set(F.when(F.col("postcode").rlike(r"^750(0[1-9]|1[0-9]|20)$"), F.col("district"))))
        .alias("districts"),
        F.array_sort(F.collect_set("rooms")).alias("room_counts"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )


def _one_row_left(spark: SparkSession, maybe_empty: DataFrame) -> DataFrame:
    anchor = spark.range(1).select(F.lit(1).alias("_one"))
    return anchor.join(maybe_empty.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def listing_summary(spark: SparkSession, listings: DataFrame, flt: ListingFilter | None = None) -> DataFrame:
    sub = filter_listings(listings, flt)
    counts = sub.agg(F.count(F.lit(1)).alias("listings"), F.max("scraped_at").alias("latest_scraped_at"))
    price = exact_median(sub, [], "price", "median_price").drop("n")
    unit = exact_median(sub, [], "unit_price", "median_unit_price").drop("n")
    return counts.crossJoin(_one_row_left(spark, price)).crossJoin(_one_row_left(spark, unit)).select(
        "listings", "median_price", "median_unit_price", "latest_scraped_at")


def _count_and_median(df: DataFrame, key: str, count_name: str = "listings") -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    med = exact_median(df, [key], "unit_price", "median_unit_price").drop("n")
    return counts.join(med, key, "left")


def listings_by_district(listings: DataFrame, flt: ListingFilter | None = None) -> DataFrame:
    sub = with_district(filter_listings(listings, flt))
    return _count_and_median(sub, "district").select("district", "listings", "median_unit_price").orderBy("district")


def listings_by_source(listings: DataFrame, flt: ListingFilter | None = None) -> DataFrame:
    sub = filter_listings(listings, flt)
    return _count_and_median(sub, "source").select("source", "listings", "median_unit_price").orderBy(
        F.col("listings").desc(), F.col("source").asc())


def _price_bin_label(b):
    lo = b * 250
    return F.when(b == 12, F.lit("3 M€ et plus")).otherwise(
        F.concat(lo.cast("string"), F.lit(" k€ – "), (lo + 250).cast("string"), F.lit(" k€")))


def listing_price_histogram(spark: SparkSession, listings: DataFrame, flt: ListingFilter | None = None) -> DataFrame:
    """Bins [250k*k, 250k*(k+1)) for k 0-11 and [3M, inf); 13 zero-filled rows, none for no listing."""
    sub = filter_listings(listings, flt).where(F.col("price") >= 0)
    binned = sub.select(F.least(F.floor(F.col("price") / 250_000), F.lit(12)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("listings"))
    total = counts.agg(F.sum("listings").alias("_total")).where(F.col("_total") > 0)
    bins = spark.range(13).select(F.col("id").cast("int").alias("bin")).crossJoin(total).drop("_total")
    return bins.join(counts, "bin", "left").select(
        "bin", _price_bin_label(F.col("bin")).alias("label"),
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
    ).orderBy("bin")


def listing_page(listings: DataFrame, flt: ListingFilter | None = None, limit: int = 30, offset: int = 0) -> DataFrame:
    """Rows offset+1 .. offset+limit in (scraped_at desc, unit_price asc, card_id desc), with totals."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must lie in 1-100")
    if offset < 0:
        raise ValueError("offset must not be negative")
    sub = with_district(filter_listings(listings, flt))
    order = [F.col("scraped_at").desc_nulls_last(), F.col("unit_price").asc_nulls_last(),
             F.col("card_id").desc_nulls_last()]
    total = sub.agg(F.count(F.lit(1)).alias("total"))
    page = sub.orderBy(*order).offset(offset).limit(limit)
    page = page.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    return page.crossJoin(total).select(
        (F.col("_rank") + offset).cast("int").alias("position"),
        "card_id", "source", "property_type", "price", "surface", "rooms", "postcode", "district", "unit_price",
        F.to_date("scraped_at").alias("scraped_date"), "total",
        F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(limit))).cast("long").alias("pages"),
    )
