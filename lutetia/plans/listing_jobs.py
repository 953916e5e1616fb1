"""Listing cleaning, statistics and comparison jobs over a data folder: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.operators import compare, listing_market, listings
from lutetia.operators.filters import ListingFilter, filter_listings
from lutetia.sources import sinks
from lutetia.sources.listing_pages import extract_cards
from lutetia.sources.tables import read_table
from lutetia.plans.inputs import cards_of, golden_of, listings_of, master_of, published, raw_listings_of, sales_of

# The sample selection of the filtered-listings job: district 11, 30-90 m², site orpi.
SAMPLE_LISTING_FILTER = ListingFilter(district=11, surface_min=30, surface_max=90, source="orpi")


def normalize_missing_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.normalize_missing(raw_listings_of(spark, root))


def classify_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.classify_listings(listings.normalize_missing(raw_listings_of(spark, root)))


def parse_listing_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.parse_listing_measures(listings.normalize_missing(raw_listings_of(spark, root)))


def normalize_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.normalize_locations(listings.normalize_missing(raw_listings_of(spark, root)))


def impute_unit_price_job(spark: SparkSession, root: str) -> DataFrame:
    measures = listings.parse_listing_measures(listings.normalize_missing(raw_listings_of(spark, root)))
    return listings.impute_unit_price(measures)


def build_master_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return master_of(spark, root)


def backfill_from_text_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.backfill_from_text(master_of(spark, root))


def resolve_postcodes_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.resolve_postcodes(listings.backfill_from_text(master_of(spark, root)))


def build_golden_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return golden_of(spark, root)


def remove_listing_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return listings_of(spark, root)


def filter_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_listings(listings_of(spark, root), SAMPLE_LISTING_FILTER)


def listing_facets_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_market.listing_facets(listings_of(spark, root))


def listing_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_market.listing_summary(spark, listings_of(spark, root))


def listings_by_district_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_market.listings_by_district(listings_of(spark, root))


def listings_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_market.listings_by_source(listings_of(spark, root))


def listing_price_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_market.listing_price_histogram(spark, listings_of(spark, root))


def listing_page_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_market.listing_page(listings_of(spark, root), limit=30, offset=60)


def asking_vs_sold_job(spark: SparkSession, root: str) -> DataFrame:
    return compare.asking_vs_sold(listings_of(spark, root), sales_of(spark, root))


def compare_mean_by_district_job(spark: SparkSession, root: str) -> DataFrame:
    return compare.compare_mean_by_district(listings_of(spark, root), sales_of(spark, root))


def compare_median_by_district_job(spark: SparkSession, root: str) -> DataFrame:
    return compare.compare_median_by_district(listings_of(spark, root), sales_of(spark, root))


def compare_by_surface_band_job(spark: SparkSession, root: str) -> DataFrame:
    return compare.compare_by_surface_band(listings_of(spark, root), sales_of(spark, root))


def compare_by_rooms_job(spark: SparkSession, root: str) -> DataFrame:
    return compare.compare_by_rooms(listings_of(spark, root), sales_of(spark, root))


def price_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return compare.price_gaps(compare.compare_mean_by_district(listings_of(spark, root), sales_of(spark, root)))


def extract_listing_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_cards(read_table(spark, root, "listing_pages"), read_table(spark, root, "card_rules"))


def publish_page_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages to published listings; a card is known by its page and its position there."""
    cards = cards_of(spark, root).withColumn("card_id", F.struct("page_id", "position")).drop("page_id", "position")
    return published(spark, cards).select("card_id.*", "source", "property_type", "price", "surface", "rooms", "postcode",
                                          "unit_price", "scraped_at")


def sync_to_database_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the published listings to an embedded database and read the per-site count back."""
    url = sinks.derby_url()
    sinks.append_listings(listings_of(spark, root), url)
    return sinks.listings_per_source(spark, url)
