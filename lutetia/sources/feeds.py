"""Per-site listing feeds and their merge into one source table.

Each site delivers its own feed; three sites show no unit price, so their feeds
have no ``prix_m2`` column. Merging stacks feeds by column name and fills absent
columns with null; nothing is deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lutetia.sources.tables import RAW_LISTING_SCHEMA

# The five listing sites, and those whose cards carry a unit price.
SITES = ["orpi", "laforet", "lefigaro", "century21", "plaza"]
SITES_WITH_UNIT_PRICE = {"orpi", "lefigaro"}
OTHER_SITES = "__other__"


def split_feeds(raw: DataFrame) -> dict[str, DataFrame]:
    """The per-site feeds of a stacked card table; sites outside the known list form one feed."""
    out = {}
    for site in SITES:
        feed = raw.where(F.col("source") == site)
        out[site] = feed if site in SITES_WITH_UNIT_PRICE else feed.drop("prix_m2")
    out[OTHER_SITES] = raw.where(~F.col("source").isin(SITES) | F.col("source").isNull())
    return out


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Stack feeds by column name; absent columns become null; the row count is the sum of the feeds."""
    merged = None
    for site, feed in feeds.items():
        tagged = feed if "source" in feed.columns else feed.withColumn("source", F.lit(site))
        merged = tagged if merged is None else merged.unionByName(tagged, allowMissingColumns=True)
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in RAW_LISTING_SCHEMA.fields])
