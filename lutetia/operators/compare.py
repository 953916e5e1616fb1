"""Asking prices (listings) against sold prices (sales of one year).

Both sides are aggregated to one row per class before the join, so the join
moves a handful of rows whatever the table sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lutetia.functions.quantiles import exact_median
from lutetia.operators.filters import ListingFilter, filter_listings
from lutetia.operators.listings import with_district

SURFACE_BANDS = [(1, "0-20 m²", 0, 20), (2, "20-40 m²", 20, 40), (3, "40-60 m²", 40, 60), (4, "60-100 m²", 60, 100)]
OPEN_BAND = (5, "100 m² et +", 100)
ROOM_CLASSES = [(1, "1 pièce"), (2, "2 pièces"), (3, "3 pièces"), (4, "4 pièces"), (5, "5 pièces et +")]


def sales_of_year(sales: DataFrame, year: int) -> DataFrame:
    return sales.where(F.col("sale_year") == year)


def _side(df: DataFrame, key: str, stat: str, prefix: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(f"{prefix}_count"),
                                 F.avg("unit_price").alias(f"{prefix}_mean"))
    if stat == "median":
        med = exact_median(df, [key], "unit_price", f"{prefix}_median").drop("n")
        counts = counts.join(med, key, "left")
    return counts


def compare_sides(listings: DataFrame, sales: DataFrame, key: str, stat: str, how: str) -> DataFrame:
    """Shared helper: per ``key``, the statistic on each side, joined ``how``."""
    return _side(sales, key, stat, "sold").join(_side(listings, key, stat, "asking"), key, how)


def asking_vs_sold(listings: DataFrame, sales: DataFrame, flt: ListingFilter | None = None,
                   year: int = 2025) -> DataFrame:
    """Median unit price per district on each side; districts from either side."""
    asking = with_district(filter_listings(listings, flt))
    sold = sales_of_year(sales, year)
    a = exact_median(asking, ["district"], "unit_price", "asking_median").drop("n")
    s = exact_median(sold, ["district"], "unit_price", "sold_median").drop("n")
    return a.join(s, "district", "full").select("district", "asking_median", "sold_median").orderBy("district")


def compare_mean_by_district(listings: DataFrame, sales: DataFrame, year: int = 2025) -> DataFrame:
    j = compare_sides(with_district(listings), sales_of_year(sales, year), "district", "mean", "inner")
    return j.select("district", "sold_mean", "asking_mean", "sold_count", "asking_count").orderBy("district")


def compare_median_by_district(listings: DataFrame, sales: DataFrame, year: int = 2025) -> DataFrame:
    j = compare_sides(with_district(listings), sales_of_year(sales, year), "district", "median", "inner")
    return j.select("district", "sold_median", "asking_median", "sold_count", "asking_count").orderBy("district")


def surface_band(surface: Column) -> Column:
    expr = None
    for order, _, lo, hi in SURFACE_BANDS:
        cond = (surface > lo) & (surface <= hi)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.when(surface > OPEN_BAND[2], F.lit(OPEN_BAND[0]))


def _band_label(order: Column) -> Column:
    expr = None
    for o, label, _, _ in SURFACE_BANDS + [(OPEN_BAND[0], OPEN_BAND[1], None, None)]:
        expr = F.when(order == o, F.lit(label)) if expr is None else expr.when(order == o, F.lit(label))
    return expr


def compare_by_surface_band(listings: DataFrame, sales: DataFrame, year: int = 2025) -> DataFrame:
    def banded(df):
        return df.withColumn("band_order", surface_band(F.col("surface"))).where(F.col("band_order").isNotNull())
    j = compare_sides(banded(listings), banded(sales_of_year(sales, year)), "band_order", "mean", "inner")
    return j.select(_band_label(F.col("band_order")).alias("band"), F.col("band_order").cast("int"),
                    "sold_mean", "asking_mean", "sold_count", "asking_count").orderBy("band_order")


def compare_by_rooms(listings: DataFrame, sales: DataFrame, year: int = 2025) -> DataFrame:
    def classed(df):
        return df.where(F.col("rooms") >= 1).withColumn("class_order", F.least(F.col("rooms"), F.lit(5)).cast("int"))
    j = compare_sides(classed(listings), classed(sales_of_year(sales, year)), "class_order", "mean", "inner")
    label = None
    for o, name in ROOM_CLASSES:
        label = F.when(F.col("class_order") == o, F.lit(name)) if label is None else label.when(
            F.col("class_order") == o, F.lit(name))
    return j.select(label.alias("room_class"), "class_order", "sold_mean", "asking_mean", "sold_count",
                    "asking_count").orderBy("class_order")


def price_gaps(comparison: DataFrame, k: int | None = 5) -> DataFrame:
    """Asking minus sold mean, in euros and percent of sold; largest percentage first."""
    gaps = comparison.select(
        "district", "sold_mean", "asking_mean",
        (F.col("asking_mean") - F.col("sold_mean")).alias("gap_eur"),
        F.when(F.col("sold_mean") != 0, 100 * (F.col("asking_mean") - F.col("sold_mean")) / F.col("sold_mean"))
        .alias("gap_pct"),
        "sold_count", "asking_count",
    ).orderBy(F.col("gap_pct").desc_nulls_last(), F.col("district").asc())
    return gaps if k is None else gaps.limit(k)
