"""Market statistics over cleaned sales: facets, summaries, medians, histograms, map points.

Medians are exact and interpolated (``PERCENTILE_CONT(0.5)``), computed with
:func:`lutetia.functions.quantiles.exact_quantiles` so that a district holding a
large share of the sales is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.functions.quantiles import exact_median, exact_quantiles
from lutetia.operators.filters import SalesFilter, filter_sales
from lutetia.operators.sales import SALES_COLUMNS, with_sales


def sales_facets(sales: DataFrame) -> DataFrame:
    """Ranges of year, price, unit price and surface; sorted distinct districts and room counts."""
    return sales.agg(
        F.min("sale_year").alias("year_min"), F.max("sale_year").alias("year_max"),
        F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.min("unit_price").alias("unit_price_min"), F.max("unit_price").alias("unit_price_max"),
        F.min("surface").alias("surface_min"), F.max("surface").alias("surface_max"),
        F.array_sort(F.collect_set("district")).alias("districts"),
        F.array_sort(F.collect_set("rooms")).alias("room_counts"),
    )


SALES_FACETS_SQL = with_sales("""
select min(sale_year) as year_min, max(sale_year) as year_max, min(price) as price_min, max(price) as price_max,
       min(unit_price) as unit_price_min, max(unit_price) as unit_price_max,
       min(surface) as surface_min, max(surface) as surface_max,
       coalesce(list_sort(list_distinct(list(district))), []) as districts,
       coalesce(list_sort(list_distinct(list(rooms))), []) as room_counts
from sales
""")


def _measures_by(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Count, exact median unit price and means in one pass (unit price is never null in sales)."""
    stats = exact_quantiles(sales, keys, "unit_price", {"median_unit_price": 0.5}, sums=["price", "surface"])
    return stats.select(*keys, F.col("n").alias("sales"), "median_unit_price",
                        (F.col("sum_price") / F.col("n")).alias("mean_price"),
                        (F.col("sum_surface") / F.col("n")).alias("mean_surface"))


def sales_by_district(sales: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """Per district: sales, exact median unit price, mean price and mean surface."""
    return _measures_by(filter_sales(sales, flt), ["district"]).orderBy("district")


SALES_BY_DISTRICT_SQL = with_sales("""
select district, count(*) as sales, quantile_cont(unit_price, 0.5) as median_unit_price,
       avg(price) as mean_price, avg(surface) as mean_surface
from sales group by district order by district
""")


def sales_summary(spark: SparkSession, sales: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """One row: count, exact median unit price, mean price, mean surface (0 and nulls when empty)."""
    sub = filter_sales(sales, flt)
    counts = sub.agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("mean_price"),
                     F.avg("surface").alias("mean_surface"))
    median = exact_median(sub, [], "unit_price", "median_unit_price").drop("n")
    return counts.crossJoin(_one_row_left(spark, median)).select(
        "sales", "median_unit_price", "mean_price", "mean_surface")


def _one_row_left(spark: SparkSession, maybe_empty: DataFrame) -> DataFrame:
    """``maybe_empty`` (zero or one row) as exactly one row, nulls when it is empty."""
    anchor = spark.range(1).select(F.lit(1).alias("_one"))
    return anchor.join(maybe_empty.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


SALES_SUMMARY_SQL = with_sales("""
select count(*) as sales, quantile_cont(unit_price, 0.5) as median_unit_price,
       avg(price) as mean_price, avg(surface) as mean_surface
from sales
""")


def monthly_median(sales: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """Median unit price per calendar month, rounded half-even to whole euros."""
    sub = filter_sales(sales, flt).where(F.col("sale_date").isNotNull()).withColumn(
        "month", F.trunc("sale_date", "MM"))
    med = exact_median(sub, ["month"], "unit_price", "m")
    return med.select("month", F.bround("m", 0).alias("median_unit_price"),
                      F.col("n").alias("sales")).orderBy("month")


MONTHLY_MEDIAN_SQL = with_sales("""
select cast(date_trunc('month', sale_date) as date) as month,
       round_even(quantile_cont(unit_price, 0.5), 0) as median_unit_price, count(*) as sales
from sales where sale_date is not null group by 1 order by 1
""")


def _bins(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(count).select(F.col("id").cast("int").alias("bin"))


def unit_price_histogram(spark: SparkSession, sales: DataFrame, flt: SalesFilter | None = None,
                         width: int = 1000, bins: int = 16) -> DataFrame:
    """Left-closed unit-price bins [width*k, width*(k+1)), always ``bins`` rows, zero-filled."""
    binned = filter_sales(sales, flt).where(
        (F.col("unit_price") >= 0) & (F.col("unit_price") < width * bins)
    ).select(F.floor(F.col("unit_price") / width).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("sales"))
    lo = F.col("bin") * width
    hi = (F.col("bin") + 1) * width
    return _bins(spark, bins).join(counts, "bin", "left").select(
        "bin", lo.cast("int").alias("lo"), hi.cast("int").alias("hi"),
        F.concat(lo.cast("string"), F.lit(" € – "), hi.cast("string"), F.lit(" €")).alias("label"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
    ).orderBy("bin")


UNIT_PRICE_HISTOGRAM_SQL = with_sales("""
with b as (select cast(range as integer) as bin from range(16)),
c as (select cast(floor(unit_price / 1000) as integer) as bin, count(*) as n
      from sales where unit_price >= 0 and unit_price < 16000 group by 1)
select b.bin, b.bin * 1000 as lo, (b.bin + 1) * 1000 as hi,
       cast(b.bin * 1000 as varchar) || ' € – ' || cast((b.bin + 1) * 1000 as varchar) || ' €' as label,
       cast(coalesce(c.n, 0) as bigint) as sales
from b left join c using (bin) order by b.bin
""")


def newest_first(df: DataFrame) -> list:
    """Sort keys of the sales lists: sale date descending (null dates last), then sale id descending."""
    return [F.col("sale_date").desc_nulls_last(), F.col("sale_id").desc_nulls_last()]


def latest_sale_points(sales: DataFrame, flt: SalesFilter | None = None, limit: int = 800) -> DataFrame:
    """The most recent located sales as map points (top-k, no global sort)."""
    if not 1 <= limit <= 200_000:
        raise ValueError("limit must lie in 1-200000")
    sub = filter_sales(sales, flt).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return sub.orderBy(*newest_first(sub)).limit(limit).select(
        F.date_format("sale_date", "yyyy-MM-dd").alias("sale_date"),
        "district", "price", "unit_price", "surface", "rooms", "lon", "lat",
    )


def sales_export_frame(sales: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """The 15 sales columns of the matching rows, newest sale first."""
    sub = filter_sales(sales, flt)
    return sub.select(*SALES_COLUMNS).orderBy(*newest_first(sub))
