"""Market statistics jobs over a data folder: each takes ``(spark, root)``."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.operators import market
from lutetia.operators.filters import SalesFilter, filter_sales
from lutetia.operators.sales import SALES_COLUMNS
from lutetia.plans.inputs import sales_of
from lutetia.session import new_work_path
from lutetia.sources import files, sinks

# The sample selection of the filtered-sales job: 2023-2025, districts 11 and 15,
# 20-80 m², at most 900,000 euros.
SAMPLE_SALES_FILTER = SalesFilter(year_min=2023, year_max=2025, district=(11, 15),
                                  surface_min=20, surface_max=80, price_max=900_000)


def clean_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned sales in folders by sale year; returns the stored rows."""
    return sales_of(spark, root)


def filter_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_sales(sales_of(spark, root), SAMPLE_SALES_FILTER)


def sales_by_district_job(spark: SparkSession, root: str) -> DataFrame:
    return market.sales_by_district(sales_of(spark, root))


def sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return market.sales_summary(spark, sales_of(spark, root))


def sales_facets_job(spark: SparkSession, root: str) -> DataFrame:
    return market.sales_facets(sales_of(spark, root))


def monthly_median_job(spark: SparkSession, root: str) -> DataFrame:
    return market.monthly_median(sales_of(spark, root))


def unit_price_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return market.unit_price_histogram(spark, sales_of(spark, root))


def latest_sale_points_job(spark: SparkSession, root: str) -> DataFrame:
    return market.latest_sale_points(sales_of(spark, root))


def export_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales export, then return the exported rows in its order."""
    ordered = market.sales_export_frame(sales_of(spark, root))
    path = sinks.export_csv(ordered, new_work_path(spark, "sales-export") + ".csv")
    exported = spark.read.schema(ordered.schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    return exported.orderBy(F.col("sale_date").desc_nulls_last(), F.col("sale_id").desc_nulls_last())


def load_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales into a new table with a report of loaded and rejected rows; returns the table."""
    path = new_work_path(spark, "sales-table")
    report = sinks.load_sales(sales_of(spark, root), path, dt.datetime(2026, 1, 1, tzinfo=dt.UTC))
    files.write_text(spark, f"{path}-report.json", json.dumps(report))
    return spark.read.parquet(path).select("id", *SALES_COLUMNS, "loaded_at")
