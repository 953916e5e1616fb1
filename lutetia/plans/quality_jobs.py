"""Quality, profiling and funnel jobs over a data folder: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.functions.quantiles import exact_median
from lutetia.operators import audit, listings, quality
from lutetia.operators.ml import training_rows
from lutetia.plans.inputs import golden_of, layer, master_of, raw_listings_of, sales_of
from lutetia.sources import feeds
from lutetia.sources.tables import read_table


def sales_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_anomalies(sales_of(spark, root))


def sales_anomaly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_anomaly_summary(sales_of(spark, root))


def listing_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.listing_anomalies(golden_of(spark, root))


def listing_anomaly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.listing_anomaly_summary(golden_of(spark, root))


def profile_missing_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_missing(raw_listings_of(spark, root))


def count_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_duplicates(read_table(spark, root, "dvf_raw"))


def value_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_frequencies(read_table(spark, root, "dvf_raw"), "type_local")


def describe_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.describe_columns(sales_of(spark, root))


def check_training_data_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_training_data(spark, training_rows(sales_of(spark, root)))


def audit_sales_files_job(spark: SparkSession, root: str) -> DataFrame:
    return layer(spark, "sales-audit", audit.audit_sales_files(read_table(spark, root, "dvf_raw")))


def check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    return audit.check_constraints(read_table(spark, root, "app_users"), read_table(spark, root, "prediction_log"),
                                   read_table(spark, root, "address_log"))


MEASURES = ["price", "surface", "rooms", "unit_price"]


def cleaning_funnel(raw: DataFrame, master: DataFrame, golden: DataFrame) -> DataFrame:
    """Rows left and dropped at each listing stage, then measures recovered from the text.

    The master and the golden table are scanned once each: the stages between two tables are counted as
    marks on the rows of the earlier one.
    """
    one = F.count(F.lit(1))
    filled = listings.with_postcodes(listings.backfill_from_text(master.withColumn("given", F.struct(*MEASURES))))
    recovered = [F.count_if(F.col(f"given.{c}").isNull() & F.col(c).isNotNull()).alias(f"recovered_{c}") for c in MEASURES]
    counts = [raw.agg(one.alias("source")),
              listings.classify_listings(listings.normalize_missing(raw)).agg(one.alias("typed")),
              filled.agg(one.alias("master"), F.count("postcode").alias("postcode"), *recovered),
              golden.agg(one.alias("golden"), F.count_if(~listings.breaks_any_rule()).alias("final"))]
    row = counts[0].crossJoin(counts[1]).crossJoin(counts[2]).crossJoin(counts[3])
    stages = ["source", "typed", "master", "postcode", "golden", "final"]
    dropped = [F.lit(0)] + [F.col(last) - F.col(stage) for last, stage in zip(stages, stages[1:])]
    lines = list(zip(stages, dropped)) + [(f"recovered_{c}", F.lit(None)) for c in MEASURES]
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.lit(i).alias("position"), F.col(name).alias("rows"), lost.cast("long").alias("dropped"))
        for i, (name, lost) in enumerate(lines, start=1)]))).orderBy("position")


def cleaning_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning_funnel(raw_listings_of(spark, root), master_of(spark, root), golden_of(spark, root))


def listing_quality_report(raw: DataFrame, master: DataFrame, golden: DataFrame) -> DataFrame:
    """Per site: rows at each stage, the published share and the published median unit price."""
    one, rows = F.count(F.lit(1)), ["master", "golden", "published"]
    published = listings.remove_listing_outliers(golden)
    out = raw.groupBy("source").agg(one.alias("raw"))
    for counts in [master.groupBy("source").agg(one.alias("master")),
                   golden.groupBy("source").agg(one.alias("golden"), F.count_if(~listings.breaks_any_rule()).alias("published")),
                   exact_median(published, ["source"], "unit_price", "median_unit_price").drop("n")]:
        out = out.join(counts, "source", "left")
    return out.select(
        "source", "raw", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in rows],
        (100.0 * F.coalesce("published", F.lit(0)) / F.col("raw")).alias("kept_pct"), "median_unit_price",
    ).orderBy("source")


def listing_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_quality_report(raw_listings_of(spark, root), master_of(spark, root), golden_of(spark, root))


def merge_listing_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    return layer(spark, "merged-listings", feeds.merge_feeds(feeds.split_feeds(raw_listings_of(spark, root))))

