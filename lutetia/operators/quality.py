"""Data quality and profiling jobs.

Rule reports evaluate all rules in one pass: each row carries the array of the
rules it breaks, and ``explode`` lists them; summaries are one aggregation of
``count_if`` columns turned into rows with ``unpivot``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.functions.quantiles import exact_quantiles
from lutetia.functions.text import is_marker
from lutetia.operators.listings import ListingRules, listing_rule_checks, surface_per_room
from lutetia.operators.sales import with_sales


@dataclass(frozen=True)
class SalesQualityRules:
    """Inclusive bounds of plausible sales; strictly outside is an anomaly."""

    price_min: float = 50_000.0
    price_max: float = 5_000_000.0
    surface_min: float = 9.0
    surface_max: float = 300.0
    unit_price_min: float = 2_000.0
    unit_price_max: float = 40_000.0
    per_room_min: float = 8.0
    per_room_max: float = 80.0
    lat_min: float = 48.80
    lat_max: float = 48.90
    lon_min: float = 2.20
    lon_max: float = 2.45


SALES_RULE_NAMES = ["price", "surface", "unit_price", "surface_per_room", "coordinates_missing", "location"]


def sales_rule_checks(r: SalesQualityRules = SalesQualityRules()) -> list[tuple[str, Column]]:
    per_room = surface_per_room(F.col("surface"), F.col("rooms"))
    return [
        ("price", ~F.col("price").between(r.price_min, r.price_max)),
        ("surface", ~F.col("surface").between(r.surface_min, r.surface_max)),
        ("unit_price", ~F.col("unit_price").between(r.unit_price_min, r.unit_price_max)),
        ("surface_per_room", (F.col("rooms") <= 0) | ~per_room.between(r.per_room_min, r.per_room_max)),
        ("coordinates_missing", F.col("lat").isNull() | F.col("lon").isNull()),
        ("location", ~F.col("lat").between(r.lat_min, r.lat_max) | ~F.col("lon").between(r.lon_min, r.lon_max)),
    ]


def _broken_rules(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]))


def sales_anomalies(sales: DataFrame, rules: SalesQualityRules = SalesQualityRules()) -> DataFrame:
    """One row per (sale, broken rule) with the sale's surface per room."""
    flagged = sales.select("*", F.explode(_broken_rules(sales_rule_checks(rules))).alias("rule"))
    return flagged.select("rule", "sale_id", "district", "price", "surface", "rooms", "unit_price", "lat", "lon",
                          surface_per_room(F.col("surface"), F.col("rooms")).alias("surface_per_room"))


def _rule_counts(df: DataFrame, checks: list[tuple[str, Column]], extra: list[tuple[str, Column]] = ()) -> DataFrame:
    aggs = [F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks]
    aggs += [e.alias(name) for name, e in extra]
    wide = df.agg(*aggs)
    names = [name for name, _ in checks] + [name for name, _ in extra]
    return wide.unpivot([], names, "rule", "rows").select("rule", F.col("rows").cast("long"))


def sales_anomaly_summary(sales: DataFrame, rules: SalesQualityRules = SalesQualityRules()) -> DataFrame:
    return _rule_counts(sales, sales_rule_checks(rules))


SALES_ANOMALY_SUMMARY_SQL = with_sales("""
select 'price' as rule, count(*) filter (where price < 50000 or price > 5000000) as rows from sales
union all select 'surface', count(*) filter (where surface < 9 or surface > 300) from sales
union all select 'unit_price', count(*) filter (where unit_price < 2000 or unit_price > 40000) from sales
union all select 'surface_per_room', count(*) filter (where rooms <= 0 or surface / rooms < 8 or surface / rooms > 80) from sales
union all select 'coordinates_missing', count(*) filter (where lat is null or lon is null) from sales
union all select 'location', count(*) filter (where lat < 48.80 or lat > 48.90 or lon < 2.20 or lon > 2.45) from sales
""")

SALES_ANOMALIES_SQL = with_sales("""
select rule, sale_id, district, price, surface, rooms, unit_price, lat, lon,
       case when rooms > 0 then surface / rooms end as surface_per_room
from (
  select *, unnest(list_filter([
      case when price < 50000 or price > 5000000 then 'price' end,
      case when surface < 9 or surface > 300 then 'surface' end,
      case when unit_price < 2000 or unit_price > 40000 then 'unit_price' end,
      case when rooms <= 0 or surface / rooms < 8 or surface / rooms > 80 then 'surface_per_room' end,
      case when lat is null or lon is null then 'coordinates_missing' end,
      case when lat < 48.80 or lat > 48.90 or lon < 2.20 or lon > 2.45 then 'location' end], lambda x: x is not null)) as rule
  from sales)
""")


def listing_anomalies(golden: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    flagged = golden.select("*", F.explode(_broken_rules(listing_rule_checks(rules))).alias("rule"))
    return flagged.select("rule", "card_id", "source", "price", "surface", "rooms", "unit_price",
                          surface_per_room(F.col("surface"), F.col("rooms")).alias("surface_per_room"))


def listing_anomaly_summary(golden: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    checks = listing_rule_checks(rules)
    location = ("location", F.col("postcode").isNull() | (F.length("postcode") < 3))
    any_rule = None
    for _, c in checks:
        c = F.coalesce(c, F.lit(False))
        any_rule = c if any_rule is None else any_rule | c
    extra = [("removed", F.count_if(any_rule)), ("kept", F.count_if(~any_rule))]
    return _rule_counts(golden, checks + [location], extra)


def profile_missing(df: DataFrame) -> DataFrame:
    """Per column: simple type name, nulls, marker strings and their total."""
    aggs, rows = [], []
    for field in df.schema.fields:
        name = field.name
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n_{name}"))
        if field.dataType.typeName() == "string":
            aggs.append(F.count_if(F.col(name).isNotNull() & is_marker(name)).alias(f"m_{name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"m_{name}"))
        rows.append((name, field.dataType.simpleString()))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(i).alias("pos"), F.lit(n).alias("column"), F.lit(t).alias("data_type"),
                        F.col(f"n_{n}").alias("nulls"), F.col(f"m_{n}").alias("markers"))
               for i, (n, t) in enumerate(rows)]
    long = wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return long.select("column", "data_type", "nulls", "markers",
                       (F.col("nulls") + F.col("markers")).alias("missing"), "pos").orderBy("pos").drop("pos")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and their difference."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.col("distinct_rows").cast("long"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicates"))


COUNT_DUPLICATES_SQL = """
select count(*) as rows, (select count(*) from (select distinct * from dvf_raw)) as distinct_rows,
       count(*) - (select count(*) from (select distinct * from dvf_raw)) as duplicates
from dvf_raw
"""


def value_frequencies(df: DataFrame, col: str, k: int | None = None) -> DataFrame:
    """Rows per value (null counted as a value), most frequent first."""
    counts = df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ordered = counts.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    return ordered if k is None else ordered.limit(k)


VALUE_FREQUENCIES_SQL = """
select type_local as value, count(*) as rows from dvf_raw group by 1 order by rows desc, value asc nulls last
"""

NUMERIC_PROFILE = ["price", "unit_price", "surface", "rooms"]
TEXT_PROFILE = ["property_type", "postcode", "commune", "street"]


def describe_columns(df: DataFrame, numeric: list[str] = NUMERIC_PROFILE, text: list[str] = TEXT_PROFILE) -> DataFrame:
    """Numeric and text summaries, one row per column in the given order."""
    stacked_num = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
        for i, c in enumerate(numeric)])).alias("r")).select("r.*")
    basic = stacked_num.groupBy("pos", "column").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.count_if(F.col("x").isNull() | (F.col("x") == 0)).alias("zero_or_null"),
        F.count_if(F.col("x") > 0).alias("positive"))
    quart = exact_quantiles(stacked_num, ["pos", "column"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    num = basic.join(quart, ["pos", "column"], "left").select(
        "pos", "column", "count", "mean", "std", "min", "q1", "median", "q3", "max", "zero_or_null", "positive",
        F.lit(None).cast("long").alias("distinct"), F.lit(None).cast("string").alias("mode"),
        F.lit(None).cast("long").alias("mode_count"))

    offset = len(numeric)
    stacked_txt = df.select(F.explode(F.array(*[
        F.struct(F.lit(offset + i).alias("pos"), F.lit(c).alias("column"), F.col(c).cast("string").alias("v"))
        for i, c in enumerate(text)])).alias("r")).select("r.*").where(F.col("v").isNotNull())
    per_value = stacked_txt.groupBy("pos", "column", "v").agg(F.count(F.lit(1)).alias("c"))
    txt = per_value.groupBy("pos", "column").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.struct(F.col("v"), F.col("c")), F.struct((-F.col("c")).alias("nc"), F.col("v").alias("v")))
        .alias("_mode"))
    txt = txt.select("pos", "column", F.col("count").cast("long"),
                     *[F.lit(None).cast("double").alias(n) for n in ["mean", "std", "min", "q1", "median", "q3", "max"]],
                     F.lit(None).cast("long").alias("zero_or_null"), F.lit(None).cast("long").alias("positive"),
                     F.col("distinct").cast("long"), F.col("_mode.v").alias("mode"),
                     F.col("_mode.c").cast("long").alias("mode_count"))
    return num.unionByName(txt).orderBy("pos").drop("pos")


def check_training_data(spark: SparkSession, training: DataFrame, min_rows: int = 100_000) -> DataFrame:
    """Five checks of the model training rows, one row each, in order."""
    required = ["surface", "rooms", "district", "price"]
    present = all(c in training.columns for c in required)
    if present:
        stats = training.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("surface").isNull() | F.col("rooms").isNull() | F.col("district").isNull()
                       | F.col("price").isNull()).alias("nulls"),
            F.count_if(~F.coalesce((F.col("surface") > 0) & (F.col("rooms") > 0) & (F.col("price") > 0)
                                   & F.col("district").between(1, 20), F.lit(False))).alias("invalid"),
            F.array_sort(F.collect_set("district")).alias("districts"))
    else:
        stats = training.agg(F.count(F.lit(1)).alias("rows")).select(
            "rows", F.lit(None).cast("long").alias("nulls"), F.lit(None).cast("long").alias("invalid"),
            F.array().cast("array<int>").alias("districts"))
    expected = F.sequence(F.lit(1), F.lit(20))
    missing = F.array_except(expected, F.col("districts"))
    checks = F.array(
        F.struct(F.lit("row_count").alias("check"), (F.col("rows") >= min_rows).alias("passed"),
                 F.col("rows").cast("string").alias("observed")),
        F.struct(F.lit("columns_present").alias("check"), F.lit(present).alias("passed"),
                 F.lit("").alias("observed")),
        F.struct(F.lit("no_nulls").alias("check"), F.coalesce(F.col("nulls") == 0, F.lit(False)).alias("passed"),
                 F.lit("").alias("observed")),
        F.struct(F.lit("values_valid").alias("check"),
                 F.coalesce(F.col("invalid") == 0, F.lit(False)).alias("passed"), F.lit("").alias("observed")),
        F.struct(F.lit("districts_complete").alias("check"),
                 ((F.size(missing) == 0) & F.coalesce(F.size(F.array_except(F.col("districts"), expected)) == 0,
                                                      F.lit(True))).alias("passed"),
                 F.array_join(F.transform(missing, lambda d: d.cast("string")), ",").alias("observed")),
    )
    return stats.select(F.inline(checks)).toDF("check", "passed", "observed")
