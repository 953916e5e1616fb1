"""Stored layers, loading, export, ingest and history changes, read back from their files."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lutetia.operators import geo, retail
from lutetia.operators.sales import SALES_COLUMNS
from lutetia.plans import inputs
from lutetia.session import new_work_path
from lutetia.sources import files, sinks

LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return inputs.sales_of(spark, data_root)


def test_loading_twice_adds_nothing_and_ids_stay(spark, sales):
    path = new_work_path(spark, "table")
    early = sales.filter("sale_year < 2024")
    first = sinks.load_sales(early, path, LOADED)
    ids = {r["mark"]: r["id"] for r in spark.read.parquet(path).collect()}
    second = sinks.load_sales(sales, path, LOADED)
    assert sinks.load_sales(sales, path, LOADED)["loaded"] == 0
    table = spark.read.parquet(path)
    assert first["loaded"] == early.count() and first["loaded"] + second["loaded"] == table.count()
    assert second["rejected"] == sales.filter("sale_date is null").count()
    after = {r["mark"]: r["id"] for r in table.collect()}
    assert len(set(after.values())) == len(after) and ids.items() <= after.items()


def test_loading_a_year_reads_no_other_year(spark, sales):
    path = new_work_path(spark, "table")
    sinks.load_sales(sales.filter("sale_year = 2023"), path, LOADED)
    # A file that no reader of Parquet can open stands in for the other years.
    files.write_text(spark, f"{path}/sale_year=2022/part-0.parquet", "not a table")
    late = sales.filter("sale_year = 2023 or sale_year = 2024")
    found = sinks.load_sales(late, path, LOADED)
    assert found["loaded"] == sales.filter("sale_year = 2024 and sale_date is not null").count() > 0
    with pytest.raises(Exception, match="2022"):
        sinks.load_sales(sales.filter("sale_year = 2022"), path, LOADED)


def test_sales_that_share_a_hash_are_both_loaded(spark, sales, monkeypatch):
    whole = sinks.type_sales
    alike = F.concat(F.lit("0" * 13), F.substring("mark", 14, 51))
    monkeypatch.setattr(sinks, "type_sales", lambda *a: (whole(*a)[0].withColumn("mark", alike), whole(*a)[1]))
    some, path = sales.filter("sale_date is not null").orderBy(*SALES_COLUMNS).limit(40), new_work_path(spark, "table")
    sinks.load_sales(some.limit(15), path, LOADED)
    sinks.load_sales(some, path, LOADED)
    table = spark.read.parquet(path)
    assert table.count() == table.select("id").distinct().count() == 40


def test_export_is_one_ordered_file(spark, sales):
    ordered = sales.select("sale_id", "sale_date").orderBy(F.desc("sale_date"), F.desc("sale_id"))
    path = sinks.export_csv(ordered, new_work_path(spark, "export") + ".csv")
    lines = [r[0] for r in spark.read.text(path, wholetext=True).collect()][0].splitlines()
    assert lines[0] == "sale_id,sale_date" and len(lines) == 1 + sales.count()
    dates = [line.split(",")[1] for line in lines[1:]]
    assert dates == sorted(dates, reverse=True)


def test_layer_reports_its_counts(spark, data_root):
    master = inputs.master_of(spark, data_root)
    folder = master.inputFiles()[0].rsplit("/", 1)[0]
    report = json.loads(spark.read.text(f"{folder}-report.json").first()[0])
    assert report["read"] == inputs.raw_listings_of(spark, data_root).count()
    assert report["read"] >= report["in_scope"] >= report["kept"] == master.count()


def test_one_score_per_district_when_records_differ(spark, data_root):
    records = spark.read.parquet(f"{data_root}/retail_records.parquet")
    other = records.withColumn("boulangerie", F.lit(None).cast("int"))
    density = retail.retail_density(retail.choose_retail_source(records.unionByName(other)))
    assert density.exceptAll(retail.retail_density(retail.choose_retail_source(records))).count() == 0
    for table in (density, retail.rank_scores(density), retail.district_scores(density)):
        assert table.count() == table.select("district").distinct().count() == 20


def test_radius_join_with_a_stray_point_near_the_pole(spark):
    places = [(f"p{i}", 48.85 + i / 1000, 2.35 + (i % 7) / 1000) for i in range(40)] + [("north", 89.9999, 170.0), ("edge", 89.0, 10.0)]
    addresses = [(i, 48.85 + i / 700, 2.352) for i in range(30)] + [(90, 89.9999, -10.0), (91, 89.0, 10.01)]
    a = spark.createDataFrame(addresses, "lookup_id long, lat double, lon double")
    p = spark.createDataFrame(places, "place_id string, lat double, lon double").select(
        "place_id", F.lit("shop").alias("category"), F.lit("x").alias("subtype"), F.lit("n").alias("name"), "lat", "lon")
    found = sorted((r["lookup_id"], r["place_id"]) for r in geo.radius_join(a, p).collect())
    distance = geo.haversine_m(F.col("a.lat"), F.col("a.lon"), F.col("p.lat"), F.col("p.lon"))
    every = a.alias("a").crossJoin(p.alias("p")).where(distance <= 500).select("lookup_id", "place_id").collect()
    assert found == sorted(map(tuple, every)) and (90, "north") in found


def test_a_layer_is_made_once_for_the_same_files(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/dvf_raw.parquet")
    raw.limit(300).write.parquet(f"{tmp_path}/dvf_raw.parquet")
    first, again = inputs.sales_of(spark, str(tmp_path)), inputs.sales_of(spark, str(tmp_path))
    assert sorted(first.inputFiles()) == sorted(again.inputFiles()) and again.columns == SALES_COLUMNS
    raw.limit(400).write.mode("append").parquet(f"{tmp_path}/dvf_raw.parquet")
    grown = inputs.sales_of(spark, str(tmp_path))
    assert not set(first.inputFiles()) & set(grown.inputFiles()) and grown.count() >= first.count()
    published = [inputs.listings_of(spark, data_root) for _ in range(2)]
    assert published[0].inputFiles() == published[1].inputFiles()
