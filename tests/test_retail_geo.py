import itertools
import math

from pyspark.sql import functions as F

from lutetia.operators import geo, retail


def test_district_scores_known_answer(spark):
    density = spark.createDataFrame(
        [(1, "A", 10.0, 50.0, 100.0), (2, "B", 0.0, 50.0, 50.0)],
        "district int, name string, large_density double, specialist_density double, food_density double")
    out = {r["district"]: r for r in retail.district_scores(density).collect()}
    assert (out[1]["food_score"], out[1]["specialist_score"], out[1]["large_score"], out[1]["score"]) == (10, 7, 10, 9.0)
    assert (out[2]["food_score"], out[2]["specialist_score"], out[2]["large_score"], out[2]["score"]) == (4, 7, 4, 5.1)


def test_rank_scores_ties_and_single_row(spark):
    df = spark.createDataFrame([(d, 1.0 if d < 19 else 5.0) for d in range(1, 21)], "district int, v double")
    top = {r["district"]: r for r in retail.rank_scores(df, "v").collect()}
    assert top[19]["avg_rank"] == 19.5 and top[20]["score"] == 9.8
    one = retail.rank_scores(df.where("district = 1"), "v").first()
    assert one["score"] == 10.0


def test_choose_source_takes_first_origin_with_rows(spark):
    rows = spark.createDataFrame([("snapshot", 1), ("cache", 2), ("cache", 2)], "origin string, x int")
    assert sorted(r["origin"] for r in retail.choose_retail_source(rows).collect()) == ["cache", "cache"]
    assert retail.choose_retail_source(rows.where("origin = 'other'")).count() == 0


def test_haversine_known_distances(spark):
    pts = [(48.8580, 2.2772, 10), (48.8582, 2.2774, 36), (48.8583, 2.2775, 49), (48.858092, 2.274096, 224)]
    df = spark.createDataFrame([(a, b, d) for a, b, d in pts], "lat double, lon double, d int")
    got = df.select(F.round(geo.haversine_m(F.lit(48.857919), F.lit(2.277151), F.col("lat"), F.col("lon"))).alias("m"),
                    "d").collect()
    assert all(int(r["m"]) == r["d"] for r in got)


def test_grid_join_equals_brute_force(spark):
    addrs = [(i, 48.85 + 0.0021 * (i % 7), 2.30 + 0.0033 * (i // 7)) for i in range(35)]
    places = [(f"p{j}", "shop", "bakery", f"n{j}", 48.849 + 0.00177 * (j % 11), 2.299 + 0.0029 * (j // 11))
              for j in range(77)]
    a = spark.createDataFrame(addrs, "lookup_id long, lat double, lon double")
    p = spark.createDataFrame(places, "place_id string, category string, subtype string, name string, "
                                      "lat double, lon double")
    got = {(r["lookup_id"], r["place_id"]): r["distance_m"] for r in geo.radius_join(a, p, 500.0).collect()}

    def dist(la1, lo1, la2, lo2):
        p1, p2, dp, dl = map(math.radians, (la1, la2, la2 - la1, lo2 - lo1))
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6_371_000 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    expected = {(i, pid) for (i, la, lo), (pid, _, _, _, pla, plo) in itertools.product(addrs, places)
                if dist(la, lo, pla, plo) <= 500.0}
    assert set(got) == expected


def test_amenity_classes(spark):
    rows = [
        (1, "node", 1, 48.8, 2.3, None, {"shop": "bakery", "name": "B"}),
        (1, "way", 2, None, None, {"lat": 48.8, "lon": 2.3}, {"amenity": "school", "school:FR": "primaire", "name": "S"}),
        (1, "node", 3, 48.8, 2.3, None, {"amenity": "pharmacy", "brand": "P"}),
        (1, "node", 4, 48.8, 2.3, None, {"shop": "vacant", "name": "V"}),
        (1, "node", 5, None, None, None, {"shop": "bakery", "name": "no point"}),
        (1, "node", 1, 48.8, 2.3, None, {"shop": "bakery", "name": "B"}),
    ]
    df = spark.createDataFrame(rows, "lookup_id long, osm_type string, osm_id long, lat double, lon double, "
                                     "center struct<lat:double,lon:double>, tags map<string,string>")
    out = {r["place_id"]: (r["category"], r["subtype"]) for r in geo.classify_amenities(df).collect()}
    assert out == {"osm:node:1": ("shop", "bakery"), "osm:way:2": ("education", "primaire"),
                   "osm:node:3": ("health", "pharmacy")}
