"""Address resolution, nearby places and the radius join.

Stored geocoder and transit payloads are nested structs; they are flattened with
``explode`` and higher-order array functions. The radius join pairs points
through a grid: each place is copied to the nine cells around its own, cells are
at least one radius wide, the equi-join on the cell finds candidates and the
exact great-circle distance keeps the true pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lutetia.functions.text import collapse_spaces
from lutetia.operators.near_sales import EARTH_RADIUS_M, FIGURES_SCHEMA, tile_figures

METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0
PARIS_POSTCODE = r"^750(0[1-9]|1[0-9]|20)$"
# Amenity tag values that make a place an education or a health place.
EDUCATION = ["school", "college", "university", "kindergarten", "childcare"]
HEALTH = ["doctors", "dentist", "pharmacy", "clinic", "hospital"]
UNNAMED_STOP = "Arrêt sans nom"


def resolve_addresses(lookups: DataFrame) -> DataFrame:
    """Judge each lookup by its first geocoder candidate."""
    first = F.try_element_at(F.col("geocoder.features"), F.lit(1))
    props = first["properties"]
    staged = lookups.select(
        "lookup_id", "user_id", collapse_spaces("query").alias("query_clean"),
        F.col("geocoder").isNull().alias("_failed"),
        F.coalesce(F.size("geocoder.features"), F.lit(-1)).alias("_n"),
        props["label"].alias("label"), props["postcode"].alias("postcode"), props["city"].alias("city"),
        props["type"].alias("result_type"), props["score"].alias("_score"),
        F.try_element_at(first["geometry"]["coordinates"], F.lit(1)).alias("lon"),
        F.try_element_at(first["geometry"]["coordinates"], F.lit(2)).alias("lat"),
    )
    paris_code = F.coalesce(F.col("postcode").rlike(PARIS_POSTCODE), F.lit(False))
    in_paris = F.coalesce(F.col("city") == "Paris", F.lit(False))
    status = (F.when(F.col("_failed"), F.lit("error"))
              .when(F.col("_n") <= 0, F.lit("not_found"))
              .when(F.coalesce(F.col("result_type") == "housenumber", F.lit(False)) & in_paris & paris_code,
                    F.lit("exact"))
              .when(in_paris, F.lit("inexact"))
              .otherwise(F.lit("outside")))
    return staged.select(
        "lookup_id", "user_id", "query_clean", status.alias("status"), "label", "postcode", "city", "result_type",
        F.when(paris_code, F.substring("postcode", -2, 2).cast("int")).alias("district"),
        F.col("lon").cast("double"), F.col("lat").cast("double"), F.round("_score", 4).alias("score"),
    )


def _blank_to_null(c: Column) -> Column:
    return F.when(F.length(F.btrim(c)) > 0, c)


def normalize_stop_areas(lookups: DataFrame) -> DataFrame:
    """One row per (lookup, nearby place with coordinates): sorted distinct modes and lines."""
    places = lookups.where(F.col("transit").isNotNull()).select(
        "lookup_id", F.explode("transit.places_nearby").alias("p"))
    area = F.col("p.stop_area")
    staged = places.where(
        (F.length(F.btrim(area["coord"]["lat"])) > 0) & (F.length(F.btrim(area["coord"]["lon"])) > 0)
    ).select(
        "lookup_id",
        F.coalesce(_blank_to_null(area["id"]), _blank_to_null(F.col("p.id"))).alias("stop_id"),
        F.coalesce(_blank_to_null(area["name"]), _blank_to_null(F.col("p.name")), F.lit(UNNAMED_STOP)).alias("name"),
        area["coord"]["lat"].try_cast("double").alias("lat"),
        area["coord"]["lon"].try_cast("double").alias("lon"),
        F.array_sort(F.array_distinct(F.filter(F.transform(area["commercial_modes"], lambda m: m["name"]),
                                               lambda x: F.length(x) > 0))).alias("modes"),
        F.array_sort(F.array_distinct(F.filter(
            F.transform(area["lines"], lambda ln: F.coalesce(_blank_to_null(ln["code"]), _blank_to_null(ln["name"]))),
            lambda x: x.isNotNull()))).alias("lines"),
        F.coalesce(F.floor(F.col("p.distance").try_cast("double")).cast("int"), F.lit(0)).alias("distance_m"),
    )
    return staged.select("lookup_id", "stop_id", "name", "lat", "lon",
                         F.coalesce("modes", F.array().cast("array<string>")).alias("modes"),
                         F.coalesce("lines", F.array().cast("array<string>")).alias("lines"),
                         subtype_of(F.col("modes")).alias("subtype"), "distance_m")


def subtype_of(modes: Column) -> Column:
    return F.when(F.coalesce(F.size(modes), F.lit(0)) <= 0, F.lit("Transport")).otherwise(F.array_join(modes, ", "))


def merge_stop_lines(stops: DataFrame) -> DataFrame:
    """One row per stop key, uniting modes and lines of every lookup that saw it.

    Modes and lines are exploded and deduplicated before they are gathered, so a
    stop seen in many lookups only gathers its distinct values.
    """
    keyed = stops.withColumn("stop_key", F.coalesce(
        F.col("stop_id"), F.concat_ws(":", F.col("name"), F.col("lat").cast("string"), F.col("lon").cast("string"))))
    first = keyed.groupBy("stop_key").agg(
        F.min_by(F.struct("name", "lat", "lon"), F.struct("lookup_id", "name", "lat", "lon")).alias("f"))

    def united(col: str) -> DataFrame:
        return keyed.select("stop_key", F.explode(col).alias("v")).distinct().groupBy("stop_key").agg(
            F.array_sort(F.collect_list("v")).alias(col))

    out = first.join(united("modes"), "stop_key", "left").join(united("lines"), "stop_key", "left")
    modes = F.coalesce("modes", F.array().cast("array<string>"))
    return out.select("stop_key", F.col("f.name").alias("name"), F.col("f.lat").alias("lat"),
                      F.col("f.lon").alias("lon"), modes.alias("modes"),
                      F.coalesce("lines", F.array().cast("array<string>")).alias("lines"),
                      subtype_of(modes).alias("subtype"))


def classify_amenities(elements: DataFrame) -> DataFrame:
    """Shop, education and health places with name and point, once per lookup."""
    def tag(k: str) -> Column:
        return _blank_to_null(F.try_element_at(F.col("tags"), F.lit(k)))

    staged = elements.select(
        "lookup_id", "osm_type", "osm_id", tag("shop").alias("_shop"),
        F.try_element_at(F.col("tags"), F.lit("amenity")).alias("_amenity"), tag("school:FR").alias("_school"),
        F.coalesce(tag("name"), tag("brand"), tag("operator")).alias("name"),
        F.when(F.col("center").isNotNull() & F.col("center.lat").isNotNull() & F.col("center.lon").isNotNull(),
               F.struct(F.col("center.lat").alias("lat"), F.col("center.lon").alias("lon")))
        .otherwise(F.struct(F.col("lat"), F.col("lon"))).alias("_pt"),
    )
    is_shop = F.col("_shop").isNotNull() & (F.col("_shop") != "vacant")
    category = (F.when(is_shop, F.lit("shop")).when(F.col("_amenity").isin(EDUCATION), F.lit("education"))
                .when(F.col("_amenity").isin(HEALTH), F.lit("health")))
    subtype = (F.when(is_shop, F.col("_shop"))
               .when(F.col("_amenity").isin(EDUCATION), F.coalesce("_school", "_amenity"))
               .otherwise(F.col("_amenity")))
    places = staged.select(
        "lookup_id", F.concat(F.lit("osm:"), F.col("osm_type"), F.lit(":"), F.col("osm_id").cast("string"))
        .alias("place_id"), category.alias("category"), subtype.alias("subtype"), "name",
        F.col("_pt.lat").cast("double").alias("lat"), F.col("_pt.lon").cast("double").alias("lon"))
    kept = places.where(F.col("category").isNotNull() & F.col("name").isNotNull() & F.col("lat").isNotNull()
                        & F.col("lon").isNotNull())
    return kept.groupBy("lookup_id", "place_id").agg(
        F.min_by(F.struct("category", "subtype", "name", "lat", "lon"),
                 F.struct("category", "subtype", "name", "lat", "lon")).alias("x")).select(
        "lookup_id", "place_id", "x.*")


def places_for_join(stops: DataFrame, amenities: DataFrame) -> DataFrame:
    """Transport stops and distinct amenities (values from their smallest lookup)."""
    transport = stops.select(F.col("stop_key").alias("place_id"), F.lit("transport").alias("category"), "subtype",
                             "name", "lat", "lon")
    distinct_amenities = amenities.groupBy("place_id").agg(
        F.min_by(F.struct("category", "subtype", "name", "lat", "lon"), F.col("lookup_id")).alias("x")).select(
        "place_id", "x.*")
    return transport.unionByName(distinct_amenities).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def in_shared_cells(points: DataFrame, places: DataFrame, radius_m: float) -> tuple[DataFrame, DataFrame]:
    """Both tables with a map cell ``cy, cx``, so that all places within ``radius_m`` of a point share its cell.

    The globe is cut into bands one radius high, and each band into cells at least one radius
    wide at its far edge, so a stray point near a pole changes no other cell. A place is copied
    to the three cells around it in its own band and in the bands next to it. Pairs across the
    date line do not meet.
    """
    height = 1.0001 * radius_m / METRES_PER_DEGREE

    def band(lat: str) -> Column:
        return F.floor(F.col(lat) / height).cast("long")

    def cell(lon: str, cy: Column) -> Column:
        edge = F.least((F.abs(cy) + 2) * height, F.lit(90.0))
        narrow = F.greatest(F.cos(F.radians(edge)), F.lit(height / 360))
        return F.floor(F.col(lon) * narrow / height).cast("long")

    a = points.where("a_lat is not null and a_lon is not null").withColumn("cy", band("a_lat"))
    a = a.withColumn("cx", cell("a_lon", F.col("cy")))
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    p = places.select("*", F.explode(around).alias("dy")).withColumn("cy", band("p_lat") + F.col("dy"))
    p = p.select("*", F.explode(around).alias("dx")).withColumn("cx", cell("p_lon", F.col("cy")) + F.col("dx"))
    return a, p.drop("dy", "dx")


def within_radius(points: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of ``points`` (``a_lat, a_lon``) and ``places`` (``p_lat, p_lon``) at most ``radius_m`` apart.

    All columns stay; ``metres`` is the unrounded distance.
    """
    a, p = in_shared_cells(points, places, radius_m)
    metres = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("p_lat"), F.col("p_lon"))
    return a.join(p, ["cy", "cx"]).withColumn("metres", metres).where(F.col("metres") <= radius_m).drop("cy", "cx")


def radius_join(addresses: DataFrame, places: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Every (address, place) pair within ``radius_m``, distance rounded to whole metres."""
    near = within_radius(
        addresses.select("lookup_id", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon")),
        places.select("place_id", "category", "subtype", "name", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")),
        radius_m)
    return near.select("lookup_id", "place_id", "category", "subtype", "name",
                       F.round("metres").cast("long").alias("distance_m"))


def sales_near_addresses(resolved: DataFrame, sales: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Per exact address: number, median unit price and latest date of the sales within ``radius_m``.

    Addresses at one point share their figures, so each distinct point is measured once, together
    with the other points of its map cell. An address without a point or a near sale has 0 sales and nulls.
    """
    exact = resolved.where(F.col("status") == "exact").select(
        "lookup_id", "district", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"))
    points, spots = in_shared_cells(exact.select("a_lat", "a_lon").distinct(), sales.where("lat is not null and lon is not null").select(
        F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "unit_price", F.unix_date("sale_date").alias("day")), radius_m)
    cell = ["cy", "cx"]
    spots = spots.join(points.select(*cell).distinct(), cell, "left_semi")
    figures = points.groupBy(*cell).cogroup(spots.groupBy(*cell)).applyInArrow(
        lambda here, near: tile_figures(here, near, radius_m), FIGURES_SCHEMA)
    return exact.join(figures, ["a_lat", "a_lon"], "left").select(
        "lookup_id", "district", F.coalesce("sales", F.lit(0)).cast("long").alias("sales"), "median_unit_price",
        F.date_from_unix_date("latest_day").alias("latest_sale"))


CATEGORIES = [("transports", "transport"), ("shops", "shop"), ("education", "education"), ("health", "health")]


def proximity_totals(resolved: DataFrame, lookups: DataFrame, pairs: DataFrame) -> DataFrame:
    exact = resolved.where(F.col("status") == "exact").select("lookup_id")
    counts = pairs.groupBy("lookup_id").agg(*[F.count_if(F.col("category") == cat).alias(name)
                                              for name, cat in CATEGORIES])
    transit = lookups.select("lookup_id", F.col("transit").isNull().alias("_no_transit"))
    out = exact.join(counts, "lookup_id", "left").join(transit, "lookup_id", "left")
    return out.select(
        "lookup_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name, _ in CATEGORIES],
        F.when(F.col("_no_transit"), F.array(F.lit("transit unavailable"))).otherwise(
            F.array().cast("array<string>")).alias("errors"))


def neighbourhood_digest(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest places per address and category, without coordinates."""
    w = Window.partitionBy("lookup_id", "category").orderBy("distance_m", "place_id")
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("lookup_id", "category", "rank", "place_id", "name", "subtype", "distance_m")
