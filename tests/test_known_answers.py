"""Small tables with answers worked out by hand; all rows are made up for the tests."""

import datetime as dt

import pytest

from lutetia.operators import compare, geo, listing_market, quality

DAY = dt.datetime(2025, 5, 1)
LISTINGS = ("card_id long, source string, property_type string, price double, surface double, rooms int, postcode string, "
            "unit_price double, scraped_at timestamp")


@pytest.fixture(scope="module")
def listings(spark):
    rows = [(1, "orpi", 200_000.0, 20.0, 1, "75001", 10_000.0), (2, "orpi", 600_000.0, 50.0, 2, "75001", 12_000.0),
            (3, "plaza", 3_100_000.0, 155.0, 7, "75002", 20_000.0), (4, "orpi", 249_999.0, 25.0, 1, "75002", 9_999.0)]
    return spark.createDataFrame([(i, s, "Appartement", p, m, r, c, u, DAY + dt.timedelta(days=i)) for i, s, p, m, r, c, u in rows], LISTINGS)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(1, 20.0, 1, 8_000.0, 2025), (1, 60.0, 6, 10_000.0, 2025), (3, 30.0, 2, 7_000.0, 2025), (1, 20.0, 1, 99_000.0, 2024)]
    return spark.createDataFrame(rows, "district int, surface double, rooms int, unit_price double, sale_year int")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_asking_prices_against_sold_ones(listings, sales):
    assert rows(compare.asking_vs_sold(listings, sales)) == [(1, 11_000.0, 9_000.0), (2, 14_999.5, None), (3, None, 7_000.0)]
    means = compare.compare_mean_by_district(listings, sales)
    assert rows(means) == rows(compare.compare_median_by_district(listings, sales)) == [(1, 9_000.0, 11_000.0, 2, 2)]
    assert rows(compare.price_gaps(means)) == [(1, 9_000.0, 11_000.0, 2_000.0, pytest.approx(200 / 9), 2, 2)]


def test_surface_bands_and_room_classes_have_both_sides(listings, sales):
    by_rooms = [(r.class_order, r.sold_mean, r.asking_mean, r.sold_count, r.asking_count) for r in compare.compare_by_rooms(listings, sales).collect()]
    assert by_rooms == [(1, 8_000.0, 9_999.5, 1, 2), (2, 7_000.0, 12_000.0, 1, 1), (5, 10_000.0, 20_000.0, 1, 1)]
    bands = compare.compare_by_surface_band(listings, sales).collect()
    assert (bands[0].band_order, bands[0].sold_mean, bands[0].asking_mean, bands[0].sold_count) == (1, 8_000.0, 10_000.0, 1)
    assert [r.band_order for r in bands] == sorted(r.band_order for r in bands)


def test_listing_figures(spark, listings):
    assert rows(listing_market.listing_summary(spark, listings)) == [(4, 424_999.5, 11_000.0, DAY + dt.timedelta(days=4))]
    assert rows(listing_market.listings_by_district(listings)) == [(1, 2, 11_000.0), (2, 2, 14_999.5)]
    assert rows(listing_market.listings_by_source(listings)) == [("orpi", 3, 10_000.0), ("plaza", 1, 20_000.0)]
    bins = {r.bin: r.listings for r in listing_market.listing_price_histogram(spark, listings).collect()}
    assert bins == {i: {0: 2, 2: 1, 12: 1}.get(i, 0) for i in range(13)}
    page = listing_market.listing_page(listings, limit=3, offset=2).collect()
    assert [(r.position, r.card_id, r.total, r.pages) for r in page] == [(3, 2, 4, 2), (4, 1, 4, 2)]


def test_missing_values_per_column(spark):
    table = spark.createDataFrame([("N/A", 1), (None, None), ("ok", 3), ("non disponible", 4)], "text string, n int")
    assert rows(quality.profile_missing(table)) == [("text", "string", 1, 2, 3), ("n", "int", 1, 0, 1)]


def test_nearest_places_of_an_address(spark):
    pairs = spark.createDataFrame([(1, "shop", f"p{i}", f"n{i}", None, float(9 - i)) for i in range(8)] + [(1, "health", "h", "n", None, 1.0)],
                                  "lookup_id long, category string, place_id string, name string, subtype string, distance_m double")
    found = geo.neighbourhood_digest(pairs, k=2).orderBy("category", "rank").collect()
    assert [(r.category, r.rank, r.place_id) for r in found] == [("health", 1, "h"), ("shop", 1, "p7"), ("shop", 2, "p6")]


def test_stops_seen_in_many_lookups_are_merged(spark):
    stops = spark.createDataFrame([(1, "s", "Bourse", 48.8, 2.3, ["Metro"], ["3"]), (2, "s", "Bourse", 48.8, 2.3, ["Bus"], ["20", "3"])],
                                  "lookup_id long, stop_id string, name string, lat double, lon double, modes array<string>, lines array<string>")
    (found,) = geo.merge_stop_lines(stops).collect()
    assert (found.stop_key, found.name, found.modes, found.lines) == ("s", "Bourse", ["Bus", "Metro"], ["20", "3"])
