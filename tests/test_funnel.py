"""Figures of the listing stages; the listings are made up for the tests."""

import datetime as dt
from lutetia.plans import inputs, quality_jobs
from lutetia.sources.tables import RAW_LISTING_SCHEMA

SEEN = dt.datetime(2025, 5, 1)


def cards(spark):
    rows = [
        # card, site, type, price, surface, rooms, location, details, unit price
        (1, "a", "Appartement", "500 000 €", "50 m²", "2", "75011 Paris", "clair", "10 000 €/m²"),
        (2, "a", "Appartement", "500 000 €", "50 m²", "2", "75011 Paris", "clair", "10 000 €/m²"),
        (3, "a", "Appartement", None, "40 m²", "2", "75012 Paris", "à 400 000 € net", None),
        (4, "a", "Appartement", "400 000 €", "40 m²", "2", "Lyon", "rhône", "10 000 €/m²"),
        (5, "b", "Péniche", "400 000 €", "40 m²", "2", "75015 Paris", "sur la seine", "10 000 €/m²"),
        (6, "b", "Maison", "900 €", "40 m²", "2", "75016 Paris", "prix du mois", "22 €/m²"),
    ]
    return spark.createDataFrame([(*r[:2], *r[2:], SEEN) for r in rows], RAW_LISTING_SCHEMA)


def test_the_funnel_equals_the_stored_tables(spark, data_root):
    found = {r.stage: r.rows for r in quality_jobs.cleaning_funnel_job(spark, data_root).collect()}
    assert found["master"] == inputs.master_of(spark, data_root).count()
    assert found["golden"] == inputs.golden_of(spark, data_root).count()
    assert found["final"] == inputs.listings_of(spark, data_root).count()
