import os

import duckdb
from pyspark.sql import functions as F

from lutetia.operators import market, quality, sales
from lutetia.operators.filters import SalesFilter
from lutetia.sources.tables import RAW_SALES_FIELDS, read_table


def _raw(spark, rows):
    full = [{**{f: None for f in RAW_SALES_FIELDS}, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in RAW_SALES_FIELDS) for r in full], sales_schema())


def sales_schema():
    from lutetia.sources.tables import RAW_SALES_SCHEMA
    return RAW_SALES_SCHEMA


BASE = dict(id_mutation="2024-1", date_mutation="2024-01-15", nature_mutation="Vente", valeur_fonciere="450000.0",
            code_postal="75011", code_departement="75", type_local="Appartement", surface_reelle_bati="45.0",
            nombre_pieces_principales="2.0", longitude="2.38", latitude="48.85", nom_commune="Paris",
            adresse_nom_voie="RUE X", source_file="2024.csv.gz")


def test_cleaning_rules_on_odd_rows(spark):
    rows = [
        BASE,
        {**BASE, "id_mutation": "2024-2", "code_postal": "75116.0"},          # district 16, text '75116'
        {**BASE, "id_mutation": "2024-3", "date_mutation": "2023-02-30"},     # bad date kept, year null
        {**BASE, "id_mutation": "2024-4", "surface_reelle_bati": "9"},        # inclusive lower bound; unit price 50000 out
        {**BASE, "id_mutation": "2024-5", "valeur_fonciere": "NaN"},          # not plain decimal
        {**BASE, "id_mutation": "2024-6", "code_departement": "92"},
        {**BASE, "id_mutation": "2024-7", "nombre_pieces_principales": "0.0"},
        BASE,                                                                 # exact copy
    ]
    out = {r["sale_id"]: r for r in sales.clean_sales(_raw(spark, rows)).collect()}
    assert set(out) == {"2024-1", "2024-2", "2024-3"}
    assert out["2024-2"]["postcode"] == "75116" and out["2024-2"]["district"] == 16
    assert out["2024-3"]["sale_date"] is None and out["2024-3"]["sale_year"] is None
    assert out["2024-1"]["unit_price"] == 10000.0 and out["2024-1"]["rooms"] == 2


def test_clean_sales_matches_duckdb_statement(spark, data_root):
    path = os.path.join(data_root, "dvf_raw.parquet")
    con = duckdb.connect()
    con.execute(f"create view dvf_raw as select * from read_parquet('{path}')")
    expected = sorted(con.execute(sales.CLEAN_SALES_SQL).fetchall(), key=str)
    ours = sorted([tuple(r) for r in sales.clean_sales(read_table(spark, data_root, "dvf_raw")).collect()], key=str)
    assert len(ours) == len(expected)
    for a, b in zip(ours, expected):
        assert a[0] == b[0] and a[9] == b[9] and abs(a[5] - b[5]) < 1e-6


def test_histogram_is_always_sixteen_bins_and_summary_of_nothing(spark):
    s = sales.clean_sales(_raw(spark, [BASE]))
    hist = market.unit_price_histogram(spark, s).collect()
    assert [r["bin"] for r in hist] == list(range(16)) and sum(r["sales"] for r in hist) == 1
    assert hist[0]["label"] == "0 € – 1000 €"
    empty = market.sales_summary(spark, s, SalesFilter(district=3)).first()
    assert empty["sales"] == 0 and empty["median_unit_price"] is None


def test_anomaly_summary_lists_every_rule(spark):
    s = sales.clean_sales(_raw(spark, [BASE]))
    rows = {r["rule"]: r["rows"] for r in quality.sales_anomaly_summary(s).collect()}
    assert set(rows) == set(quality.SALES_RULE_NAMES) and sum(rows.values()) == 0


def test_filter_null_fails_predicates(spark):
    s = sales.clean_sales(_raw(spark, [BASE, {**BASE, "id_mutation": "2024-3", "date_mutation": "bad"}]))
    assert market.filter_sales(s, SalesFilter(year_min=2020)).count() == 1
    assert s.where(SalesFilter().to_column()).count() == 2
    assert s.where(F.col("district") == 11).count() == 2
