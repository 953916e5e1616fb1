import datetime as dt
import json

import pytest

from lutetia.sources import raw_files
from lutetia.sources.listing_pages import extract_cards

# Made-up markup rules and pages for the test.
RULES = [
    ("a", "card", 1, "li", "item", "", ""), ("a", "type", 1, "b", "", "appartement", "Appartement"),
    ("a", "type", 2, "b", "", "maison", "Maison"), ("a", "prix", 1, "span", "price", "", ""),
    ("a", "surface", 1, "b", "", "[0-9]+ ?m²", ""), ("a", "details", 1, "i", "tag", "", ""),
]
PAGE = ('<ul><li class="item big"><script>var x = "<b>9 m²</b>";</script><b>Belle MAISON\n 80 m²</b><br>'
        '<span class="price">500&nbsp;000 €</span><i class="tag">cave</i><i class="tag"></i><i class="tag">balcon</i></li>'
        '<li class="other"><b>Appartement</b></li><li class="item"><b class="x">Appartement</b></li></ul>')


def cards(spark, *pages):
    rules = spark.createDataFrame(RULES, "source string, field string, priority int, tag string, class_name string, pattern string, value string")
    rows = [(i, source, dt.datetime(2025, 1, 1), html) for i, (source, html) in enumerate(pages)]
    return extract_cards(spark.createDataFrame(rows, "page_id long, source string, fetched_at timestamp, html string"), rules)


def test_cards_follow_the_rules_of_their_site(spark):
    first, second = cards(spark, ("a", PAGE), ("a", "<ul></ul>"), ("a", ""), ("unknown", PAGE)).orderBy("position").collect()
    assert (first.page_id, first.position, first.type, first.prix, first.surface, first.details, first.localisation) == (
        0, 1, "Maison", "500 000 €", "80 m²", "cave, balcon", None)
    assert second.position == 2 and second.type is None


def test_text_cut_off_by_a_broken_download_is_left_out(spark):
    cut = cards(spark, ("a", PAGE[:PAGE.index("000 €") + 2])).collect()
    assert [(c.type, c.prix) for c in cut] == [("Maison", None)]


def test_sales_files_match_columns_by_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text(' Code_Postal ,ID_MUTATION\n"075,""01\nx",5-1\n,5-2\n', encoding="utf-8")
    rows = raw_files.read_sales_files(spark, {"2025.csv.gz": str(tmp_path / "one.csv")}).collect()
    assert [(r.id_mutation, r.code_postal, r.latitude, r.source_file) for r in rows] == [
        ("5-1", '075,"01\nx', None, "2025.csv.gz"), ("5-2", None, None, "2025.csv.gz")]


def test_retail_documents_of_all_layouts(spark, tmp_path):
    record = {"departement_commune": 75101, "libelle_de_commune": [], "boulangerie": None}
    for i, layout in enumerate(({"data": {"results": [record, 1]}}, {"results": ["x", record]}, [record, record])):
        (tmp_path / f"{i}.json").write_text(json.dumps(layout))
    rows = raw_files.read_retail_files(spark, str(tmp_path)).collect()
    assert [(r.departement_commune, r.libelle_de_commune, r.boulangerie) for r in rows] == [(75101, [], None)] * 4
    (tmp_path / "empty.json").write_text('{"results": [3]}')
    with pytest.raises(Exception, match="no retail record"):
        raw_files.read_retail_files(spark, str(tmp_path)).collect()
