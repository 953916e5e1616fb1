"""Pages here are made up for the tests."""

import numpy as np
import pytest

from lutetia.llm.main_text import extract_main_text, keep_elements, page_texts, train_page_model
from lutetia.llm.page_layouts import MAIN, compose_page
from lutetia.llm.page_tree import PageTree

SENTENCE = "The river rose again last night, and the old bridge was closed to all traffic. "
PAGE = """<!doctype html><html><head><title>Not this</title><style>p{}</style></head><body>
<div id="cookie-consent"><p>We use cookies to make this site work for you.</p><button>Accept</button></div>
<header class="site-header"><a href="/">Daily Valley</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="wrapper"><div class="post-content"><h1>Bridge &amp; river</h1><p>%s<b>More</b>&nbsp;to
   <a href="/c">follow</a>.<br><p>Second &lt;part&gt;.<script>var a = "</p>";</script>
<div class="advert">Buy boots now, they are warm and cheap.</div><p>Third part, with a comma.</p></div>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/d">Ten recipes</a><li><a href="/e">Five walks</a></ul></aside>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I saw it myself, it was terrible.</p></div></section></div>
<form action="/n"><label>Your mail</label><input name="m"><p>Get our letter each week.</p></form>
<footer><p>&copy; Daily Valley. All rights reserved.</p></footer>""" % (SENTENCE * 4)


@pytest.fixture(scope="module")
def model(spark):
    return train_page_model(spark, pages=800, trees=20)


def test_page_with_all_kinds_of_extras(model):
    assert page_texts([PAGE], model)[0].split("\n") == [
        "Bridge & river", (SENTENCE * 4) + "More to follow.", "Second <part>.", "Third part, with a comma."]


def test_held_out_layouts(model):
    exact = letters = wrong = 0
    for seed in range(50_000, 50_200):
        html = compose_page(seed)
        page = PageTree(html, MAIN)
        wanted = page.text([False] + page.labels[1:])
        found = page_texts([html], model)[0]
        exact += found == wanted
        letters += len(wanted)
        wrong += sum(len(line) for line in set(found.split("\n")) ^ set(wanted.split("\n")))
    assert exact >= 160 and wrong <= 0.08 * letters


def test_no_element_is_kept_inside_a_dropped_one():
    page = PageTree("<div><ul><li>a</li></ul><p>text</p></div>")
    kept = keep_elements(page, np.array([0, 1.0, -9.0, 2.0, 1.0]), np.array([5, 5, 1, 1, 4]))
    assert kept == [True, True, False, False, True]


def test_odd_rows(spark, model):
    deep = "<div>" * 30_000 + "deep" + "<b>" * 30_000
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", PAGE, "x"), (3, "u", PAGE, "x"), (4, "u", "&am &amp; <", "x"),
            (5, "u", "<article>" + "<p>" + SENTENCE * 50_000, "x"), (6, "u", deep, "x"), (None, None, "<script>x", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[1] == texts[2] == texts[None] == "" and texts[4] == "&am & <"
    assert texts[5] == (SENTENCE * 50_000).strip()
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"), model).count() == 0
