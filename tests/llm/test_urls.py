from lutetia.llm.urls import filter_urls

RULES = {"org/": "allow", "example.org/es/": "block", "com/": "block"}


def link(*urls):
    return "".join(f'<a class=x HREF="{u}">x</a>' for u in urls)


def test_rules_and_spread(spark):
    rows = [
        (1, "http://A.Example.org/es/1?x", link("https://good.net/x", "/own")),
        (2, "https://b.org/en", link("//good.net/y")),
        (3, "http://good.net/es/", None),
        (4, "http://spam.net#a", link("http://bad.com/1")),
        (5, "http://bad.com/x", ""),
        (6, None, link("http://good.net/")),
        (7, "no address", "x"),
        (8, "http://notexample.org/es/", "x"),
        (9, "http://org", "x"),
        (9, "http://org", "x"),
    ]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES)
    expected = [
        (1, "a.example.org", "/es/1", "example.org/es/", "block"),
        (2, "b.org", "/en", "org/", "allow"),
        (3, "good.net", "/es/", None, "allow"),
        (4, "spam.net", "", None, "block"),
        (5, "bad.com", "/x", "com/", "block"),
        (6, "", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "notexample.org", "/es/", "org/", "allow"),
        (9, "org", "", None, "allow"),
        (9, "org", "", None, "allow"),
    ]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_unrelated_hosts_do_not_stop_the_spread(spark):
    rows = [(1, "http://x.net/", link("http://y.net/")), (2, "http://y.net/", link("http://bad.com/")), (3, "http://bad.com/", "")]
    rows += [(10 + i, f"http://h{i}.org/", "") for i in range(5000)]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).filter("page_id < 10")
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "block", 3: "block"}


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
