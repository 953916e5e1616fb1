"""Stored result pages of listing sites to raw listing cards.

How a site marks up its cards is data: each rule names, for a field, an element by tag and
class, and may add a pattern to find in its text and a value that stands for a match.
Pages are parsed where they lie; only the cards move on.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lutetia.sources.tables import LISTING_TEXT_FIELDS

CARD = "card"
# Elements that have no end tag, and those whose text is code.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CODE_TAGS = {"script", "style"}


class CardReader(HTMLParser):
    """Gathers, for each card of a page, the elements in it (itself first) with their texts."""

    def __init__(self, tag: str, class_name: str):
        super().__init__()
        self.card = (tag, class_name)
        self.cards: list[list[tuple[str, list[str], list[str]]]] = []
        self.open: list[tuple[str, list[str], list[str]]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = (tag, (dict(attrs).get("class") or "").split(), [])
        if self.open:
            self.cards[-1].append(element)
        elif fits(element, *self.card):
            self.cards.append([element])
        else:
            return
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        starts = [i for i, element in enumerate(self.open) if element[0] == tag]
        if starts:
            del self.open[starts[-1]:]

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] not in CODE_TAGS:
            for _, _, texts in self.open:
                texts.append(data)


def fits(element: tuple[str, list[str], list[str]], tag: str, class_name: str) -> bool:
    """Whether an element has the tag and the class; an empty class name asks for an element without classes."""
    return element[0] == tag and (class_name in element[1] if class_name else not element[1])


def field_text(elements: list, rules: list[dict]) -> str | None:
    """The text of a field by the first rule that finds one, else None.

    A rule with a pattern takes its first match; one without takes all its elements, joined by commas.
    """
    for rule in rules:
        texts = [" ".join(" ".join(e[2]).split()) for e in elements if fits(e, rule["tag"], rule["class_name"])]
        if rule["pattern"]:
            hits = (re.search(rule["pattern"], text, re.IGNORECASE) for text in texts)
            texts = [rule["value"] or hit[0].strip() for hit in hits if hit][:1]
        if found := ", ".join(filter(None, texts)):
            return found
    return None


def page_cards(html: str | None, rules: dict[str, list[dict]]) -> list[dict[str, str | None]]:
    """The text fields of each card of a page, in page order.

    What follows the last tag is left out: in a page whose download broke off, it is a text cut short.
    """
    cards = []
    for rule in rules.get(CARD, [])[:1]:
        reader = CardReader(rule["tag"], rule["class_name"])
        reader.feed((html or "").rpartition("<")[0])
        cards = [{f: field_text(card, rules.get(f, [])) for f in LISTING_TEXT_FIELDS} for card in reader.cards]
    return cards


def extract_cards(pages: DataFrame, card_rules: DataFrame) -> DataFrame:
    """One raw listing row per card: ``page_id, position`` (from 1), the site, its text fields and the scrape time.

    ``card_rules`` has a few rows per site, so it travels with the code. A field that the
    card or the site lacks is null; pages without cards, or of sites without rules, give no row.
    """
    sites: dict[str, dict[str, list[dict]]] = {}
    for rule in sorted((r.asDict() for r in card_rules.collect()), key=lambda r: r["priority"]):
        sites.setdefault(rule["source"], {}).setdefault(rule["field"], []).append(rule)
    card = pa.struct([(f, pa.string()) for f in LISTING_TEXT_FIELDS])

    @F.arrow_udf(f"array<struct<{','.join(f'{f}:string' for f in LISTING_TEXT_FIELDS)}>>")
    def cards(source: pa.Array, html: pa.Array) -> pa.Array:
        return pa.array([page_cards(h.as_py(), sites.get(s.as_py(), {})) for s, h in zip(source, html)], pa.list_(card))

    found = pages.select("page_id", "source", "fetched_at", F.posexplode(cards("source", "html")).alias("at", "card"))
    return found.select("page_id", (F.col("at") + 1).alias("position"), "source", "card.*",
                        F.col("fetched_at").cast("timestamp_ntz").alias("date_scraping"))
