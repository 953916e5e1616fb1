"""Derived inputs shared by the jobs: cleaned sales and the listing layers of a data folder.

Each layer is written once to the shared folder, with a report of its row counts. A
manifest names the layer that was made from a given state of the input files by the present
code; later jobs over the same input read that layer instead of cleaning the raw table again.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lutetia.operators import listings
from lutetia.operators.sales import clean_sales
from lutetia.session import new_work_path, shared_dir
from lutetia.sources import files, histories, sinks
from lutetia.sources.listing_pages import extract_cards
from lutetia.sources.tables import read_table


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """The same rows, and an observation that counts them as they are written."""
    seen = Observation()
    return rows.observe(seen, F.count(F.lit(1)).alias("rows")), seen


@lru_cache(maxsize=1)
def code_mark() -> str:
    """Digest of the code that makes the layers, so that a new version of it makes them anew."""
    package = Path(__file__).parents[1]
    found = sorted(p for part in ("functions", "operators", "plans", "sources") for p in (package / part).glob("*.py"))
    return hashlib.sha256(b"".join(p.read_bytes() for p in found)).hexdigest()


def input_mark(*tables: DataFrame) -> str:
    """Digest of the names, sizes and times of the files that tables are read from."""
    marks = [code_mark()]
    for table in tables:
        seen = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        marks += map(str, seen.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*seen.columns)), F.sum("file_size")).first())
    return hashlib.sha256("|".join(marks).encode()).hexdigest()[:32]


def layer(spark: SparkSession, name: str, rows: DataFrame, year: str | None = None, made_from: list[DataFrame] | None = None,
          **before: Observation) -> DataFrame:
    """Write a layer and ``<layer>-report.json``; returns the stored rows.

    The report has the rows counted after each step ``before``, those kept, and how many each step dropped.
    If the layer was already made from the same files of the tables ``made_from``, it is read and nothing is written.
    """
    manifest = f"{shared_dir(spark)}/layers/{name}-{input_mark(*made_from)}.json" if made_from else None
    if manifest and files.exists(spark, manifest):
        made = json.loads(spark.read.text(manifest).first()[0])["folder"]
        if files.exists(spark, f"{made}/_SUCCESS"):
            return sinks.read_layer(rows, made)
    path = new_work_path(spark, name)
    rows, kept = counted(rows)
    stored = sinks.write_layer(rows, path, year)
    report = {step: seen.get["rows"] for step, seen in {**before, "kept": kept}.items()}
    steps = list(report)
    dropped = {step: report[last] - report[step] for last, step in zip(steps, steps[1:])}
    files.write_text(spark, f"{path}-report.json", json.dumps({**report, "dropped": dropped}))
    if manifest:
        files.write_text(spark, manifest, json.dumps({"folder": path}))
    return stored


def sales_of(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales, stored in folders by sale year."""
    raw = read_table(spark, root, "dvf_raw")
    return layer(spark, "sales", clean_sales(raw), "sale_year", [raw])


def history_of(spark: SparkSession, root: str, name: str) -> histories.History:
    """A history table of a data folder, split by day once for each state of its files."""
    table = read_table(spark, root, name)
    path = f"{shared_dir(spark)}/layers/{name}-{input_mark(table)}.json"
    if not files.exists(spark, path):
        history = histories.append(histories.History(table.schema, {}), table, new_work_path(spark, name))
        histories.save(spark, history, path)
    return histories.load(spark, path)


def raw_listings_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_raw")


def cards_of(spark: SparkSession, root: str) -> DataFrame:
    """Cards of the stored result pages."""
    stored, rules = read_table(spark, root, "listing_pages"), read_table(spark, root, "card_rules")
    pages, read = counted(stored)
    return layer(spark, "listing-cards", extract_cards(pages, rules), made_from=[stored, rules], pages=read)


def master(spark: SparkSession, cards: DataFrame) -> DataFrame:
    raw, read = counted(cards)
    rows, in_scope = counted(listings.master_rows(raw))
    return layer(spark, "master-listings", listings.first_copies(rows), made_from=[cards], read=read, in_scope=in_scope)


def golden(spark: SparkSession, cards: DataFrame) -> DataFrame:
    """Listings with a postcode and all measures; the report tells how many lack the one or the other."""
    source = master(spark, cards)
    rows, read = counted(source)
    located, with_postcode = counted(listings.resolve_postcodes(listings.backfill_from_text(rows)))
    return layer(spark, "golden-listings", listings.with_all_measures(located), made_from=[source], read=read,
                 with_postcode=with_postcode)


def published(spark: SparkSession, cards: DataFrame) -> DataFrame:
    source = golden(spark, cards)
    rows, read = counted(source)
    return layer(spark, "published-listings", listings.remove_listing_outliers(rows), made_from=[source], read=read)


def master_of(spark: SparkSession, root: str) -> DataFrame:
    return master(spark, raw_listings_of(spark, root))


def golden_of(spark: SparkSession, root: str) -> DataFrame:
    return golden(spark, raw_listings_of(spark, root))


def listings_of(spark: SparkSession, root: str) -> DataFrame:
    """The published listings."""
    return published(spark, raw_listings_of(spark, root))
