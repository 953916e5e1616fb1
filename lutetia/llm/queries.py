"""The corpus jobs: each reads the tables of a folder and returns one row per document, piece, page or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.llm import fingerprints, language, main_text, mixing, nearest, packing, phrases, quality, simhash, token_files, urls
from lutetia.llm.storage import read_table

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """One third of the documents by a checksum of their id; models never learn from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in the token files of the corpus."""
    found = token_files.encode_corpus(spark, read_table(spark, folder, "documents"), tokenizer_path())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 1024 tokens."""
    found = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from a model fitted to the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(docs.filter(~held_out()))
    found = language.identify_languages(spark, docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), mixing.cycle_weights)
    return mixed.select("doc_id", "mix.*")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document and whether it is good enough to train on."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality_model(docs, read_table(spark, folder, "labels"))
    return quality.rate_documents(spark, docs, model)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How like each document's fingerprint is to that of an edited copy and of its neighbour."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the url rules and the links between hosts."""
    return urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def rank_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages"), main_text.train_page_model(spark))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
