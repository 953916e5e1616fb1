"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and decides on all of them:

1. ``language`` drops documents without a recognizable language.
2. ``quality`` drops toxic and poor documents.
3. ``near_duplicates`` keeps one document of each group of near copies.
4. ``mix`` repeats or thins the sources to their target weights.
5. ``pack`` tokenizes the mix and packs it into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lutetia.llm import language, mixing, packing, quality, simhash
from lutetia.llm.queries import tokenizer_path
from lutetia.llm.storage import read_table, stored


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_identified(spark, docs, language.train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(spark, docs, quality.train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.take_mix(mixing.mix_sources(docs, mixing.cycle_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", filter_language),
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
