"""From raw documents to packed training sequences, in five stages.

Texts in no language go, then exact copies, then near copies.  What is left is
mixed to the target weights of its sources and packed into token sequences.
Every stage is written out before the next one reads it, so a failed run can go
on from the last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import exact, language, mixing, packing, simhash
from landfall.llm.common import stored, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, such as empty ones."""
    return language.in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with identical texts."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.one_of_each(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks, up to three times."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the mix into pieces of token sequences, with their ids."""
    return packing.packed(docs, packing.default_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
